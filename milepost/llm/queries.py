"""Named corpus queries. Each takes ``(spark, data_dir)`` and reads the whole documents table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    language,
    licences,
    mixing,
    pieces,
    pii,
    quality,
    scoring,
    simhash,
)
from milepost.llm.corpus import read_documents, in_fold


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's smallest id (Hamming distance <= 4)."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their inclusion scores."""
    return pieces.sample_encodings(read_documents(spark, data_dir))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on four fifths of the corpus."""
    return scoring.score(read_documents(spark, data_dir), held_out=in_fold(1, 5))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return licences.scan(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.find(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(pii.listed(rule_spans), 256).alias("base_sha256"),
        pii.listed(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    profiles = language.fit_profiles(docs.filter("NOT held_out"))
    return language.detect_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "margin"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized sample with sources weighted by the square root of their size."""
    docs = read_documents(spark, data_dir)
    return mixing.resample_and_shuffle(
        docs, mixing.compute_sampling_rates(docs), numbered=True
    )
