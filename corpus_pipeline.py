"""Build a shuffled, tokenized training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the
session's checkpoint directory and read back as the next stage's ``docs``, so losing an executor
requires recomputing at most part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. All but the
last preserve their input columns, including extra columns with any name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import mixing, pieces, pii, quality, simhash
from milepost.llm.corpus import read_documents
from milepost.session import build_session
from milepost.sources import storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or outliers in their language and source.

    Null and empty texts count as too short. A null language or source forms its own group, ids may
    be null, and duplicate rows are either all kept or all dropped.
    """
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and only one row is kept among ties or duplicate rows. Null and empty texts
    form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their size, and shuffle the rows.

    Upsampled rows keep their document id. A null source forms its own group, null texts and ids are
    sampled normally, and duplicate rows each get the same number of copies.
    """
    return mixing.resample_and_shuffle(docs, mixing.compute_sampling_rates(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of every row and check that each round-trips.

    Rows with the same id and text get the same samples. A null or empty text gets one empty
    encoding. The only input column passed through is ``doc_id``, which may be null.
    """
    return pieces.sample_encodings(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the final output.

    The output is written to a new directory, by default under the checkpoint directory.
    Intermediate tables are deleted when the run ends.
    """
    *upstream_stages, (last_name, last_stage) = STAGES
    output_path = output_path or storage.scratch_path(spark, last_name)
    docs = read_documents(spark, sf_dir)
    with storage.workspace(spark, "corpus-pipeline") as work_dir:
        for name, stage in upstream_stages:
            docs = storage.save(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the encodings"
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.input, args.output)


if __name__ == "__main__":
    main()
