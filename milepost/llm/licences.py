"""Licence detection by exact lookup of canonical text digests.

Texts are canonicalised, broadly following the SPDX matching guidelines, and their SHA-256 digests
are joined to those of known licences. Matching is exact: a licence with modified terms, or a
sentence that merely mentions a licence, has a different digest.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.arrays import bind_once
from milepost.llm.corpus import row_key, whole_text
from milepost.llm.joins import broadcast_or_salted_join
from milepost.llm.licence_texts import known_texts
from milepost.sources import storage

# Maps spelling variants to their canonical form.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "https:": "http:",
    "acknowledgement": "acknowledgment",
    "agpl": "affero gpl",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns expect lowercase text with a newline before every line.
_LINE_PREFIX = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright:?\h*+(?:\(c\)|©|[0-9\[<{])|©|\(c\)\h*+[0-9]{4})"
_RIGHTS_RESERVED = r"all rights reserved\.?"
_BULLET = r"\(?(?:[0-9]|[a-h]|[ivx]{1,3})[.)]\h"


def build_digest_table(texts: DataFrame) -> DataFrame:
    """Materialise a ``digest, licence_ids`` lookup table from ``licence_id, text`` rows.

    Rows with a null identifier or an empty canonical text are ignored.
    """
    canonical = texts.select(
        "licence_id", canonicalize_text(whole_text()).alias("form")
    )
    digests = (
        canonical.filter("licence_id IS NOT NULL AND form != ''")
        .groupBy(F.sha2("form", 256).alias("digest"))
        .agg(F.collect_set("licence_id").alias("licence_ids"))
    )
    return storage.materialize(digests, "licence-digests")


def built_in_digests(spark: SparkSession) -> DataFrame:
    """Build the digest table for common short licences, file headers and one-line notices."""
    licence_ids, texts = zip(*known_texts())
    return build_digest_table(
        spark.createDataFrame(pa.table({"licence_id": licence_ids, "text": texts}))
    )


def scan(docs: DataFrame, known_digests: DataFrame | None = None) -> DataFrame:
    """Detect licences and return ``doc_id, digest, is_licence, licence_ids`` for each document.

    ``digest`` is the hash of the full canonical text, and ``is_licence`` is true if it is a known
    digest. Each whole paragraph and line is also looked up to find embedded notices.
    ``licence_ids`` holds the sorted matches for the full text, falling back to those for its parts.
    ``known_digests`` comes from ``build_digest_table`` and defaults to the built-in catalogue.

    A null or empty text gets the digest of the empty string and no licence. Rows are deduplicated
    by id and text, including null ids. Empty input gives empty output. Only ids and digests are
    shuffled. Long texts are not truncated, and other columns are ignored.
    """
    if known_digests is None:
        known_digests = built_in_digests(docs.sparkSession)
    parts = docs.select(
        row_key("text").alias("row"),
        F.posexplode(_part_digests(whole_text())).alias("n", "digest"),
    )
    is_full_text = F.col("n") == 0
    is_known = F.isnotnull("licence_ids")
    joined = broadcast_or_salted_join(
        parts, known_digests, "digest", F.col("row"), known_digests.count(), "left"
    )
    doc_matches = (
        joined.filter(is_full_text | is_known)
        .groupBy("row")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, F.col("licence_ids"))).alias("of_whole"),
            F.array_distinct(F.flatten(F.collect_set("licence_ids"))).alias("of_parts"),
        )
    )
    return doc_matches.select(
        "row.doc_id",
        "digest",
        F.isnotnull("of_whole").alias("is_licence"),
        F.sort_array(F.coalesce("of_whole", "of_parts")).alias("licence_ids"),
    )


def canonicalize_text(text: Column) -> Column:
    """Normalise case and spelling, and strip copyright lines, bullets and non-alphanumerics."""
    return _join_canonical_lines(_canonicalize_lines(text))


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalise text, preserving newlines. Copyright lines keep only "all rights reserved"."""
    lines = F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")))
    lines = F.regexp_replace(
        lines,
        rf"{_LINE_PREFIX}(?:{_COPYRIGHT}(?:[^\n]*?({_RIGHTS_RESERVED}))?[^\n]*|{_BULLET})",
        "\n$1",
    )
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, dropping an "all rights reserved" line if more text follows."""
    joined = F.replace(
        F.regexp_replace(lines, r"\nallrightsreserved\n++(?=.)", ""), F.lit("\n")
    )
    return F.replace(joined, F.lit("copyrightowner"), F.lit("copyrightholder"))


def _part_digests(text: Column) -> Column:
    """Return the full text's digest, then those of its other distinct paragraphs and lines."""

    def split_into_parts(lines: Column) -> Column:
        paragraphs = F.transform(F.split(lines, r"\n(?=\n)"), _join_canonical_lines)
        fragments = F.array_remove(F.concat(paragraphs, F.split(lines, "\n")), "")
        return F.array_union(F.array(_join_canonical_lines(lines)), fragments)

    return F.transform(
        bind_once(_canonicalize_lines(text), split_into_parts),
        lambda part: F.sha2(part, 256),
    )
