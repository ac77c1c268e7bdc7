"""Shared definitions for corpus operators: the documents table, texts, words and row keys."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(column: Column | str = "text") -> Column:
    """Normalize text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(*columns: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``columns``."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct("doc_id", F.xxhash64(*hash_inputs).alias("digest"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_tokenizer_path(name: str) -> Path:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR env variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / name
