"""Joins for skewed corpora, where one source, fingerprint or component may hold most rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.corpus import unique_column_name

MAX_BROADCAST_ROWS = 200_000
NUM_SALT_BUCKETS = 1024


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per ``key``, salting every key.

    Each key's rows are hashed on ``salt_by`` into up to ``NUM_SALT_BUCKETS`` buckets. Lookup rows
    are replicated only for the salts that occur, so hot keys need not be known in advance.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, F.pmod(F.hash(salt_by), NUM_SALT_BUCKETS))
    replicated_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column,
    n_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``n_lookup_rows`` is small enough, otherwise ``salted_join``."""
    if n_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def anti_join(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the single-column ``excluded_keys``.

    The keys are counted eagerly. A small set is broadcast to avoid shuffling the documents.
    """
    key_col = unique_column_name(docs, "unwanted")
    keys = excluded_keys.toDF(key_col)
    if keys.count() <= MAX_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return docs.join(keys, key == F.col(key_col), "left_anti")
