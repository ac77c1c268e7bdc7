"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.skew import (
    NO_HOT_KEYS,
    exceeds_one_task,
    detect_hot_key_condition,
    repartition_by_key,
)

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_HASHES = 2_000_000
NUM_SALT_BUCKETS = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    is_hot: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Keys matching ``is_hot``, a predicate on the key columns, are salted: their lookup rows are
    replicated, and ``df`` is salted by partition id, which also distributes identical rows.

    Other skew is left to adaptive query execution, which can split a join only if both sides come
    directly from a shuffle. A lookup that was just aggregated by ``key`` would not be reshuffled.
    Adding a hash to the join key forces that shuffle and gives the sort a selective prefix. Spark
    still broadcasts the lookup if it is small enough.

    ``n_rows`` is an approximate upper bound on either side's row count. A large join is
    repartitioned accordingly and runs as a shuffled hash join, so each task holds only its own
    partition of the lookup and no sort is needed.
    """
    salt_cols = []
    if is_hot is not None:
        df = df.withColumn(
            "salt",
            F.when(is_hot, F.spark_partition_id() % NUM_SALT_BUCKETS).otherwise(0),
        )
        max_salt = F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0)
        lookup = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
        salt_cols.append("salt")

    if exceeds_one_task(n_rows):
        df, lookup = (
            repartition_by_key(side, [*key, *salt_cols], NO_HOT_KEYS, n_rows)
            for side in (df, lookup)
        )
        return df.join(lookup.hint("shuffle_hash"), [*key, *salt_cols], how).drop(
            *salt_cols
        )

    dtypes = dict(lookup.dtypes)
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(dtypes[name]) for name in (*key, *salt_cols)]
    )
    return (
        df.withColumn("key_hash", key_hash)
        .join(
            lookup.withColumn("key_hash", key_hash), ["key_hash", *key, *salt_cols], how
        )
        .drop("key_hash", *salt_cols)
    )


def binned_range_join(
    df: DataFrame, bins: DataFrame, key: Sequence[str], is_hot: Column | None = None
) -> DataFrame:
    """Inner join ``df`` to ranges that have been exploded into ``bins``.

    Spark's size estimates ignore the explode, so the bins are counted eagerly and should be cheap
    to compute. If there are few, they are broadcast to avoid shuffling ``df``.
    """
    if bins.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(bins), list(key))
    return salted_join(df, bins.hint("merge"), key, "inner", is_hot)


def prefiltered_left_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a much larger ``lookup`` table with one row per integer ``key``.

    The lookup is first filtered to the keys in ``df``. If there are few, the filtered lookup is
    broadcast and neither side is shuffled. Otherwise the hot keys are salted.
    """
    key_filter = KeyFilter(df, key)
    candidates = key_filter.by_hash(lookup)
    if key_filter.is_small:
        return df.join(F.broadcast(candidates), list(key), "left")
    return salted_join(df, candidates, key, is_hot=detect_hot_key_condition(df, key))


class KeyFilter:
    """A callable semi-join that filters large tables to the keys present in ``df``.

    Key statistics are computed eagerly. Each key column's range is pushed down to the table scan
    to enable file skipping. If the key set ``is_small``, it is broadcast and the table is filtered
    without a shuffle; otherwise both sides are shuffled.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        keys = df.select(*key)
        bounds = (F.array(F.min(name), F.max(name)) for name in key)
        n_rows, *ranges = keys.agg(F.count("*"), *bounds).first()
        if n_rows > MAX_BROADCAST_ROWS:
            keys = keys.distinct()
            n_rows = keys.count()
        self.is_small = n_rows <= MAX_BROADCAST_ROWS
        self._keys, self._n_keys = keys, n_rows
        self._ranges = dict(zip(key, ranges))

    def __call__(self, table: DataFrame) -> DataFrame:
        keys = F.broadcast(self._keys) if self.is_small else self._keys
        return self._in_ranges(table).join(keys, list(self._ranges), "left_semi")

    def by_hash(self, table: DataFrame) -> DataFrame:
        """Filter by 64-bit key hash. Collisions may keep extra rows, so follow with an exact join.

        A single hash is several times faster to look up than a composite key and uses less memory.
        """
        if self._n_keys > MAX_BROADCAST_HASHES:
            return self(table)
        dtypes = dict(table.dtypes)
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(dtypes[name]) for name in self._ranges]
        )
        hashes = F.broadcast(self._keys.select(key_hash.alias("asked_hash")))
        return self._in_ranges(table).join(
            hashes, key_hash == F.col("asked_hash"), "left_semi"
        )

    def _in_ranges(self, table: DataFrame) -> DataFrame:
        for name, (low, high) in self._ranges.items():
            table = table.filter(F.col(name).between(F.lit(low), F.lit(high)))
        return table
