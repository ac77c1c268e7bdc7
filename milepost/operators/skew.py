"""Detect data skew: vehicle IDs, segments and other keys with too many rows for one task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.schema import SEGMENT

HOT_VEHICLE_ROWS = 50_000
# Segments have a higher threshold because their rows are already split by minute.
HOT_SEGMENT_ROWS = 1_000_000
HOT_KEY_ROWS = 50_000
ROWS_PER_TASK = 500_000

# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
_MAX_KEYS = 10_000
_SAMPLE_FRACTION = 0.002


class HotKeys(NamedTuple):
    """Skewed keys that operators distribute across multiple tasks.

    They only affect the execution plan. Results are the same for any set of keys, including none.
    """

    vehicles: Sequence[int] = ()
    segments: Sequence[tuple[int, int, int]] = ()

    @classmethod
    def of(cls, records: DataFrame) -> "HotKeys":
        """Detect up to ``_MAX_KEYS`` hot keys with one lightweight sampling job."""
        threshold = F.when(F.col("vid").isNull(), HOT_SEGMENT_ROWS).otherwise(
            HOT_VEHICLE_ROWS
        )
        top_keys = (
            records.select("vid", *SEGMENT)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupingSets([["vid"], list(SEGMENT)], "vid", *SEGMENT)
            .count()
            .filter(F.col("count") > threshold * _SAMPLE_FRACTION)
            .orderBy(F.desc("count"))
            .limit(_MAX_KEYS)
            .collect()
        )
        segments = [tuple(row[name] for name in SEGMENT) for row in top_keys]
        return cls(
            vehicles=[row.vid for row in top_keys if row.vid is not None],
            segments=[segment for segment in segments if None not in segment],
        )

    def is_hot_vehicle(self) -> Column | None:
        """Return a predicate on ``vid`` matching hot vehicles, or None if there are none."""
        return (
            F.expr(f"vid IN ({', '.join(map(str, self.vehicles))})")
            if self.vehicles
            else None
        )

    def is_hot_segment(self) -> Column | None:
        """Return a predicate matching hot segments, or None if there are none."""
        if not self.segments:
            return None
        segment_literals = ", ".join(
            "'{} {} {}'".format(*segment) for segment in self.segments
        )
        return self.is_hot_road() & F.expr(
            f"concat_ws(' ', xway, dir, seg) IN ({segment_literals})"
        )

    def is_hot_road(self) -> Column | None:
        """Return a predicate on ``xway`` matching hot expressways, or None if there are none.

        An expressway is hot if it appears in ``segments``, whether because of a hot segment or a
        high request volume.
        """
        xway_literals = ", ".join({str(xway) for xway, _, _ in self.segments})
        return F.expr(f"xway IN ({xway_literals})") if xway_literals else None


NO_HOT_KEYS = HotKeys()


def exceeds_one_task(n_rows: int | None) -> bool:
    """Return whether the row count is known and exceeds ``ROWS_PER_TASK``."""
    return n_rows is not None and n_rows > ROWS_PER_TASK


def repartition_by_key(
    df: DataFrame,
    key: Sequence[str],
    hot: HotKeys | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition positions by ``key``, scaling the number of partitions with the row count.

    Use this before grouping by ``key``, or a superset of it, into nearly as many groups as rows.
    Spark would otherwise partially aggregate each input split, holding all of it in memory for
    little gain.

    Rows of ``hot`` vehicles are salted, then recombined by the aggregation's own shuffle. If
    omitted, ``hot`` and ``n_rows`` are computed by lightweight jobs. Neither affects the result.
    """
    is_hot = (HotKeys.of(df) if hot is None else hot).is_hot_vehicle()
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK),
    )
    if is_hot is None:
        return df.repartition(n_partitions, *key)
    salted = df.withColumn("salt", F.when(is_hot, F.spark_partition_id()))
    return salted.repartition(n_partitions, *key, "salt").drop("salt")


def detect_hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    The ``key`` columns must be integers. As with :class:`HotKeys`, detection runs one lightweight
    sampling job and only affects the execution plan, not the results.
    """
    hash_sql = f"xxhash64({', '.join(f'bigint({name})' for name in key)})"
    top_keys = (
        df.selectExpr(f"{hash_sql} AS digest")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("digest")
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(_MAX_KEYS)
        .collect()
    )
    hash_literals = ", ".join(str(row.digest) for row in top_keys)
    return F.expr(f"{hash_sql} IN ({hash_literals})") if top_keys else None
