"""Traffic statistics per segment and minute.

``nov`` is the number of distinct vehicles in the minute. ``lav``, the latest average velocity, is
the average of the per-vehicle mean speeds over the last five minutes. Every aggregation groups by
vehicle first, so a hot segment is still distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock, tariff
from milepost.operators.skew import NO_HOT_KEYS, HotKeys, repartition_by_key
from milepost.rules import MINUTE_S, VELOCITY_WINDOW_S
from milepost.schema import SEGMENT


def number_of_vehicles(positions: DataFrame) -> DataFrame:
    """Compute the exact ``nov`` for each occupied segment and minute."""
    grouped = positions.groupBy(clock.window_end(MINUTE_S), *SEGMENT)
    return grouped.agg(F.count_distinct("vid").alias("nov"))


def vehicle_average_speed(positions: DataFrame) -> DataFrame:
    """Compute mean speed per vehicle and segment over a five-minute window sliding every minute."""
    return (
        repartition_by_key(positions, [*SEGMENT, "vid"])
        .select("*", clock.sliding_window_ends(VELOCITY_WINDOW_S, MINUTE_S))
        .groupBy("window_end", *SEGMENT, "vid")
        .agg(F.count("*").alias("n_reports"), F.avg("speed").alias("mean_speed"))
    )


def segment_statistics(positions: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Compute ``nov`` and ``lav`` for every window with speed data.

    ``nov`` is 0 if the segment had traffic in the last five minutes but none in the last minute.
    """
    return _aggregate_window_stats(positions, "avg(speed) {only}", F.lit(True), hot)


def latest_average_velocity(positions: DataFrame) -> DataFrame:
    """Compute ``lav`` per segment and minute, including leading and trailing partial windows."""
    return segment_statistics(positions).drop("nov")


def compute_segment_stats(
    positions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute ``nov`` and ``lav`` for each segment and minute with at least one vehicle."""
    return segment_statistics(positions, hot).filter(F.col("nov") > 0)


def vehicle_minutes(positions: DataFrame) -> DataFrame:
    """Sum ``speed`` and count reports per vehicle, segment and minute, keyed by minute start."""
    grouped = positions.groupBy(
        clock.window_start(MINUTE_S).alias("time_s"), *SEGMENT, "vid"
    )
    return grouped.agg(F.sum("speed").alias("speed"), F.count("*").alias("n_reports"))


def compute_segment_stats_between(
    vehicle_minutes: DataFrame,
    first_end: int,
    last_end: int,
    hot: HotKeys | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute segment statistics for windows ending in ``[first_end, last_end]``.

    Like :func:`compute_segment_stats`, but takes the output of :func:`vehicle_minutes`.
    Pass ``hot`` and ``n_rows`` (the approximate input row count) to skip the jobs that find them.
    """
    with_lookback = vehicle_minutes.filter(
        F.col("time_s") >= first_end - VELOCITY_WINDOW_S
    )
    block_filter = F.col("block").between(
        first_end - VELOCITY_WINDOW_S, last_end - MINUTE_S
    )
    mean_speed_template = "sum(speed) {only} / sum(n_reports) {only}"
    statistics = _aggregate_window_stats(
        with_lookback,
        mean_speed_template,
        block_filter & (first_end <= last_end),
        hot,
        n_rows,
    )
    return statistics.filter(
        (F.col("nov") > 0) & F.col("window_end").between(first_end, last_end)
    )


def _aggregate_window_stats(
    df: DataFrame,
    mean_speed_template: str,
    block_filter: Column,
    hot: HotKeys | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Aggregate ``nov`` and ``lav`` per segment and sliding window.

    ``mean_speed_template`` is the SQL expression for a vehicle's mean speed, with an ``{only}``
    placeholder for each FILTER clause.

    The five windows that end within a five-minute block are aggregated as separate columns. Each
    input row is therefore exploded into at most two blocks instead of five windows, and only the
    per-segment results are unpivoted into rows.

    Both aggregations reuse one shuffle by segment. Only hot segments are salted by vehicle ID.
    """
    hot = HotKeys.of(df) if hot is None else hot
    if hot.segments:
        df = df.withColumn("share", F.when(hot.is_hot_segment(), F.col("vid")))
    partition_key = (*SEGMENT, "share") if hot.segments else SEGMENT
    df = repartition_by_key(
        df, partition_key, hot if hot.segments else NO_HOT_KEYS, n_rows
    )

    speed_aggs, window_aggs = [], []
    for minute, end_offset_s in enumerate(
        range(MINUTE_S, VELOCITY_WINDOW_S + 1, MINUTE_S)
    ):
        in_window = f"offset_s BETWEEN {end_offset_s - VELOCITY_WINDOW_S} AND {end_offset_s - 1}"
        speed_sql = mean_speed_template.format(only=f"FILTER (WHERE {in_window})")
        speed_aggs.append(F.expr(f"{speed_sql} AS speed_{minute}"))
        window_aggs.append(
            F.expr(
                f"struct(try_cast(block + {end_offset_s} AS INT) AS window_end,"
                f" sum(bit_get(minutes_present, {minute})) AS nov, avg(speed_{minute}) AS speed)"
            )
        )
    minutes_bitmask = F.expr(
        f"bit_or(shiftleft(1, offset_s DIV {MINUTE_S})) FILTER (WHERE offset_s >= 0)"
    )

    last_affected_s = F.col("time_s").cast("long") + (VELOCITY_WINDOW_S - MINUTE_S)
    block_starts = F.sequence(
        clock.window_start(VELOCITY_WINDOW_S), last_affected_s, F.lit(VELOCITY_WINDOW_S)
    )
    return (
        df.withColumn("block", F.explode(block_starts))
        .filter(block_filter)
        .withColumn("offset_s", F.col("time_s") - F.col("block"))
        .groupBy("block", *partition_key, "vid")
        .agg(*speed_aggs, F.zeroifnull(minutes_bitmask).alias("minutes_present"))
        .groupBy("block", *SEGMENT)
        .agg(F.array(*window_aggs).alias("windows"))
        .select(*SEGMENT, F.inline("windows"))
        .filter(F.col("speed").isNotNull())
        .select(
            "window_end", *SEGMENT, "nov", tariff.round_velocity("speed").alias("lav")
        )
    )
