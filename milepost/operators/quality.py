"""Data quality checks for invalid, duplicate, late and missing reports, and cloned vehicle ids."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import schema
from milepost.functions import clock
from milepost.functions.packing import pack_sort_key
from milepost.operators import feed, ordering
from milepost.operators.percentiles import histogram, percentile
from milepost.operators.skew import HotKeys, repartition_by_key
from milepost.rules import MAX_DELAY_S, REPORT_INTERVAL_S
from milepost.schema import ROAD, SEGMENT

# Required fields for each record type, in addition to time_s and vid.
REQUIRED_FIELDS = {
    schema.POSITION_REPORT: ("speed", "xway", "lane", "dir", "seg"),
    schema.BALANCE_REQUEST: ("qid",),
    schema.EXPENDITURE_REQUEST: ("qid", "xway", "day_no"),
    schema.TRAVEL_TIME_REQUEST: ("qid", "xway", "s_init", "s_end"),
}

# Maximum number of segments a vehicle can travel between consecutive reports.
MAX_SEGMENT_STEP = 2


def with_failure_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that the record fails, or null if it passes them all."""
    rec_type = F.col("rec_type")
    is_incomplete = reduce(
        or_,
        [
            (rec_type == known_type) & _any_missing("time_s", "vid", *required_fields)
            for known_type, required_fields in REQUIRED_FIELDS.items()
        ],
    )
    is_out_of_range = (rec_type == schema.POSITION_REPORT) & (
        (F.col("lane") > schema.EXIT_LANE)
        | (F.col("dir") > schema.DESCENDING)
        | (F.col("seg") > schema.LAST_SEG)
    )
    return records.withColumn(
        "reason",
        F.when(~rec_type.isin(*REQUIRED_FIELDS), "unknown_type")
        .when(is_incomplete, "missing_field")
        .when(is_out_of_range, "out_of_range")
        .when(clock.arrival_delay_s() < 0, "clock_ahead"),
    )


def _any_missing(*fields: str) -> Column:
    return reduce(or_, [F.col(name).isNull() | (F.col(name) < 0) for name in fields])


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Keep the first position to arrive per vehicle and second; count copies and flag conflicts."""
    value_cols = (*SEGMENT, "lane", "speed")
    has_conflict = reduce(or_, [F.min(name) != F.max(name) for name in value_cols])
    return (
        repartition_by_key(positions, ["vid"])
        .groupBy("vid", "time_s")
        .agg(
            F.min(F.struct("arrival_s", *value_cols)).alias("first"),
            F.count("*").alias("n_copies"),
            has_conflict.alias("conflicting"),
        )
        .select(
            "vid",
            "time_s",
            *[f"first.{name}" for name in (*value_cols, "arrival_s")],
            "n_copies",
            "conflicting",
        )
    )


def compute_lateness(positions: DataFrame, window_s: int = 300) -> DataFrame:
    """Compute arrival delay statistics per expressway and event-time window."""
    group_cols = ("xway", "window_end")
    delays = positions.select(
        "xway",
        clock.window_end(window_s),
        clock.arrival_delay_s().try_cast("int").alias("delay_s"),
    )
    delay_s, n = F.col("delay_s"), F.col("n")
    return (
        histogram(delays, group_cols, "delay_s")
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_reports"),
            F.sum(F.when(delay_s > MAX_DELAY_S, n).otherwise(0)).alias("n_late"),
            F.sum(F.when(delay_s < 0, n).otherwise(0)).alias("n_ahead"),
            percentile("delay_s", 50),
            percentile("delay_s", 99),
            F.max(delay_s).alias("max_delay_s"),
        )
    )


def reporting_gaps(positions: DataFrame) -> DataFrame:
    """Find gaps between consecutive reports of a vehicle that neither left nor entered the road.

    Positions are first deduplicated to one per second, which bounds the row count per vehicle id.
    """
    vehicle_road_window = Window.partitionBy("vid", *ROAD).orderBy("from_s")
    gap_s = F.col("to_s").cast("long") - F.col("from_s")
    n_missed = (F.ceil(gap_s / REPORT_INTERVAL_S) - 1).cast("int")
    return (
        repartition_by_key(positions, ["vid", *ROAD])
        .groupBy("vid", *ROAD, F.col("time_s").alias("from_s"))
        .agg(
            F.min("seg").alias("from_seg"),
            F.min_by("lane", pack_sort_key("seg", "lane")).alias("from_lane"),
        )
        .withColumns(
            {
                "to_s": F.lead("from_s").over(vehicle_road_window),
                "to_seg": F.lead("from_seg").over(vehicle_road_window),
                "to_lane": F.lead("from_lane").over(vehicle_road_window),
            }
        )
        .filter(
            (gap_s > REPORT_INTERVAL_S)
            & (F.col("from_lane") != schema.EXIT_LANE)
            & (F.col("to_lane") != schema.ENTRY_LANE)
        )
        .select(
            "vid",
            *ROAD,
            "from_s",
            "to_s",
            "from_seg",
            "to_seg",
            n_missed.alias("n_missed"),
        )
    )


def find_cloned_vehicle_ids(records: DataFrame) -> DataFrame:
    """Find ids with position jumps too fast for a single vehicle, and when the jumps occurred."""
    positions = feed.positions(records).drop("speed")
    in_range = positions.filter(F.col("seg").between(schema.FIRST_SEG, schema.LAST_SEG))
    jumps = ordering.apply_in_travel_order(
        partial(_find_position_jumps, in_range), HotKeys.of(records)
    )
    return jumps.groupBy("vid").agg(
        F.count("*").alias("n_jumps"),
        F.min("time_s").alias("first_jump_s"),
        F.max("time_s").alias("last_jump_s"),
    )


def _find_position_jumps(
    positions: DataFrame, walk: ordering.WindowStrategy
) -> DataFrame:
    transitions = walk.with_previous(
        walk.share_of(positions),
        {"from_s": "time_s", "from_xway": "xway", "from_seg": "seg"},
    )
    is_within_interval = (
        F.col("time_s").cast("long") - F.col("from_s") <= REPORT_INTERVAL_S
    )
    is_too_far = (F.col("xway") != F.col("from_xway")) | (
        F.abs(F.col("seg") - F.col("from_seg")) > MAX_SEGMENT_STEP
    )
    return transitions.filter(is_within_interval & is_too_far)
