"""Detect accidents from stopped vehicles, derive the affected zones and alert vehicles in them.

The detection steps take the name of the window column, so that streaming jobs can use them with
Spark's event-time windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock
from milepost.operators import feed
from milepost.operators.joins import binned_range_join
from milepost.operators.skew import NO_HOT_KEYS, HotKeys
from milepost.rules import MINUTE_S, REPORT_INTERVAL_S, STANDARD, STOP_WINDOW_S, Rules
from milepost.schema import DESCENDING, ROAD, SEGMENT, SEGMENT_WINDOW


def find_stopped_vehicles(positions: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Find vehicles with enough zero-speed reports in a two-minute window sliding by 30 seconds."""
    return stopped_per_window(
        _explode_stop_windows(feed.filter_stationary(positions)), rules
    )


def stopped_per_window(
    stationary_reports: DataFrame, rules: Rules = STANDARD, window: str = "window_end"
) -> DataFrame:
    """Find stopped vehicles per window, each with the segment of its first zero-speed report."""
    return (
        stationary_reports.groupBy(window, "vid")
        .agg(
            F.count("*").alias("n_reports"),
            F.min(F.struct("time_s", *SEGMENT)).alias("first"),
        )
        .filter(F.col("n_reports") >= rules.stop_reports)
        .select(window, "vid", *[f"first.{name}" for name in SEGMENT], "n_reports")
    )


def detect_accidents(
    stopped_vehicles: DataFrame, rules: Rules = STANDARD, window: str = "window_end"
) -> DataFrame:
    """Return one row per window and segment with enough stopped vehicles to be an accident."""
    return (
        stopped_vehicles.groupBy(window, *SEGMENT)
        .agg(F.count("*").alias("n_stopped"))
        .filter(F.col("n_stopped") >= rules.accident_vehicles)
    )


def zone_segments(rules: Rules = STANDARD) -> Column:
    """Return the array of segments affected by an accident at the row's ``dir`` and ``seg``."""
    seg = F.col("seg").cast("long")
    end_offset = F.when(_extends_upward(rules), rules.zone_reach).otherwise(
        -rules.zone_reach
    )
    return F.array_compact(F.sequence(seg, seg + end_offset).try_cast("array<int>"))


def explode_affected_segments(
    accidents: DataFrame, rules: Rules = STANDARD, window: str = "window_end"
) -> DataFrame:
    """Explode accidents to one row per affected segment, so proximity checks are equi-joins."""
    affected_seg = F.explode(zone_segments(rules)).alias("seg")
    return accidents.select(
        window, *ROAD, affected_seg, F.col("seg").alias("accident_seg")
    )


def merge_zones(
    affected_segments: DataFrame, rules: Rules = STANDARD, window: str = "window_end"
) -> DataFrame:
    """Merge overlapping zones into one row per window and segment, keeping the nearest accident."""
    nearest_seg = F.when(_extends_upward(rules), F.max("accident_seg")).otherwise(
        F.min("accident_seg")
    )
    return affected_segments.groupBy(window, *SEGMENT).agg(
        nearest_seg.alias("accident_seg")
    )


def accident_zones(positions: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Run accident detection end to end and return the affected segments every 30 seconds."""
    accidents = detect_accidents(find_stopped_vehicles(positions, rules), rules)
    return merge_zones(explode_affected_segments(accidents, rules), rules)


def build_alerts(
    positions: DataFrame,
    zones: DataFrame,
    rules: Rules = STANDARD,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Build one alert per position report inside a zone, including those from stopped vehicles.

    ``zones`` is read twice, so materialize or cache it first.
    """
    if rules.prior_minute:
        minute_end = F.col("window_end") + F.pmod("window_end", F.lit(MINUTE_S))
        zones = merge_zones(zones.withColumn("window_end", minute_end), rules)
        zone_window_end = clock.previous_window_end(MINUTE_S)
    else:
        zone_window_end = clock.window_end(REPORT_INTERVAL_S)
    reports = positions.select("*", zone_window_end)
    alerts = binned_range_join(reports, zones, SEGMENT_WINDOW, hot.is_hot_segment())
    return alerts.select("vid", "time_s", *SEGMENT, "accident_seg")


def detect_colocated_accidents(
    positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Detect accidents strictly, requiring multiple vehicles stopped in the same lane and ``pos``.

    Unlike :func:`find_stopped_vehicles`, this deduplicates reports before counting them.
    """
    location_key = (*ROAD, "lane", "pos")
    stationary_reports = feed.filter_stationary(positions).filter(F.col("pos") >= 0)
    return (
        _explode_stop_windows(
            stationary_reports.select("vid", "time_s", *location_key).distinct()
        )
        .groupBy("window_end", *location_key, "vid")
        .agg(F.count("*").alias("n_reports"))
        .filter(F.col("n_reports") >= rules.stop_reports)
        .groupBy("window_end", *location_key)
        .agg(F.count("*").alias("n_stopped"))
        .filter(F.col("n_stopped") >= rules.accident_vehicles)
    )


def _explode_stop_windows(stationary_reports: DataFrame) -> DataFrame:
    return stationary_reports.select(
        "*", clock.sliding_window_ends(STOP_WINDOW_S, REPORT_INTERVAL_S)
    )


def _extends_upward(rules: Rules) -> Column:
    return F.lit(rules.directional) & (F.col("dir") == DESCENDING)
