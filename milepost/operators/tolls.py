"""Compute tolls per segment and minute, and join them to position reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock, tariff
from milepost.operators import accidents, segments
from milepost.operators.joins import salted_join
from milepost.operators.skew import NO_HOT_KEYS, HotKeys
from milepost.rules import MINUTE_S, REPORT_INTERVAL_S, STANDARD, Rules
from milepost.schema import SEGMENT, SEGMENT_WINDOW

PRICED_REPORT_COLUMNS = ("vid", "time_s", *SEGMENT, "lane", "lav", "toll")


def congested_segments(positions: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the congested segments in each minute, with the base toll before any waiver."""
    return (
        segments.compute_segment_stats(positions)
        .filter(tariff.is_congested(rules))
        .withColumn("tentative_toll", tariff.base_toll(rules))
    )


def price_segments(
    minutes: DataFrame, zones: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add ``in_zone`` and ``toll`` to segment statistics.

    A toll is waived only by an accident zone with the same ``window_end``.
    """
    return (
        minutes.join(zones, list(SEGMENT_WINDOW), "left")
        .withColumn("in_zone", F.col("accident_seg").isNotNull())
        .select(
            *SEGMENT_WINDOW, "nov", "lav", "in_zone", tariff.toll(rules).alias("toll")
        )
    )


def segment_tolls(
    positions: DataFrame, rules: Rules = STANDARD, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the statistics, accident waiver and toll for each occupied segment and minute."""
    zones = accidents.accident_zones(positions, rules)
    return price_segments(segments.compute_segment_stats(positions, hot), zones, rules)


def filter_priceable(positions: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the positions eligible for pricing under ``rules``."""
    if rules.prior_minute:
        return positions
    return positions.filter(
        F.pmod("time_s", F.lit(MINUTE_S)) >= MINUTE_S - REPORT_INTERVAL_S
    )


def price_positions(
    positions: DataFrame,
    tolls: DataFrame,
    rules: Rules = STANDARD,
    hot: HotKeys = NO_HOT_KEYS,
    n_rows: int | None = None,
) -> DataFrame:
    """Enrich each priceable position with its ``nov``, ``lav``, ``in_zone`` and ``toll``.

    A segment that was empty in the applicable minute has no toll row, so its values default to
    zero or false. ``n_rows``, the approximate number of positions, sizes the join and does not
    affect the result.
    """
    window_end_fn = (
        clock.previous_window_end if rules.prior_minute else clock.window_end
    )
    reports = filter_priceable(positions, rules).select("*", window_end_fn(MINUTE_S))
    return (
        salted_join(
            reports, tolls, SEGMENT_WINDOW, is_hot=hot.is_hot_segment(), n_rows=n_rows
        )
        .fillna({"nov": 0, "lav": 0.0, "in_zone": False, "toll": 0})
        .select("vid", "time_s", *SEGMENT, "lane", "nov", "lav", "in_zone", "toll")
    )
