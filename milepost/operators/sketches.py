"""Aggregations using sketches and histograms that merge across tasks, periods and expressways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock
from milepost.operators.percentiles import histogram, percentile
from milepost.rules import HOUR_S, WEEK_DAYS
from milepost.schema import ALL, OLDEST_DAY, RUN_DAY, SEGMENT_WINDOW

QUARTER_HOUR_S = 900
SPEED_PERCENTILES = (15, 50, 85)

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_BUCKETS = 14


def build_vehicle_sketches(positions: DataFrame) -> DataFrame:
    """Count reports and build an HLL sketch of vehicle IDs per expressway and quarter hour."""
    return positions.groupBy("xway", clock.window_end(QUARTER_HOUR_S)).agg(
        F.count("*").alias("n_reports"), _vehicle_sketch_agg()
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles at quarter-hour, expressway and network grain.

    Requires only the output of :func:`build_vehicle_sketches`.
    """
    grain = F.lit(["quarter", "expressway", "network"])[F.bit_count(F.grouping_id())]
    return (
        sketches.rollup("xway", "window_end")
        .agg(
            grain.alias("grain"),
            F.sum("n_reports").alias("n_reports"),
            _merged_estimate().alias("approx_vehicles"),
        )
        .fillna({"xway": ALL, "window_end": ALL})
        .select("grain", "xway", "window_end", "n_reports", "approx_vehicles")
    )


def compute_speed_percentiles(positions: DataFrame) -> DataFrame:
    """Compute the 15th, 50th and 85th speed percentiles per segment and hour.

    Speed has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    return (
        histogram(
            positions.select("*", clock.window_end(HOUR_S)), SEGMENT_WINDOW, "speed"
        )
        .groupBy(*SEGMENT_WINDOW)
        .agg(
            F.sum("n").alias("n_reports"),
            *[percentile("speed", percent) for percent in SPEED_PERCENTILES],
        )
    )


def estimate_rolling_payers(history: DataFrame) -> DataFrame:
    """Count payments and estimate distinct payers per expressway over a rolling seven-day window.

    Each window covers ``day_no`` and the six days before it. The history is sketched once per
    day, and only the sketches are replicated across windows.
    """
    day_no = F.col("day_no")
    return (
        history.dropna()
        .filter((F.col("toll") > 0) & day_no.between(RUN_DAY + 1, OLDEST_DAY))
        .groupBy("xway", "day_no")
        .agg(F.count("*").alias("n_payments"), _vehicle_sketch_agg())
        .withColumn("day_no", F.explode(F.sequence(day_no - WEEK_DAYS + 1, day_no)))
        .filter(day_no.between(RUN_DAY + 1, OLDEST_DAY - WEEK_DAYS + 1))
        .groupBy("xway", "day_no")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            _merged_estimate().alias("approx_payers"),
        )
    )


def _vehicle_sketch_agg() -> Column:
    return F.hll_sketch_agg("vid", _LOG2_BUCKETS).alias("vehicles")


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("vehicles"))
