"""Analyze the location, timing and severity of congestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.episodes import EPISODE_KEY, with_episode_start
from milepost.rules import MINUTE_S, STANDARD
from milepost.schema import ROAD, SEGMENT

_FIT_DECIMALS = 8


def forward_fill_speeds(segment_stats: DataFrame) -> DataFrame:
    """Return a row for every minute from each segment's first occupied minute to its last.

    Missing minutes are forward-filled with the latest velocity, and ``lav_age_s`` gives its age.
    """
    segment_window = Window.partitionBy(*SEGMENT)
    measured_at = F.col("measured_at")
    last_occupied = F.max(F.when(F.col("nov") > 0, measured_at)).over(segment_window)
    gap_end = F.lead(measured_at).over(segment_window.orderBy(measured_at)) - MINUTE_S
    valid_minutes = F.sequence(measured_at, "valid_until", F.lit(MINUTE_S))
    age_s = F.col("window_end") - measured_at
    return (
        segment_stats.withColumnRenamed("window_end", "measured_at")
        .withColumn("valid_until", F.least(last_occupied, gap_end))
        .filter(measured_at <= F.col("valid_until"))
        .withColumn("window_end", F.explode(valid_minutes))
        .select(
            *SEGMENT,
            "window_end",
            F.when(age_s == 0, F.col("nov")).otherwise(0).alias("nov"),
            "lav",
            age_s.alias("lav_age_s"),
        )
    )


def find_congestion_episodes(congested_minutes: DataFrame) -> DataFrame:
    """Group each segment's consecutive congested minutes into episodes, with duration and peak."""
    return (
        with_episode_start(congested_minutes, MINUTE_S)
        .groupBy(*EPISODE_KEY)
        .agg(
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("n_minutes"),
            F.max("nov").alias("peak_nov"),
            F.min("lav").alias("min_lav"),
            F.sum("nov").alias("vehicle_minutes"),
        )
    )


def top_bottlenecks(congested_minutes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` segments of each expressway by vehicle-minutes spent in congestion."""
    rank_window = Window.partitionBy("xway").orderBy(
        F.desc("vehicle_minutes"), "dir", "seg"
    )
    return (
        congested_minutes.groupBy(*SEGMENT)
        .agg(F.count("*").alias("n_minutes"), F.sum("nov").alias("vehicle_minutes"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("xway", "place", "dir", "seg", "n_minutes", "vehicle_minutes")
    )


def fit_speed_density(segment_stats: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``lav`` on ``nov`` for each road where ``nov`` varies.

    ``lav_at_50`` is the fitted value at the standard tariff's vehicle count threshold for tolls.
    """
    intercept = F.regr_intercept("lav", "nov")
    slope = F.regr_slope("lav", "nov")
    return (
        segment_stats.groupBy(*ROAD)
        .agg(
            (F.min("nov") < F.max("nov")).alias("varies"),
            F.count("*").alias("n_points"),
            F.round(intercept, _FIT_DECIMALS).alias("intercept"),
            F.round(slope, _FIT_DECIMALS).alias("slope"),
            F.round(intercept + slope * STANDARD.nov_limit, _FIT_DECIMALS).alias(
                "lav_at_50"
            ),
        )
        .filter("varies")
        .drop("varies")
    )
