"""Short-term forecasts of velocity, congestion and accident risk for each segment.

Each forecast is a backtest. It trains on examples whose outcome was known by ``training_end_s``
and returns the later ones with both predicted and actual values.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions import clock, tariff
from milepost.models.learning import (
    TRAINING_END_S,
    fit_logistic_regression,
    fit_linear_regression,
)
from milepost.operators import accidents, segments
from milepost.operators.routes import FREE_FLOW_MPH
from milepost.rules import MINUTE_S
from milepost.schema import DESCENDING, ROAD, SEGMENT, SEGMENT_WINDOW
from milepost.sources import storage

# Smooth each segment's running averages with a prior of this many minutes of free-flow traffic.
_PRIOR_MINUTES = 3


def segment_features(positions: DataFrame) -> DataFrame:
    """Compute point-in-time features for each occupied segment at the end of each minute.

    Features include ``nov``, ``lav``, the minute's mean ``speed`` and ``n_standing`` reports, the
    previous minute's count, the segment's running averages, and traffic in neighboring segments.
    """
    minute_stats = positions.groupBy(clock.window_end(MINUTE_S), *SEGMENT).agg(
        F.avg("speed").alias("speed"),
        F.count_if(F.col("speed") == 0).alias("n_standing"),
    )
    cumulative_window = _segment_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_minutes = F.count("*").over(cumulative_window) + _PRIOR_MINUTES
    travel_order = F.col("seg").cast("long") * F.when(
        F.col("dir") == DESCENDING, -1
    ).otherwise(1)
    road_window = Window.partitionBy("window_end", *ROAD).orderBy(travel_order)
    neighbor_window = road_window.rangeBetween(-3, 1)
    counts = {
        "nov_before": _value_at_offset(-MINUTE_S, F.col("nov")),
        "nov_behind": F.sum("nov").over(road_window.rangeBetween(-1, -1)),
        "nov_approaching": F.sum("nov").over(road_window.rangeBetween(-3, -1)),
    }
    averages = {
        "usual_speed": (
            F.sum("speed").over(cumulative_window) + _PRIOR_MINUTES * FREE_FLOW_MPH
        )
        / n_minutes,
        "congested_share": F.count_if(tariff.is_congested()).over(cumulative_window)
        / n_minutes,
        "speed_around": F.sum(F.expr("speed * nov")).over(neighbor_window)
        / F.sum("nov").over(neighbor_window),
    }
    return (
        segments.compute_segment_stats(positions)
        .join(minute_stats, list(SEGMENT_WINDOW))
        # Each road has only one row per segment and minute, and all windows reuse this shuffle.
        .repartition(*ROAD)
        .withColumns({**counts, **averages})
        .fillna(0, list(counts))
    )


def forecast_velocity(
    positions: DataFrame, horizon_s: int = 300, training_end_s: int = TRAINING_END_S
) -> DataFrame:
    """Predict ``lav`` after ``horizon_s`` for segments that are occupied at both times."""
    labelled = segment_features(positions).withColumn(
        "actual_lav", _value_at_offset(horizon_s, F.col("lav"))
    )
    examples = storage.materialize(
        labelled.dropna(subset="actual_lav"), "velocity-examples"
    )
    # Interaction terms: each speed's predictive value depends on current and approaching volume.
    speeds = [F.col(name) for name in ("lav", "speed", "usual_speed", "speed_around")]
    log_counts = [F.log1p("nov"), F.log1p("nov_approaching")]
    features = [
        *_congestion_features(),
        F.col("usual_speed"),
        F.col("speed_around"),
        *[speed * log_count for speed in speeds for log_count in log_counts],
    ]
    training, holdout = _train_test_split(examples, horizon_s, training_end_s)
    prediction = fit_linear_regression(
        training, features, "actual_lav", default=F.col("lav")
    )
    return holdout.select(
        *SEGMENT_WINDOW, "lav", "actual_lav", prediction.alias("predicted_lav")
    )


def forecast_congestion(
    positions: DataFrame, horizon_s: int = 120, training_end_s: int = TRAINING_END_S
) -> DataFrame:
    """Predict the ``probability`` that each occupied segment is congested after ``horizon_s``."""
    labelled = (
        segment_features(positions)
        .withColumn("congested_now", tariff.is_congested())
        .withColumn(
            "congested_later", _value_at_offset(horizon_s, F.col("congested_now"))
        )
        .fillna({"congested_later": False})
    )
    examples = storage.materialize(labelled, "congestion-examples")
    baseline = F.col("congested_now").cast("double")
    training, holdout = _train_test_split(examples, horizon_s, training_end_s)
    probability = fit_logistic_regression(
        training,
        [baseline, *_congestion_features()],
        "congested_later",
        default=baseline,
    )
    return holdout.filter(_is_outcome_observed(examples, horizon_s)).select(
        *SEGMENT_WINDOW,
        "congested_now",
        "congested_later",
        probability.alias("probability")
    )


def score_accident_risk(
    positions: DataFrame, horizon_s: int = 300, training_end_s: int = TRAINING_END_S
) -> DataFrame:
    """Predict accident ``risk`` within ``horizon_s`` for each occupied, accident-free segment."""
    detected_s = F.col("detected_s")
    last_minute_end = detected_s - F.pmod(detected_s, F.lit(MINUTE_S))
    lookback_window_ends = F.sequence(
        last_minute_end, detected_s - horizon_s, F.lit(-MINUTE_S)
    )
    outcomes = (
        accidents.detect_accidents(accidents.find_stopped_vehicles(positions))
        .withColumnRenamed("window_end", "detected_s")
        .withColumn("window_end", F.explode(lookback_window_ends))
        .groupBy(*SEGMENT_WINDOW)
        .agg(F.min(detected_s).alias("next_accident_s"))
    )
    labelled = segment_features(positions).join(outcomes, list(SEGMENT_WINDOW), "left")
    segment_minutes = storage.materialize(labelled, "accident-examples")
    examples = segment_minutes.filter(
        ~F.col("next_accident_s").eqNullSafe(F.col("window_end"))
    ).withColumn("accident_follows", F.col("next_accident_s").isNotNull())
    training, holdout = _train_test_split(examples, horizon_s, training_end_s)
    stationary_share = F.col("n_standing") / (F.col("n_standing") + F.col("nov"))
    risk = fit_logistic_regression(
        training, _congestion_features(), "accident_follows", default=stationary_share
    )
    return holdout.filter(_is_outcome_observed(segment_minutes, horizon_s)).select(
        *SEGMENT_WINDOW, "accident_follows", risk.alias("risk")
    )


def _congestion_features() -> list[Column]:
    """Return features for a segment's occupancy, speed and approaching traffic."""
    count_columns = ("nov", "nov_before", "nov_behind", "nov_approaching", "n_standing")
    average_columns = ("lav", "speed", "congested_share")
    return [*map(F.log1p, count_columns), *map(F.col, average_columns)]


def _segment_time_window() -> WindowSpec:
    return Window.partitionBy(*SEGMENT).orderBy("window_end")


def _value_at_offset(offset_s: int, value: Column) -> Column:
    """Return the segment's ``value`` exactly ``offset_s`` later, or null if there is no row."""
    return F.max(value).over(_segment_time_window().rangeBetween(offset_s, offset_s))


def _train_test_split(
    examples: DataFrame, horizon_s: int, training_end_s: int
) -> tuple[DataFrame, DataFrame]:
    window_end = F.col("window_end")
    training = examples.filter(window_end <= training_end_s - horizon_s)
    return training, examples.filter(window_end >= training_end_s)


def _is_outcome_observed(segment_minutes: DataFrame, horizon_s: int) -> Column:
    """Return whether the data extends at least ``horizon_s`` past the row."""
    last_window_end = segment_minutes.agg(F.max("window_end")).first()[0]
    return F.col("window_end") <= F.lit(last_window_end).cast("int") - horizon_s
