"""Predict trip duration at the time a vehicle enters the expressway."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.models.learning import TRAINING_END_S, fit_linear_regression
from milepost.operators import routes, segments, trips
from milepost.operators.skew import HotKeys
from milepost.rules import HOUR_S, TRIP_GAP_S
from milepost.schema import ROAD
from milepost.sources import storage


def predict_durations(
    positions: DataFrame, training_end_s: int = TRAINING_END_S
) -> DataFrame:
    """Return completed trips starting at or after ``training_end_s``, with ``predicted_s``.

    The model corrects the estimate that a travel time request would have received at entry. It
    uses the square root of the delay because queues dissipate before a vehicle passes through
    them. Training trips are rebuilt only from reports before the cutoff.
    """
    segment_stats = storage.materialize(
        segments.compute_segment_stats(positions), "trip-conditions"
    )
    hot = HotKeys.of(positions)
    training_positions = positions.filter(F.col("time_s") < training_end_s)
    training = storage.materialize(
        _build_examples(trips.trips(training_positions), segment_stats, hot),
        "trip-examples",
    )

    miles = F.abs(F.col("exit_seg") - F.col("entry_seg")) + 1
    delay_s = F.greatest(
        F.col("travel_s") - miles * HOUR_S / routes.FREE_FLOW_MPH, F.lit(0)
    )
    prediction = fit_linear_regression(
        training, [miles, F.sqrt(delay_s)], "duration_s", F.col("travel_s")
    )

    # Detecting whether a report starts a trip requires a two-minute lookback.
    holdout_positions = positions.filter(F.col("time_s") >= training_end_s - TRIP_GAP_S)
    holdout_trips = trips.trips(holdout_positions).filter(
        F.col("start_s") >= training_end_s
    )
    return _build_examples(holdout_trips, segment_stats, hot).select(
        "vid",
        *ROAD,
        "start_s",
        "entry_seg",
        "exit_seg",
        "duration_s",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_s"),
    )


def _build_examples(
    all_trips: DataFrame, segment_stats: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return completed trips with their duration and the ``travel_s`` estimated at entry."""
    requests = all_trips.filter("exited").withColumns(
        {
            "duration_s": F.col("end_s") - F.col("start_s"),
            "time_s": F.col("start_s"),
            "s_init": F.col("entry_seg"),
            "s_end": F.col("exit_seg"),
        }
    )
    toll_free_stats = segment_stats.withColumn("toll", F.lit(0))
    valid_requests = requests.filter(routes.is_valid_route())
    return routes.answer_travel_times(
        valid_requests, toll_free_stats, hot, direction=F.col("dir")
    )
