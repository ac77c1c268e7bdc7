"""Check that each model beats its baseline on held-out data, without leakage from future data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.models import demand, durations, styles, traffic
from milepost.plans import forecasts, sql
from milepost.schema import SEGMENT_WINDOW
from milepost.sources import tables
from tests.support import to_dataframe, position, make_positions_df, run_sql, values

KEY = list(SEGMENT_WINDOW)
CUTOFF_S = 8400


@pytest.fixture(params=["patterned_dir", "recorded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stated(data_dir):
    """Return a helper that runs a named SQL statement and returns a pandas DataFrame."""
    return lambda name: run_sql(data_dir, sql.load_statement(name)).to_pandas()


@pytest.fixture
def other_future(spark, data_dir):
    """Return the positions with speed set to 0 from ``CUTOFF_S`` onward, for leakage checks."""
    speed = F.when(F.col("time_s") < CUTOFF_S, F.col("speed")).otherwise(0)
    return tables.positions(spark, data_dir).withColumn("speed", speed)


def to_sorted_rows(pdf, columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def has_event_at_offsets(examples, events, offsets):
    """Flag each example whose segment has an event at any of the offsets from its window end."""
    event_keys = set(to_sorted_rows(events, KEY))
    return [
        any((window_end + offset, *segment) in event_keys for offset in offsets)
        for window_end, *segment in examples[KEY].itertuples(index=False)
    ]


def assert_same_predictions(expected_pdf, actual_df, join_keys, prediction_col):
    joined = expected_pdf.merge(actual_df.toPandas(), on=join_keys)
    assert len(joined) == len(expected_pdf) > 0
    np.testing.assert_allclose(
        joined[f"{prediction_col}_x"], joined[f"{prediction_col}_y"], atol=1e-6
    )


def test_velocity_forecast(spark, data_dir, stated, other_future):
    result = forecasts.segment_speed_forecast(spark, data_dir).toPandas()
    minute_stats = stated("segment_statistics")
    labels = minute_stats.assign(
        window_end=minute_stats.window_end - 300, actual_lav=minute_stats.lav
    )
    examples = minute_stats.merge(labels[[*KEY, "actual_lav"]]).query(
        "window_end >= 7200"
    )
    assert to_sorted_rows(result, result.columns[:-1]) == to_sorted_rows(
        examples, result.columns[:-1]
    )

    error = np.linalg.norm(result.predicted_lav - result.actual_lav)
    assert error < 0.8 * np.linalg.norm(result.lav - result.actual_lav)
    perturbed_result = traffic.forecast_velocity(other_future)
    assert_same_predictions(
        result[result.window_end <= CUTOFF_S], perturbed_result, KEY, "predicted_lav"
    )


def test_congestion_forecast(spark, data_dir, stated, other_future):
    result = forecasts.congestion_forecast(spark, data_dir).toPandas()
    vehicle_counts = stated("number_of_vehicles")
    congested = stated("congested_segments")
    examples = vehicle_counts[
        vehicle_counts.window_end.between(7200, vehicle_counts.window_end.max() - 120)
    ]
    examples = examples.assign(
        congested_now=has_event_at_offsets(examples, congested, [0]),
        congested_later=has_event_at_offsets(examples, congested, [120]),
    )
    assert to_sorted_rows(result, result.columns[:-1]) == to_sorted_rows(
        examples, result.columns[:-1]
    )

    assert result.probability.between(0, 1).all()
    baseline_error = min(
        result.congested_later.sum(),
        (result.congested_later != result.congested_now).sum(),
    )
    assert (
        (result.probability - result.congested_later) ** 2
    ).sum() < 0.8 * baseline_error
    perturbed_result = traffic.forecast_congestion(other_future)
    assert_same_predictions(
        result[result.window_end <= CUTOFF_S], perturbed_result, KEY, "probability"
    )


def test_accident_risk(spark, data_dir, stated, other_future):
    result = forecasts.accident_risk_scores(spark, data_dir).toPandas()
    vehicle_counts = stated("number_of_vehicles")
    accidents = stated("accidents")
    examples = vehicle_counts[
        vehicle_counts.window_end.between(7200, vehicle_counts.window_end.max() - 300)
    ]
    examples = examples[np.logical_not(has_event_at_offsets(examples, accidents, [0]))]
    examples = examples.assign(
        accident_follows=has_event_at_offsets(examples, accidents, range(30, 301, 30))
    )
    assert to_sorted_rows(result, result.columns[:-1]) == to_sorted_rows(
        examples, result.columns[:-1]
    )

    assert result.risk.between(0, 1).all()
    positive_scores = result.risk[result.accident_follows]
    negative_scores = result.risk[~result.accident_follows]
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        > 0.95
    )
    perturbed_result = traffic.score_accident_risk(other_future)
    assert_same_predictions(
        result[result.window_end <= CUTOFF_S], perturbed_result, KEY, "risk"
    )


def test_trip_durations(spark, data_dir, stated, other_future):
    result = forecasts.trip_duration_model(spark, data_dir).toPandas()
    trips = stated("trips").query(
        "exited and 0 <= entry_seg <= 99 and 0 <= exit_seg <= 99"
    )
    trips = trips.assign(duration_s=trips.end_s - trips.start_s)
    examples = trips.query("start_s >= 7200")
    assert to_sorted_rows(result, result.columns[:-1]) == to_sorted_rows(
        examples, result.columns[:-1]
    )

    baseline_s = trips.query("end_s < 7200").duration_s.median()
    error = (result.predicted_s - result.duration_s).abs().mean()
    assert error < 0.7 * (baseline_s - result.duration_s).abs().mean()
    perturbed_result = durations.predict_durations(other_future)
    trip_key = ["vid", "xway", "dir", "start_s"]
    assert_same_predictions(
        result[result.start_s <= CUTOFF_S], perturbed_result, trip_key, "predicted_s"
    )


def test_demand_forecast(spark, data_dir, stated):
    result = forecasts.daily_demand_forecast(spark, data_dir).toPandas()
    daily_stats = stated("history_days")
    assert to_sorted_rows(result, result.columns[:-1]) == to_sorted_rows(
        daily_stats[daily_stats.day_no <= 7], result.columns[:-1]
    )

    baseline = result.xway.map(
        daily_stats[daily_stats.day_no > 7].groupby("xway").n_entries.mean()
    )
    error = (result.predicted_entries - result.n_entries).abs().sum()
    assert error < 0.7 * (baseline - result.n_entries).abs().sum()
    train_only_result = demand.forecast_week(
        tables.toll_history(spark, data_dir).where("day_no > 7")
    )
    assert_same_predictions(
        result, train_only_result, ["xway", "day_no"], "predicted_entries"
    )


def test_driver_clusters_are_compact_and_ordered_by_speed(spark, data_dir):
    result = forecasts.driver_profiles(spark, data_dir).toPandas()
    features = result[list(styles.DRIVING_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[result.profile == profile].mean(axis=0) for profile in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == result.profile).mean() > 0.98
    assert ((points - centroids[result.profile]) ** 2).sum() < 0.55 * (points**2).sum()


def test_driving_features_use_only_moving_reports_in_travel_lanes(spark):
    included_rows = [position(1, 0, 5, speed=40, lane=1)] * 8 + [
        position(1, 0, 5, speed=90, lane=3)
    ] * 2
    excluded_rows = [position(1, 0, 5, speed=0), position(1, 0, 5, lane=4)]
    insufficient_rows = [position(2, 0, 5)] * 9 + [position(2, 0, 5, lane=0)]
    features = styles.compute_driving_features(
        make_positions_df(spark, included_rows + excluded_rows + insufficient_rows)
    )
    assert values(styles.assign_profiles(features)) == [(1, 50, 0.8, 0.2, 0)]


def test_clustering_handles_fewer_distinct_feature_vectors_than_profiles(spark):
    ddl_schema = "vid long, mean_speed double, lane1_share double, lane3_share double"
    vehicles = to_dataframe(
        spark,
        [(1, 70.0, 0.1, 0.0), (2, 30.0, 0.1, 0.0), (3, 30.0, 0.1, 0.0)],
        ddl_schema,
    )
    assert values(styles.assign_profiles(vehicles), "vid", "profile") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_models_fall_back_without_training_data(spark):
    rows = [
        position(1, 7200, 5, 30),
        position(1, 7230, 6, lane=4),
        position(2, 7500, 5, 70),
    ]
    positions = make_positions_df(spark, rows)
    assert values(traffic.forecast_velocity(positions), "lav", "predicted_lav") == [
        (30, 30)
    ]
    assert values(traffic.forecast_congestion(positions), "probability") == [0, 0]
    assert values(durations.predict_durations(positions), "predicted_s") == [120]
