"""Tests for segment vehicle counts and velocities against hand-calculated values."""

from pyspark.sql import functions as F

from milepost.functions import tariff
from milepost.operators import congestion, segments
from tests.support import to_dataframe, position, make_positions_df, values


def test_vehicle_is_counted_once_per_segment_and_window(spark):
    routes = {
        (100, 0): [0, 10, 20, 30],
        (200, 2): [0, 20, 40, 60],
        (300, 5): [0, 0, 10, 10],
        (400, 7): [0, 10, 20, 30],
    }
    positions = make_positions_df(
        spark,
        [
            position(vid, start_s + 30 * step, seg)
            for (vid, start_s), route in routes.items()
            for step, seg in enumerate(route)
        ],
    )
    expected = [(60, 0, 4), (60, 10, 2), (60, 20, 1)]
    expected += [(120, 10, 1), (120, 20, 2), (120, 30, 2), (120, 40, 1), (120, 60, 1)]
    for counts in (
        segments.number_of_vehicles(positions),
        segments.compute_segment_stats(positions),
    ):
        assert values(counts, "window_end", "seg", "nov") == expected


def test_velocity_is_mean_of_per_vehicle_means(spark):
    readings = [
        (100, 0, 10, 30),
        (100, 60, 10, 40),
        (100, 120, 10, 50),
        (200, 0, 10, 60),
    ]
    readings += [
        (100, 180, 20, 40),
        (100, 240, 20, 180),
        (100, 300, 20, 80),
        (200, 120, 20, 100),
    ]
    positions = make_positions_df(spark, [position(*reading) for reading in readings])
    velocities = values(
        segments.latest_average_velocity(positions), "seg", "window_end", "lav"
    )
    assert velocities == [
        *zip([10] * 7, range(60, 421, 60), [45, 47.5, 50, 50, 50, 45, 50]),
        *zip([20] * 8, range(180, 601, 60), [100, 70, 105, 100, 100, 100, 130, 80]),
    ]


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    times = [-61, -60, -1, 0, 59, 60, 299, 300]
    positions = make_positions_df(
        spark, [position(1, time_s, seg) for seg, time_s in enumerate(times)]
    )
    by_segment = segments.segment_statistics(positions).groupBy("seg")
    assert values(
        by_segment.agg(F.min("window_end"), F.max("window_end"), F.count("*"))
    ) == [
        (seg, first_end, first_end + 240, 5)
        for seg, first_end in enumerate([-60, 0, 0, 60, 60, 120, 300, 360])
    ]


def test_velocity_rounding_ignores_floating_point_error_at_midpoint(spark):
    midpoint = 39 + 127 / 128
    means = to_dataframe(
        spark, [(midpoint - 1e-13,), (midpoint,), (midpoint + 1e-13,)], "mean double"
    )
    assert values(means.select(tariff.round_velocity("mean"))) == [(39.992188,)] * 3


def test_velocity_is_forward_filled_through_empty_minutes(spark):
    positions = make_positions_df(
        spark, [position(1, 0, 5, speed=20), position(2, 420, 5, speed=70)]
    )
    filled_df = congestion.forward_fill_speeds(segments.segment_statistics(positions))
    assert values(filled_df, "window_end", "nov", "lav", "lav_age_s") == [
        (60, 1, 20, 0),
        *[(window_end, 0, 20, 0) for window_end in (120, 180, 240, 300)],
        (360, 0, 20, 60),
        (420, 0, 20, 120),
        (480, 1, 70, 0),
    ]
