"""Hand-calculated test cases for batch and streaming speed, accident and congestion queries."""

from milepost.plans import live, safety, traffic
from tests.support import position, congestion_reports, stopped_reports, values

TWO_VEHICLES = [
    *(
        position(100, time_s, 10, speed)
        for time_s, speed in ((0, 30), (60, 40), (120, 50))
    ),
    *(
        position(100, time_s, 20, speed)
        for time_s, speed in ((180, 40), (240, 180), (300, 80))
    ),
    position(200, 0, 10, 60),
    position(200, 120, 20, 100),
]
ACCIDENT_REPORTS = [*stopped_reports(1, 10), *stopped_reports(2, 10)]


def test_reports_count_in_five_sliding_windows_without_deduplication(run_on):
    rows = [position(1, 59, 5, 10), position(1, 60, 5, 40), position(1, 60, 5, 40)]
    result_df = run_on(traffic.vehicle_average_speed, rows)
    assert values(result_df, "window_end", "n_reports", "mean_speed") == [
        (60, 1, 10),
        *((end, 3, 30) for end in (120, 180, 240, 300)),
        (360, 2, 40),
    ]


def test_streaming_average_velocity_for_two_vehicles(run_on):
    result_df = run_on(live.stream_latest_average_velocity, TWO_VEHICLES)
    assert values(result_df, "seg", "window_end", "lav") == [
        *((10, 60, 45), (10, 120, 47.5), (10, 180, 50), (10, 240, 50), (10, 300, 50)),
        *((10, 360, 45), (10, 420, 50)),
        *(
            (20, 180, 100),
            (20, 240, 70),
            (20, 300, 105),
            (20, 360, 100),
            (20, 420, 100),
        ),
        *((20, 480, 100), (20, 540, 130), (20, 600, 80)),
    ]


def test_streaming_tolls_require_51_vehicles_under_40_mph_outside_accident_zone(run_on):
    cases = [(1, 50, 39), (2, 51, 40), (5, 51, 39), (6, 51, 39)]
    rows = [
        row
        for seg, nov, speed in cases
        for row in congestion_reports(nov, 60, seg, speed)
    ]
    result_df = run_on(
        live.stream_segment_tolls,
        [*ACCIDENT_REPORTS, *rows, position(3, 60, 1, delay=31)],
    )
    assert values(
        result_df.filter("seg < 10"), "seg", "nov", "lav", "in_zone", "toll"
    ) == [
        (1, 50, 39, False, 0),
        (2, 51, 40, False, 0),
        (5, 51, 39, False, 2),
        (6, 51, 39, True, 0),
    ]


def test_streaming_alerts_cover_five_segments_in_30s_detection_window(run_on):
    inside_zone = [position(3, time_s, 6) for time_s in (89, 90, 119, 120)]
    outside_zone = [
        position(4, 100, 5),
        position(5, 100, 11),
        position(6, 100, 10, dir=1),
    ]
    result_df = run_on(
        live.stream_accident_alerts, [*ACCIDENT_REPORTS, *inside_zone, *outside_zone]
    )
    assert values(result_df, "vid", "time_s") == [(1, 90), (2, 90), (3, 90), (3, 119)]


def test_confirmed_accident_requires_same_position_and_four_distinct_reports(run_on):
    different_lanes = [*stopped_reports(3, 20), *stopped_reports(4, 20, lane=2)]
    one_foot_apart = [
        *stopped_reports(5, 30),
        *stopped_reports(6, 30, pos=30 * 5280 + 1),
    ]
    duplicates = [*stopped_reports(7, 40), *stopped_reports(8, 40, (0, 30, 60, 60))]
    result_df = run_on(
        safety.accidents_same_spot,
        [*ACCIDENT_REPORTS, *different_lanes, *one_foot_apart, *duplicates],
    )
    assert values(result_df, "window_end", "pos", "n_stopped") == [(120, 52_800, 2)]


def test_accident_episode_spans_vehicle_changes_but_splits_on_window_gap(run_on):
    rows = [
        *stopped_reports(1, 10, range(0, 210, 30)),
        *stopped_reports(2, 10),
        *stopped_reports(3, 10, range(30, 150, 30)),
        *stopped_reports(4, 10, range(90, 210, 30)),
    ]
    assert values(run_on(safety.accident_episodes, rows)) == [
        (0, 0, 10, 120, 150, 2, 3),
        (0, 0, 10, 210, 210, 2, 2),
    ]


def test_accident_impact_compares_five_minutes_before_and_after(run_on):
    speeds = {-301: 99, -300: 60, -1: 40, 0: 20, 119: 10, 120: 30, 419: 50, 420: 99}
    rows = [
        *ACCIDENT_REPORTS,
        *(position(3, time_s, 6, speed) for time_s, speed in speeds.items()),
    ]
    result_df = run_on(safety.accident_impact, [*rows, position(4, 60, 5)])
    assert values(result_df) == [(0, 0, 10, 120, 120, 3, 50, 3, 40)]


def test_one_minute_with_50_vehicles_ends_congestion_episode(run_on):
    rows = [
        row
        for minute, nov in enumerate((51, 53, 50, 52))
        for row in congestion_reports(nov, 60 * minute, 5)
    ]
    assert values(run_on(traffic.congestion_episodes, rows)) == [
        (0, 0, 5, 60, 120, 2, 53, 10, 104),
        (0, 0, 5, 240, 240, 1, 52, 10, 52),
    ]


def test_top_five_bottlenecks_break_ties_by_direction_and_segment(run_on):
    tied_segments = [(1, 1), (1, 2), (0, 7), (0, 8), (0, 9)]
    rows = [
        row
        for direction, seg in tied_segments
        for row in congestion_reports(51, 0, seg, dir=direction)
    ]
    result_df = run_on(
        traffic.worst_bottlenecks, [*rows, *congestion_reports(52, 0, 50, dir=1)]
    )
    assert values(result_df, "place", "dir", "seg", "vehicle_minutes") == [
        (1, 1, 50, 52),
        (2, 0, 7, 51),
        (3, 0, 8, 51),
        (4, 0, 9, 51),
        (5, 1, 1, 51),
    ]


def test_speed_density_fit_requires_two_distinct_vehicle_counts(run_on):
    rows = [
        *congestion_reports(1, 0, 1, 60),
        *congestion_reports(2, 0, 2, 60),
        *congestion_reports(3, 0, 3, 54),
    ]
    constant_count_rows = [
        *congestion_reports(2, 0, 1, 60, dir=1),
        *congestion_reports(2, 0, 2, 10, dir=1),
    ]
    result_df = run_on(traffic.speed_density_fit, [*rows, *constant_count_rows])
    assert values(result_df) == [(0, 0, 3, 64, -3, -86)]


def test_speed_percentiles_are_computed_per_hour(run_on):
    rows = [
        *(position(vid, 3599, 5, vid) for vid in range(1, 21)),
        position(1, 3600, 5, 70),
    ]
    result_df = run_on(traffic.approx_speed_percentiles, rows)
    assert [row[-3:] for row in values(result_df)] == [(3, 10, 17), (70, 70, 70)]
