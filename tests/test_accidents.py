"""Boundary tests for accident detection, accident zones and alerts."""

import pytest

from milepost import Rules
from milepost.operators import accidents, incidents
from tests.support import (
    to_dataframe,
    position,
    make_positions_df,
    stopped_reports,
    values,
)


def accident_reports(seg, **fields):
    """Build reports for two vehicles detected as stopped in the window ending at 120."""
    return stopped_reports(2 * seg, seg, **fields) + stopped_reports(
        2 * seg + 1, seg, lane=2, **fields
    )


def test_stop_requires_four_reports_within_two_minutes(spark):
    rows = (
        stopped_reports(1, 5, [0, 30, 60])
        + stopped_reports(2, 5)
        + stopped_reports(3, 5, [0, 30, 60, 120])
    )
    stopped_df = accidents.find_stopped_vehicles(make_positions_df(spark, rows))
    assert values(stopped_df, "vid", "window_end") == [(2, 120)]
    assert accidents.detect_accidents(stopped_df).isEmpty()


def test_stop_location_uses_earliest_zero_speed_report(spark):
    rows = (
        stopped_reports(1, 9, [0])
        + stopped_reports(1, 8, [0])
        + stopped_reports(1, 2, [30, 60])
    )
    stopped_df = accidents.find_stopped_vehicles(make_positions_df(spark, rows))
    assert values(stopped_df, "window_end", "seg") == [(90, 8), (120, 8)]


def test_stops_in_opposite_directions_are_not_an_accident(spark):
    rows = stopped_reports(1, 2, dir=0) + stopped_reports(2, 2, dir=1)
    assert accidents.accident_zones(make_positions_df(spark, rows)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "rules", "nearest_by_seg"),
    [
        (accident_reports(2), Rules(), dict.fromkeys(range(-2, 3), 2)),
        (
            accident_reports(10) + accident_reports(12),
            Rules(),
            {**dict.fromkeys(range(6, 11), 10), 11: 12, 12: 12},
        ),
        (accident_reports(10, dir=1), Rules(), dict.fromkeys(range(6, 11), 10)),
        (
            accident_reports(10, dir=1) + accident_reports(12, dir=1),
            Rules(directional=True),
            {10: 10, 11: 10, **dict.fromkeys(range(12, 17), 12)},
        ),
        (stopped_reports(1, 7), Rules(accident_vehicles=1, zone_reach=1), {6: 7, 7: 7}),
    ],
)
def test_zones_map_segments_to_nearest_accident(spark, rows, rules, nearest_by_seg):
    zones_df = accidents.accident_zones(make_positions_df(spark, rows), rules)
    assert values(zones_df, "seg", "accident_seg") == list(nearest_by_seg.items())


@pytest.mark.parametrize(
    ("rules", "alerted_at"),
    [(Rules(), [90, 119]), (Rules(prior_minute=True), [120, 179])],
)
def test_alerts_are_limited_to_configured_time_window(spark, rules, alerted_at):
    passing_reports = [
        position(99, time_s, 8, lane=3) for time_s in (89, 90, 119, 120, 179, 180)
    ]
    positions_df = make_positions_df(spark, accident_reports(10) + passing_reports)
    alerts_df = accidents.build_alerts(
        positions_df, accidents.accident_zones(positions_df), rules
    )
    assert values(alerts_df.filter("vid = 99"), "time_s") == alerted_at


def test_traces_long_accident_chain_to_root(spark):
    chain = [(0, 0, step % 2 * 4, 150 * step, 150 * step + 30) for step in range(37)]
    late_accident = (0, 0, 0, 150 * 37 + 30, 150 * 37 + 30)
    distant_accident = (0, 0, 9, 180, 180)
    incident_schema = (
        "xway long, dir int, seg int, first_window_end int, last_window_end int"
    )
    chains_df = incidents.trace_accident_chains(
        to_dataframe(spark, [*chain, late_accident, distant_accident], incident_schema)
    )
    assert values(chains_df, "root_window_end", "n_steps") == [
        *[(0, step) for step in range(37)],
        (180, 0),
        (150 * 37 + 30, 0),
    ]
