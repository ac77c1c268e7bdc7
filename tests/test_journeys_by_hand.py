"""Tests for trips, travel times and onward tolls with hand-computed expected values."""

import pytest

from milepost.models import durations
from milepost.operators import routes
from milepost.plans import journeys
from milepost.schema import TRAVEL_TIME_REQUEST
from tests.support import (
    to_dataframe,
    position,
    make_positions_df,
    congestion_reports,
    record,
    values,
)


def test_trip_ends_after_reporting_gap_over_two_minutes(run_on):
    rows = [
        position(1, 0, 5, 20),
        position(1, 120, 7, 40, lane=4),
        position(1, 241, 9, 60),
    ]
    assert values(run_on(journeys.trips, [*rows, position(1, 60, 6, dir=1)])) == [
        (1, 0, 0, 0, 120, 5, 7, 2, 30, True),
        (1, 0, 0, 241, 241, 9, 9, 1, 60, False),
        (1, 0, 1, 60, 60, 6, 6, 1, 50, False),
    ]


def test_flows_count_completed_trips_and_distinct_vehicles(run_on):
    def make_trip(vid, start_s, duration_s, lane=4):
        return [
            position(vid, start_s, 5),
            position(vid, start_s + duration_s, 7, lane=lane),
        ]

    rows = [
        *make_trip(1, 0, 30),
        *make_trip(1, 900, 60),
        *make_trip(2, 0, 120),
        *make_trip(3, 0, 90, lane=1),
    ]
    result = run_on(journeys.origin_destination_flows, rows)
    assert values(result) == [(0, 0, 5, 7, 3, 2, 70, 60, 120)]


def test_toll_is_billed_to_trip_where_it_was_quoted(run_on):
    rows = [*congestion_reports(50, 0, 5), position(1, 30, 5, 10), position(1, 990, 9)]
    result = run_on(journeys.trip_bills, rows).filter("vid = 1")
    assert values(result, "start_s", "n_tolls", "amount") == [(30, 1, 2), (990, 0, 0)]


def test_travel_times_use_last_complete_minute_in_same_direction(run_on):
    request_params = [
        (59, 4, 6),
        (60, 4, 6),
        (119, 5, 5),
        (120, 4, 6),
        (60, 6, 4),
        (60, 4, 100),
    ]
    requests = [
        record(
            TRAVEL_TIME_REQUEST,
            1,
            time_s,
            qid=qid,
            xway=0,
            s_init=start_seg,
            s_end=end_seg,
        )
        for qid, (time_s, start_seg, end_seg) in enumerate(request_params)
    ]
    reports = [*congestion_reports(51, 0, 5), position(1, 0, 6, speed=0)]
    result = run_on(journeys.travel_time_answers, [*reports, *requests])
    assert values(result, "qid", "travel_s", "route_toll") == [
        (0, 180, 0),
        (1, 60 + 360 + 3600, 2),
        (2, 360, 2),
        (3, 180, 0),
        (4, 180, 0),
        (5, None, None),
    ]


def test_onward_tolls_are_averaged_over_all_quotes(run_on):
    rows = [
        *congestion_reports(50, 60, 5),
        *(position(1, 30, 4), position(1, 90, 5, 10), position(1, 150, 6)),
        position(2, 30, 4),
        *(position(3, 90, 5, 10), position(3, 150, 6, lane=4)),
    ]
    result = run_on(journeys.expected_onward_toll, rows)
    assert values(result, "seg", "n_quotes", "onward_toll") == [
        (4, 2, 2),
        (5, 2, 4),
        (6, 2, 0),
    ]


def test_onward_tolls_handle_revenue_exceeding_int64(spark):
    ddl_schema = "time_s int, xway long, dir int, seg int, quote_seg int, charge long"
    entries = to_dataframe(
        spark, [(30, 0, 0, 5, None, None), (90, 0, 0, 6, 5, 2**62)] * 4, ddl_schema
    )
    ledger = entries.withColumns({"quote_xway": entries.xway, "quote_dir": entries.dir})
    result = routes.expected_onward_toll(ledger)
    assert values(result, "seg", "onward_toll") == [(5, 2.0**62), (6, 0)]


def test_single_segment_trip_prediction_uses_same_direction_traffic(spark):
    rows = [
        position(8, 7200, 5, 10),
        position(9, 7200, 5, 90, dir=1),
        position(1, 7260, 5, dir=1),
        position(1, 7290, 5, dir=1, lane=4),
    ]
    predictions = durations.predict_durations(make_positions_df(spark, rows))
    assert values(predictions, "predicted_s") == [pytest.approx(3600 / 90)]
