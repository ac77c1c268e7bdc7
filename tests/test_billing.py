"""Hand-computed test cases for tariffs, pricing, charges, and balance and expenditure requests."""

import pytest

from milepost import Rules, schema
from milepost.functions import tariff
from milepost.operators import billing, feed, history, tolls
from milepost.operators.skew import HotKeys
from tests.support import (
    to_dataframe,
    position,
    make_positions_df,
    congestion_reports,
    record,
    stopped_reports,
    values,
)

TOLL_SCHEMA = "window_end int, xway long, dir int, seg int, nov long, lav double, in_zone boolean, toll long"


@pytest.fixture(params=[HotKeys(), HotKeys([1], [(0, 0, 2)])], ids=["ordinary", "hot"])
def ledger_of(spark, request):
    """Build vehicle 1's ledger from ``(time_s, seg, toll, lane)`` steps, with and without hot keys."""

    def build_ledger(*steps, accounts=None):
        rows = [position(1, time_s, seg, lane=lane) for time_s, seg, _, lane in steps]
        toll_rows = {
            (time_s // 60 * 60 + 60, 0, 0, seg, 1, 10.0, False, toll)
            for time_s, seg, toll, _ in steps
        }
        return billing.ledger(
            to_dataframe(spark, rows),
            segment_tolls=to_dataframe(spark, toll_rows, TOLL_SCHEMA),
            accounts=accounts and to_dataframe(spark, accounts, schema.ACCOUNT_SCHEMA),
            hot=request.param,
        )

    return build_ledger


def test_congestion_thresholds_are_exclusive_and_toll_is_quadratic(spark):
    cases = [(50, 10.0), (51, 39.9), (51, 40.0), (60, 10.0), (100_050, 1.0)]
    segment_stats_df = to_dataframe(spark, cases, "nov long, lav double")
    priced_rows = values(segment_stats_df.withColumn("toll", tariff.base_toll()))
    assert [toll for *_, toll in priced_rows] == [0, 2, 0, 200, 2 * 10**10]


def test_toll_is_waived_only_inside_accident_zone(spark):
    rows = (
        stopped_reports(1, 10)
        + stopped_reports(2, 10)
        + congestion_reports(52, 100, 5)
        + congestion_reports(52, 100, 6)
    )
    tolls_df = tolls.segment_tolls(make_positions_df(spark, rows)).filter("nov > 50")
    assert values(tolls_df, "seg", "in_zone", "toll") == [(5, False, 8), (6, True, 0)]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), [(30, 2), (119, 0)]),
        (Rules(prior_minute=True), [(29, 0), (30, 0), (60, 2), (119, 2), (120, 0)]),
    ],
)
def test_reports_are_priced_using_configured_time_window(spark, rules, expected):
    vehicle_reports = [position(1, time_s, 5) for time_s in (29, 30, 60, 119, 120)]
    positions_df = make_positions_df(
        spark, vehicle_reports + congestion_reports(50, 0, 5)
    )
    priced_df = tolls.price_positions(
        positions_df, tolls.segment_tolls(positions_df), rules
    )
    assert values(priced_df.filter("vid = 1"), "time_s", "toll") == expected


def test_toll_quoted_on_segment_entry_is_charged_on_exit(ledger_of):
    ledger_df = ledger_of((30, 1, 8, 1), (30, 1, 8, 1), (90, 1, 18, 1), (150, 2, 2, 1))
    assert values(ledger_df, "time_s", "toll", "charge") == [(30, 8, None), (150, 2, 8)]


def test_exit_lane_cancels_previous_quote_and_receives_new_quote(ledger_of):
    ledger_df = ledger_of((30, 1, 8, 1), (150, 2, 2, 4), (9990, 3, 0, 0))
    assert values(
        billing.get_toll_assessments(ledger_df), "time_s", "quote_seg", "charge"
    ) == [(9990, 2, 2)]


def test_charges_with_same_timestamp_get_separate_running_balances(ledger_of):
    ledger_df = ledger_of(
        (30, 1, 1, 1), (90, 2, 10, 1), (90, 3, 100, 1), (90, 4, 7, 1), (91, 5, 0, 1)
    )
    assert values(
        billing.running_balance(ledger_df), "charge_no", "time_s", "balance"
    ) == [
        (1, 90, 1),
        (2, 90, 11),
        (3, 90, 111),
        (4, 91, 118),
    ]


def test_saved_quote_is_charged_on_segment_exit(ledger_of):
    ledger_df = ledger_of((30, 4, 99, 1), (90, 5, 2, 1), accounts=[(1, 2**40, 4, 8)])
    assert values(billing.closing_accounts(ledger_df)) == [
        (1, 2**40 + 8, 5, 2, True, True)
    ]


def test_balance_includes_charges_at_request_timestamp(spark, ledger_of):
    request_keys = [(1, 149), (1, 150), (1, 150), (2, 150), (None, 150)]
    requests_df = to_dataframe(
        spark, [record(schema.BALANCE_REQUEST, *key) for key in request_keys]
    )
    responses_df = billing.answer_balances(
        feed.balance_requests(requests_df), ledger_of((30, 1, 8, 1), (150, 2, 2, 1))
    )
    assert values(responses_df, "vid", "time_s", "balance") == [
        (None, 150, 0),
        (1, 149, 0),
        (1, 150, 8),
        (1, 150, 8),
        (2, 150, 0),
    ]


def test_expenditure_sums_daily_tolls_and_null_keys_do_not_match(spark):
    history_rows = [(1, 3, 0, 5), (1, 3, 0, 7), (1, 3, 0, None), (1, None, 0, 9)]
    history_df = to_dataframe(spark, history_rows, schema.HISTORY_SCHEMA)
    rows = [
        record(schema.EXPENDITURE_REQUEST, 1, 0, xway=0, day_no=day)
        for day in (3, 4, None)
    ]
    requests_df = feed.expenditure_requests(to_dataframe(spark, rows))
    responses_df = history.answer_expenditures(
        requests_df, history.daily_totals(history_df)
    )
    assert values(responses_df, "day_no", "expenditure") == [(None, 0), (3, 12), (4, 0)]
