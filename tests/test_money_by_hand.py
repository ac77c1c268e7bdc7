"""Tests for revenue reports, statements and live billing with hand-computed expected values."""

from milepost import schema
from milepost.plans import answers, live, spending, tolling
from tests.support import position, congestion_reports, record, values

# Fifty slow vehicles report from segment 5 early in the first minute. Vehicles 1 to 3 bring the
# count to 53, for a toll of 18. Vehicle 1 continues, vehicle 2 exits and vehicle 3 stops reporting.
CONGESTION_REPORTS = [
    *congestion_reports(50, 0, 5, speed=35),
    *(position(vid, 30, 5, 35) for vid in (1, 2, 3)),
    position(1, 90, 6),
    position(2, 90, 6, lane=4),
]
# One more vehicle raises the toll to 32, but only when late records are included.
LATE_REPORT = position(9, 0, 5, 35, delay=31)


def test_account_totals_count_quotes_and_sum_charges(run_on):
    assert values(run_on(tolling.account_totals, CONGESTION_REPORTS)) == [
        (1, 2, 18),
        (2, 2, 0),
        (3, 1, 0),
    ]


def test_quotes_are_classified_as_charged_cancelled_or_open(run_on):
    assert values(run_on(tolling.quote_outcomes, CONGESTION_REPORTS)) == [
        (0, 0, 5, 3, 54, 18, 18, 18)
    ]


def test_revenue_rollup_counts_distinct_payers_across_directions(run_on):
    return_trip_rows = [
        *congestion_reports(50, 120, 9, dir=1),
        position(1, 150, 9, dir=1),
        position(1, 210, 8, dir=1),
    ]
    assert values(
        run_on(tolling.toll_revenue_rollup, [*CONGESTION_REPORTS, *return_trip_rows])
    ) == [
        ("direction", 0, 0, -1, 1, 1, 18),
        ("direction", 0, 1, -1, 1, 1, 2),
        ("expressway", 0, -1, -1, 2, 1, 20),
        ("network", -1, -1, -1, 2, 1, 20),
        ("segment", 0, 0, 5, 1, 1, 18),
        ("segment", 0, 1, 9, 1, 1, 2),
    ]


def test_tariff_what_if_reprices_charges_under_alternative_limits(run_on):
    assert values(
        run_on(tolling.tariff_what_if, CONGESTION_REPORTS),
        "nov_limit",
        "lav_limit",
        "revenue",
    ) == [
        *((40, 30, 0), (40, 40, 338), (40, 50, 338)),
        *((50, 30, 0), (50, 40, 18), (50, 50, 18)),
        *((60, 30, 0), (60, 40, 0), (60, 50, 0)),
    ]


def test_prior_minute_pricing_charges_vehicles_arriving_after_congestion(run_on):
    result = run_on(
        tolling.pricing_rule_comparison,
        [*CONGESTION_REPORTS, position(4, 60, 5), position(4, 120, 6)],
    )
    assert values(result.filter("vid IN (1, 4)")) == [
        (1, 2, 18, 2, 0, -18),
        (4, 0, 0, 2, 18, 18),
    ]


def test_only_reports_delayed_over_30_seconds_cause_adjustments(run_on):
    assert values(
        run_on(tolling.late_billing_adjustments, [*CONGESTION_REPORTS, LATE_REPORT])
    ) == [(1, 18, 32, 14)]
    on_time_report = {**LATE_REPORT, "arrival_s": 30}
    assert (
        values(
            run_on(
                tolling.late_billing_adjustments, [*CONGESTION_REPORTS, on_time_report]
            )
        )
        == []
    )


def test_audit_distinguishes_confirmed_wrong_and_missing_answers(run_on):
    late_request = record(schema.BALANCE_REQUEST, 1, 95, delay=31)
    result = run_on(
        answers.live_answer_audit, [*CONGESTION_REPORTS, LATE_REPORT, late_request]
    )
    assert values(result) == [(0, 2, 3, 3), (2, 0, 0, 1)]


def test_statements_subtotal_last_week_and_break_ties_by_lowest_expressway(run_on):
    history_rows = [
        (1, 0, 0, 99),
        (1, 7, 4, 5),
        (1, 8, 4, 1),
        (1, 8, 2, 6),
        (7, 1, 3, -2),
    ]
    assert values(
        run_on(
            spending.vehicle_statements, CONGESTION_REPORTS, toll_history=history_rows
        )
    ) == [
        (1, 2, 12, 5, 18, 30, 2),
        (2, 0, 0, 0, 0, 0, None),
        (3, 0, 0, 0, 0, 0, None),
        (7, 1, -2, -2, 0, -2, 3),
    ]


def test_top_ten_spenders_are_ranked_per_week_with_ties_broken_by_lowest_id(run_on):
    history_rows = [*((vid, 7, 0, 5) for vid in range(1, 13)), (12, 1, 0, 1)]
    history_rows += [(3, 8, 0, 1), (4, 8, 0, 0), (5, 0, 0, 99)]
    result = run_on(spending.top_spenders, toll_history=history_rows)
    assert values(result, "week_no", "place", "vid", "total_toll") == [
        (1, 1, 12, 6),
        *((1, vid + 1, vid, 5) for vid in range(1, 10)),
        (2, 1, 3, 1),
    ]


def test_rolling_revenue_is_null_when_window_extends_past_history(run_on):
    history_rows = [
        (1, 1, 0, 1),
        (1, 7, 0, 10),
        (1, 8, 0, 100),
        (1, 69, 0, 4),
        (1, 70, 0, 999),
    ]
    result = run_on(spending.rolling_history_revenue, toll_history=history_rows)
    assert values(result.filter("day_no IN (1, 2, 62, 63, 64)")) == [
        (0, 1, 1, 11, -99),
        (0, 2, 0, 110, 0),
        (0, 62, 0, 0, -4),
        (0, 63, 0, 4, None),
        (0, 64, 0, None, None),
    ]


def test_live_notifications_include_charge_and_balance(run_on):
    result = run_on(
        live.stream_toll_notifications,
        [*CONGESTION_REPORTS, LATE_REPORT, position(1, 119, 6)],
    )
    assert values(result, "vid", "time_s", "toll", "charge", "balance") == [
        (1, 30, 18, 0, 0),
        (1, 90, 0, 18, 18),
        (2, 30, 18, 0, 0),
        (2, 90, 0, 0, 0),
        (3, 30, 18, 0, 0),
    ]


def test_live_billing_charges_saved_quote_only_on_leaving_its_segment(run_on):
    saved_accounts = [(1, 100, 4, 8), (3, 5, 5, 2), (7, 9, 1, 1)]
    assert values(
        run_on(
            live.stream_account_state,
            CONGESTION_REPORTS,
            vehicle_accounts=saved_accounts,
        )
    ) == [
        (1, 126, 6, 0),
        (2, 0, 6, 0),
        (3, 5, 5, 2),
        (7, 9, 1, 1),
    ]


def test_live_prior_minute_prices_apply_for_exactly_one_minute(run_on):
    rows = [
        *congestion_reports(52, 0, 5),
        *(position(1, time_s, 5, 10) for time_s in (59, 60, 119, 120)),
    ]
    result = run_on(live.stream_prior_minute_prices, rows).filter("vid = 1")
    assert values(result, "time_s", "lav", "toll") == [
        (59, 0, 0),
        (60, 10, 18),
        (119, 10, 18),
        (120, 10, 0),
    ]


def test_live_expenditures_answer_late_and_duplicate_requests(run_on):
    def make_request(qid, day_no, delay):
        return record(
            schema.EXPENDITURE_REQUEST, 1, 10, delay, qid=qid, xway=0, day_no=day_no
        )

    rows = [
        make_request(1, 2, 0),
        make_request(1, 2, 900),
        make_request(2, 3, -5),
        make_request(3, None, 0),
    ]
    result = run_on(
        live.stream_daily_expenditure, rows, toll_history=[(1, 2, 0, 5), (1, 2, 0, 7)]
    )
    assert values(result, "qid", "expenditure") == [(1, 12), (1, 12), (2, 0), (3, 0)]
