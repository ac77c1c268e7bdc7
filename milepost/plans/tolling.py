"""Queries for tolls, toll notifications, charges, and revenue."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import closing, settlement
from milepost.operators import billing, feed, revenue, tolls
from milepost.operators.skew import HotKeys
from milepost.rules import STANDARD, Rules
from milepost.sources import storage, tables

TRIAL_NOV_LIMITS = (40, 50, 60)
TRIAL_LAV_LIMITS = (30, 40, 50)


def segment_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toll per occupied segment and minute, waiving it near accidents."""
    return tolls.segment_tolls(tables.positions(spark, data_dir))


def priced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports from the second half of each minute to that minute's toll and velocity."""
    return _build_priced_reports(tables.car_reports(spark, data_dir), STANDARD)


def priced_reports_prior_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every report to the previous minute's toll and velocity."""
    return _build_priced_reports(
        tables.car_reports(spark, data_dir), Rules(prior_minute=True)
    )


def toll_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toll and velocity sent to each vehicle when it enters a segment."""
    return billing.get_toll_notifications(
        billing.ledger(tables.car_reports(spark, data_dir))
    )


def toll_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the charges. A quote is charged on leaving its segment, except by exit ramp."""
    return storage.materialize(
        billing.get_toll_assessments(_build_money_ledger(spark, data_dir)),
        "toll-assessments",
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's running balance after every charge."""
    return billing.running_balance(_build_money_ledger(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's quote count and total charges for the run."""
    return billing.account_totals(_build_money_ledger(spark, data_dir))


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each balance request with the vehicle's total charges as of the request time."""
    records = tables.car_reports(spark, data_dir)
    hot_keys = HotKeys.of(records)
    ledger = billing.ledger(records, hot=hot_keys, money_only=True)
    return billing.answer_balances(feed.balance_requests(records), ledger, hot_keys)


def account_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run's billing results into the saved accounts and return the updated table."""
    accounts = closing.Accounts(spark, storage.scratch_path(spark, "accounts"))
    accounts.open(tables.vehicle_accounts(spark, data_dir))
    accounts.bill(tables.car_reports(spark, data_dir), run_no=1)
    return accounts.read()


def day_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the day's cleaned records and return balances, withholding charges for cloned IDs."""
    records = tables.car_reports(spark, data_dir)
    saved_accounts = tables.vehicle_accounts(spark, data_dir)
    return settlement.settle_day(
        records, saved_accounts, storage.scratch_path(spark, "settlement")
    )


def segment_toll_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tolls restated to include late reports, alongside the originally published values."""
    records = tables.car_reports(spark, data_dir)
    published_tolls = closing.PublishedTolls(
        spark, storage.scratch_path(spark, "published-tolls")
    )
    published_tolls.open(records)
    published_tolls.restate(records)
    return published_tolls.read()


def late_billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's refund or extra charge caused by late reports."""
    return revenue.compute_late_adjustments(tables.car_reports(spark, data_dir))


def toll_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and payers by segment, direction, expressway and network."""
    return revenue.rollup(billing.filter_charges(_build_money_ledger(spark, data_dir)))


def quote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's quoted tolls by outcome: charged, cancelled or still open."""
    return revenue.summarize_quote_outcomes(_build_money_ledger(spark, data_dir))


def pricing_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's charges under current-minute and prior-minute pricing."""
    return revenue.compare_pricing_rules(tables.car_reports(spark, data_dir))


def tariff_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per expressway for the same traffic under nine congestion threshold pairs."""
    tariffs = [
        Rules(nov_limit=nov_limit, lav_limit=lav_limit)
        for nov_limit, lav_limit in product(TRIAL_NOV_LIMITS, TRIAL_LAV_LIMITS)
    ]
    ledger = billing.ledger(tables.car_reports(spark, data_dir))
    return revenue.compute_revenue_by_tariff(billing.filter_charges(ledger), tariffs)


def _build_priced_reports(records: DataFrame, rules: Rules) -> DataFrame:
    positions = feed.positions(records)
    prices = tolls.segment_tolls(positions, rules)
    priced_positions = tolls.price_positions(
        positions, prices, rules, HotKeys.of(records)
    )
    return priced_positions.select(*tolls.PRICED_REPORT_COLUMNS)


def _build_money_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.ledger(tables.car_reports(spark, data_dir), money_only=True)
