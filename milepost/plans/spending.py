"""Queries for historical toll spending and for merging the current run into that history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import closing
from milepost.operators import billing, feed, history, sketches
from milepost.sources import storage, tables


def daily_toll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the toll history by vehicle, day and expressway."""
    return history.daily_totals(tables.toll_history(spark, data_dir)).drop("n_tolls")


def daily_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each expenditure request with the total for its vehicle, day and expressway."""
    requests = feed.expenditure_requests(tables.car_reports(spark, data_dir))
    return history.answer_expenditures(requests, daily_toll_totals(spark, data_dir))


def history_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace provisional daily totals with the run's charges and return the updated table."""
    totals = closing.DailyTotals(spark, storage.scratch_path(spark, "daily-totals"))
    totals.open(tables.toll_history(spark, data_dir))
    ledger = billing.ledger(tables.car_reports(spark, data_dir), money_only=True)
    totals.close_day(billing.filter_charges(ledger))
    return totals.read()


def vehicle_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one statement per vehicle from its toll history and its charges in the run."""
    ledger = billing.ledger(tables.car_reports(spark, data_dir), money_only=True)
    return history.build_statements(
        daily_toll_totals(spark, data_dir), billing.account_totals(ledger)
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles by tolls paid, per expressway and week of history."""
    return history.top_spenders(tables.toll_history(spark, data_dir))


def rolling_history_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and week-over-week revenue per expressway."""
    return history.rolling_revenue(tables.toll_history(spark, data_dir))


def approx_rolling_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying vehicles per expressway over a rolling seven-day window."""
    return sketches.estimate_rolling_payers(tables.toll_history(spark, data_dir))
