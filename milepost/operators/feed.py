"""Filter the mixed feed by record type. All filters also accept streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schema
from milepost.functions import clock


def is_position() -> Column:
    """Return whether the record is a position report with no null position columns."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in schema.POSITION_COLUMNS
    )
    return F.expr(f"rec_type = {schema.POSITION_REPORT} AND {not_null_condition}")


def positions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return complete position reports. Duplicates and out-of-range values are kept."""
    return records.filter(is_position()).select(
        *schema.POSITION_COLUMNS, *extra_columns
    )


def filter_stationary(positions: DataFrame) -> DataFrame:
    """Return position reports with zero speed."""
    return positions.filter(F.col("speed") == 0)


def balance_requests(records: DataFrame) -> DataFrame:
    """Return requests for a vehicle's current account balance."""
    return _filter_by_type(records, schema.BALANCE_REQUEST).select(
        "vid", "time_s", "qid"
    )


def expenditure_requests(records: DataFrame) -> DataFrame:
    """Return requests for a vehicle's toll expenditure on a given past day and expressway."""
    requests = _filter_by_type(records, schema.EXPENDITURE_REQUEST)
    return requests.select("vid", "time_s", "qid", "xway", "day_no")


def travel_time_requests(records: DataFrame) -> DataFrame:
    """Return requests for the travel time and cost between two segments."""
    requests = _filter_by_type(records, schema.TRAVEL_TIME_REQUEST)
    return requests.select("time_s", "qid", "xway", "s_init", "s_end")


def filter_on_time(records: DataFrame) -> DataFrame:
    """Return records that arrived in time for the streaming jobs."""
    return records.filter(clock.is_on_time())


def _filter_by_type(records: DataFrame, rec_type: int) -> DataFrame:
    return records.filter(F.col("rec_type") == rec_type)
