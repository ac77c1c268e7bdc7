"""Readers for the input tables, each stored as a Parquet file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost import schema
from milepost.operators import feed


def car_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed of position reports and requests, with arrival times in seconds."""
    return _read(spark, data_dir, "car_reports", schema.FEED_SCHEMA)


def positions(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid position reports from the recorded feed."""
    return feed.positions(car_reports(spark, data_dir), *extra_columns)


def toll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tolls paid before the run, one row per toll."""
    return _read(spark, data_dir, "toll_history", schema.HISTORY_SCHEMA)


def vehicle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the balances and open quotes saved by an earlier run."""
    return _read(spark, data_dir, "vehicle_accounts", schema.ACCOUNT_SCHEMA)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw report files, one row per line."""
    return _read(spark, data_dir, "report_lines", schema.REPORT_ARCHIVE_SCHEMA)


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw toll history files, one row per line."""
    return _read(spark, data_dir, "history_lines", schema.HISTORY_ARCHIVE_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{table_name}.parquet")
