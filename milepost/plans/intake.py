"""Queries for raw file ingestion, feed validation and data cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schema
from milepost.jobs import loading, statistics
from milepost.operators import parsing, quality
from milepost.sources import storage, tables, text


def report_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived report files into a typed table, quarantining malformed lines."""
    output_dir = storage.scratch_path(spark, "report-load")
    with text.unpacked(tables.report_lines(spark, data_dir)) as files:
        return loading.load_reports(
            spark, files, f"{output_dir}/records", f"{output_dir}/quarantine"
        )


def toll_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived history files into daily totals, rejecting malformed files."""
    output_dir = storage.scratch_path(spark, "history-load")
    with text.unpacked(tables.history_lines(spark, data_dir)) as files:
        return loading.load_history(
            spark, files, f"{output_dir}/totals", f"{output_dir}/refusals"
        )


def segment_stats_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment statistics from archived reports, write them as text and read them back."""
    output_dir = storage.scratch_path(spark, "segment-statistics")
    with text.unpacked(tables.report_lines(spark, data_dir)) as files:
        statistics.write_segment_statistics(spark, files, output_dir)
    return statistics.read_segment_statistics(spark, output_dir)


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid line count and parse errors for each archived report file."""
    lines = tables.report_lines(spark, data_dir)
    return parsing.audit_files(parsing.parse_lines(lines, schema.RECORD_SCHEMA))


def refused_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived history files rejected on load, with the errors to fix upstream."""
    lines = tables.history_lines(spark, data_dir)
    return parsing.summarize_malformed_files(
        parsing.find_malformed_lines(lines, schema.HISTORY_SCHEMA)
    )


def split_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into four narrow tables and union them, tagged by name in ``routed_to``."""
    records = tables.car_reports(spark, data_dir)
    split_tables = loading.split_feed(
        records, storage.scratch_path(spark, "split-feed")
    )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            table.withColumn("routed_to", F.lit(name))
            for name, table in split_tables.items()
        ],
    )
    available_columns = set(unioned.columns)
    return unioned.select(
        "routed_to",
        *[name for name in schema.RECORD_SCHEMA.names if name in available_columns],
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined records with their rejection reasons."""
    output_dir = storage.scratch_path(spark, "validation")
    records = tables.car_reports(spark, data_dir)
    return loading.validate_feed(
        records, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def position_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions by vehicle and second, with a copy count and a conflict flag."""
    return quality.deduplicate_positions(tables.positions(spark, data_dir, "arrival_s"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of positions per expressway and five-minute window."""
    return quality.compute_lateness(tables.positions(spark, data_dir, "arrival_s"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a vehicle missed reports while still on the road."""
    return quality.reporting_gaps(tables.positions(spark, data_dir))


def cloned_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose movements are impossible for one vehicle and would cause billing errors."""
    return quality.find_cloned_vehicle_ids(tables.car_reports(spark, data_dir))
