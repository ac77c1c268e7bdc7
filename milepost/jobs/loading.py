"""Load raw files and the mixed record feed into typed tables, quarantining invalid data."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost import schema
from milepost.operators import feed, history, parsing, quality
from milepost.operators.joins import MAX_BROADCAST_ROWS, salted_join
from milepost.sources import storage, text

log = logging.getLogger(__name__)

_FILE_PARTITION_COLUMNS = ("file_name", "path_id")


@contextmanager
def parsed_files(
    spark: SparkSession,
    path: str,
    layout: StructType,
    kept: Sequence[str] | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse text files and yield their records and malformed lines, valid until the context exits.

    Each line is read and parsed once into a staging table that backs both DataFrames. The records
    contain the ``kept`` fields (all by default). Both include ``file_name`` and ``path_id``.
    """
    fields = kept or layout.names
    is_malformed = F.isnotnull("fault")
    parsed = parsing.parse_lines(
        text.read_lines_with_path_id(spark, path), layout
    ).select(
        *_FILE_PARTITION_COLUMNS,
        *fields,
        F.when(is_malformed, F.col("line_text")).alias("line_text"),
        "fault",
    )
    with storage.workspace(spark, "parsed") as work_dir:
        staged = storage.save(parsed, f"{work_dir}/lines")
        yield (
            staged.filter(~is_malformed).select(*_FILE_PARTITION_COLUMNS, *fields),
            staged.filter(is_malformed).select(
                *_FILE_PARTITION_COLUMNS, "line_text", "fault"
            ),
        )


def load_reports(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load report files into a typed table and return it, quarantining malformed lines.

    Both tables are partitioned by source file, identified by its full path, and a load overwrites
    only the partitions of its own files. New files therefore add rows even if they share a name
    with earlier ones, and reloading a file is idempotent.
    """
    with parsed_files(spark, input_path, schema.RECORD_SCHEMA) as (records, rejects):
        for df, path in ((records, table_path), (rejects, quarantine_path)):
            writer = df.write.partitionBy(*_FILE_PARTITION_COLUMNS).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(path)
    return (
        spark.read.schema(records.schema)
        .parquet(table_path)
        .drop(*_FILE_PARTITION_COLUMNS)
    )


def load_history(
    spark: SparkSession, input_path: str, table_path: str, refusals_path: str
) -> DataFrame:
    """Overwrite the daily toll totals table from history files and return it.

    The table is clustered for lookups. See :func:`accepted_tolls` for when files are rejected.
    """
    with accepted_tolls(spark, input_path, refusals_path) as tolls:
        return storage.save(
            history.cluster_by_day_and_vehicle(history.daily_totals(tolls)), table_path
        )


@contextmanager
def accepted_tolls(
    spark: SparkSession, input_path: str, refusals_path: str
) -> Iterator[DataFrame]:
    """Yield the tolls from well-formed history files, valid until the context exits.

    A partially loaded file would give wrong totals, so one malformed line rejects the whole file.
    Rejected files and their malformed lines are listed in the table at ``refusals_path``.
    """
    with parsed_files(spark, input_path, schema.HISTORY_SCHEMA) as (tolls, malformed):
        storage.save(malformed.drop("path_id"), refusals_path)
        rejected_files = malformed.select(*_FILE_PARTITION_COLUMNS).distinct()
        if n_rejected := rejected_files.count():
            log.warning(
                "%d history files were refused; see %s", n_rejected, refusals_path
            )
        if n_rejected <= MAX_BROADCAST_ROWS:
            yield tolls.join(
                F.broadcast(rejected_files), list(_FILE_PARTITION_COLUMNS), "left_anti"
            )
        else:
            yield salted_join(
                tolls,
                rejected_files,
                _FILE_PARTITION_COLUMNS,
                "left_anti",
                is_hot=F.lit(True),
            )


def split_feed(records: DataFrame, path: str) -> dict[str, DataFrame]:
    """Overwrite one narrow table per record type under ``path`` and return the tables by name."""
    positions = storage.save(feed.positions(records), f"{path}/positions")
    other_tables = {
        "zero_speed": feed.filter_stationary(positions),
        "balance_requests": feed.balance_requests(records),
        "expenditure_requests": feed.expenditure_requests(records),
    }
    saved_tables = {
        name: storage.save(df, f"{path}/{name}") for name, df in other_tables.items()
    }
    return {"positions": positions, **saved_tables}


def validate_feed(
    records: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split typed records into clean and quarantine tables, and return the quarantine table."""
    validated = quality.with_failure_reason(records)
    is_valid = F.col("reason").isNull()
    storage.save(validated.filter(is_valid).drop("reason"), clean_path)
    return storage.save(validated.filter(~is_valid), quarantine_path)
