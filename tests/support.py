"""Helpers for building small test inputs and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import schema
from milepost.operators import feed

TABLE_SCHEMAS = {
    "car_reports": schema.FEED_SCHEMA,
    "toll_history": schema.HISTORY_SCHEMA,
    "vehicle_accounts": schema.ACCOUNT_SCHEMA,
    "report_lines": schema.REPORT_ARCHIVE_SCHEMA,
    "history_lines": schema.HISTORY_ARCHIVE_SCHEMA,
}


def record(rec_type, vid, time_s, delay=0, **fields):
    """Build a feed row, defaulting unspecified fields to -1."""
    base_fields = {
        "rec_type": rec_type,
        "vid": vid,
        "time_s": time_s,
        "arrival_s": time_s + delay,
    }
    return {**dict.fromkeys(schema.FEED_SCHEMA.names, -1), **base_fields, **fields}


def position(vid, time_s, seg, speed=50, **fields):
    """Build a position report, defaulting to lane 1 of expressway 0."""
    report_fields = {"xway": 0, "dir": 0, "lane": 1, "pos": seg * 5280, **fields}
    return record(
        schema.POSITION_REPORT, vid, time_s, seg=seg, speed=speed, **report_fields
    )


def stopped_reports(vid, seg, times=(0, 30, 60, 90), **fields):
    """Build zero-speed reports for one vehicle at a fixed position."""
    return [position(vid, time_s, seg, speed=0, **fields) for time_s in times]


def congestion_reports(n_vehicles, time_s, seg, speed=10, **fields):
    """Build one report for each of ``n_vehicles`` vehicles, with IDs starting at 1000."""
    return [position(1000 + n, time_s, seg, speed, **fields) for n in range(n_vehicles)]


def line_of(row):
    """Format a feed row as a CSV line for a report file."""
    return ",".join(
        "" if row[name] is None else str(row[name])
        for name in schema.RECORD_SCHEMA.names
    )


def to_arrow_table(rows, table_schema):
    """Convert dicts or tuples to an Arrow table."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table_schema))


def write_tables(data_dir, rows_by_table):
    """Write one Parquet file for each input table, and return the directory path."""
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_dataframe(spark, rows, table_schema=schema.FEED_SCHEMA):
    """Convert dicts or tuples to a DataFrame."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def make_positions_df(spark, rows, *extra_columns):
    """Build a DataFrame of the position reports in the given feed rows."""
    return feed.positions(to_dataframe(spark, rows), *extra_columns)


def values(df, *columns):
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested."""
    rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_nulls_first
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts, expected_counts = (
        Counter(zip(*table.select(exact_columns).to_pydict().values()))
        for table in (actual, expected)
    )
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        {},
        {},
    )

    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), abs=2e-8
        )
