"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from milepost.session import build_session, configured
from tests import patterned_data, rough_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            # The remaining settings only reduce the overhead of running thousands of tiny jobs.
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir():
    """Three hours of recorded traffic, with its history, accounts and raw files."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Small synthetic tables with many nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("rough"), rough_data.tables())


@pytest.fixture(scope="session")
def flooded_dir(tmp_path_factory):
    """Skewed edge-case tables in which one vehicle id, segment and second dominate the feed."""
    skewed_tables = rough_data.tables(seed=8, flood=100_000)
    return write_tables(tmp_path_factory.mktemp("flooded"), skewed_tables)


@pytest.fixture(scope="session")
def patterned_dir(tmp_path_factory):
    """Synthetic tables with known patterns, plus nulls and duplicates."""
    return write_tables(
        tmp_path_factory.mktemp("patterned"), patterned_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty versions of all input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Run a named query on a feed and on other tables, all given as rows."""

    def run_query(query, car_reports=(), **other_tables):
        tables = {"car_reports": car_reports, **other_tables}
        return query(spark, write_tables(tmp_path_factory.mktemp("case"), tables))

    return run_query


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))
