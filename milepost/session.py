"""Spark session setup and configuration helpers."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    # Required for Spark to detect and split skewed partitions in shuffles of over 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A streaming micro-batch reuses several hundred generated classes; Spark caches 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when spark-submit provides it."""
    builder = SparkSession.builder.appName("milepost").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return the input split size setting: about a million reports per task, unless already set."""
    key = "spark.sql.files.maxPartitionBytes"
    return {key: spark.conf.get(key, "12m")}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's pandas helpers by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
