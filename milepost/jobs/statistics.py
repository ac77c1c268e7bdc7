"""Standalone job that computes segment statistics from report files and writes them as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import feed, parsing, segments
from milepost.schema import RECORD_SCHEMA, SEGMENT_WINDOW
from milepost.sources import storage, text

_KEY_SCHEMA = "window_end int, xway long, dir int, seg int"


def write_segment_statistics(
    spark: SparkSession, reports_path: str, output_path: str
) -> None:
    """Overwrite the ``counts`` and ``velocities`` directories under ``output_path``.

    Their CSV columns are ``window_end,xway,dir,seg,nov`` and ``window_end,xway,dir,seg,lav``.
    """
    records = parsing.parse_valid_lines(
        text.read_lines(spark, reports_path), RECORD_SCHEMA
    )
    with storage.cached(
        segments.segment_statistics(feed.positions(records))
    ) as statistics:
        counts = statistics.filter(F.col("nov") > 0).drop("lav")
        storage.safe_overwrite_writer(counts, f"{output_path}/counts").save(
            format="csv"
        )
        storage.safe_overwrite_writer(
            statistics.drop("nov"), f"{output_path}/velocities"
        ).save(format="csv")


def read_segment_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read and join counts and velocities. ``nov`` is null for a minute with only a velocity."""
    counts = spark.read.csv(f"{path}/counts", f"{_KEY_SCHEMA}, nov long")
    velocities = spark.read.csv(f"{path}/velocities", f"{_KEY_SCHEMA}, lav double")
    joined = velocities.join(counts, list(SEGMENT_WINDOW), "left")
    return joined.select(*SEGMENT_WINDOW, "nov", "lav")
