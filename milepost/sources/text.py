"""Text file I/O using DataFrames with ``file_name`` and ``line_text`` columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources import storage

_ESCAPE = "%"
_NEEDS_ESCAPING = r"\A[%\x{FEFF}]|[\r\n]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, a directory of files, or an :func:`unpacked` archive."""
    return read_lines_with_path_id(spark, path).drop("path_id")


def read_lines_with_path_id(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add a ``path_id`` to distinguish files with the same name."""
    if any(storage.glob_names(spark, f"{path}/file_name=*")):
        archive_lines = spark.read.schema("value string, file_name string").text(path)
        return archive_lines.select(
            F.coalesce("file_name", F.lit("")).alias("file_name"),
            unescape(F.col("value")).alias("line_text"),
            F.lit(0).cast("long").alias("path_id"),
        )
    return spark.read.text(path).select(
        "_metadata.file_name",
        F.col("value").alias("line_text"),
        F.xxhash64("_metadata.file_path").alias("path_id"),
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the directory at ``path`` with the single text column of ``lines``.

    With ``single_file`` the lines are still computed in parallel, but one task writes them all.
    """
    storage.safe_overwrite_writer(
        lines.repartition(1) if single_file else lines, path
    ).save(format="text")


def print_lines(spark: SparkSession, path: str) -> None:
    """Print the lines at ``path`` to stdout, fetching one partition at a time to the driver."""
    for row in spark.read.text(path).toLocalIterator():
        print(row.value)


@contextmanager
def unpacked(archive: DataFrame) -> Iterator[str]:
    """Unpack a table of archived lines into temporary text files and yield their directory.

    Each file becomes a ``file_name=...`` partition directory of part files, so that multiple
    tasks can write a large file in parallel.
    """
    with storage.workspace(archive.sparkSession, "unpacked") as work_dir:
        lines = archive.select("file_name", escape(F.col("line_text")))
        lines.write.partitionBy("file_name").text(f"{work_dir}/files")
        yield f"{work_dir}/files"


def escape(line: Column) -> Column:
    """URL-encode the rare lines that a text reader would split or strip of a byte-order mark."""
    encoded = F.concat(F.lit(_ESCAPE), F.url_encode(line))
    return F.when(line.rlike(_NEEDS_ESCAPING), encoded).otherwise(line)


def unescape(line: Column) -> Column:
    """Decode a line encoded by :func:`escape`."""
    decoded = F.when(
        line.startswith(_ESCAPE), F.try_url_decode(F.substr(line, F.lit(2)))
    )
    return F.coalesce(decoded, line)
