"""Helpers for shared scratch space, persisting intermediate results, and file system access."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from milepost.session import is_local_mode

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SPARK_FILE_PREFIXES = ("part-", ".part-", "_temporary", "._SUCCESS")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the session's checkpoint directory, shared by all executors.

    The directory must be configured on a cluster. In local mode it defaults to the session's
    temporary directory, which Spark deletes when the session ends.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        root = SparkFiles.getRootDirectory()
    return f"{root.rstrip('/')}/milepost/{name}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary scratch directory and delete it on exit."""
    path = scratch_path(spark, name)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        delete_owned_folder(spark, path)


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path ``<path>-<suffix>``."""
    return f"{path.rstrip('/')}-{suffix}"


def safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising ValueError if ``path`` holds non-Spark output."""
    spark = frame.sparkSession
    if exists(spark, path) and not is_complete(spark, path):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if not all(name.startswith(_SPARK_FILE_PREFIXES) for name in names):
            raise ValueError(
                f"{path} holds something other than the output of a Spark job."
            )
    return frame.write.mode("overwrite").options(path=path, **_SUCCESS_MARKER_OPTIONS)


def save(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(frame, path).save(format="parquet")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` in scratch space to truncate its lineage and survive executor loss."""
    return save(frame, scratch_path(frame.sparkSession, name))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit.

    The cache is populated eagerly so that joins are planned from its actual size. Partitions
    lost with an executor are recomputed.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text_if_absent(spark: SparkSession, path: str, content: str) -> None:
    """Atomically write a small text file to ``path``, unless it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(content.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}.")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base names of files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (status.getPath().getName() for status in fs.globStatus(hadoop_path) or [])


def get_or_create_marker_time(spark: SparkSession, path: str) -> float:
    """Return the marker file's modification time in Unix seconds, creating the file if missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, so local, HDFS and object store paths work alike."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
