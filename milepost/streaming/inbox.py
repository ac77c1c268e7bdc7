"""Streaming file sources for the live feed, as typed records or raw lines.

Both produce a stream with the columns of ``schema.FEED_SCHEMA`` plus two progress columns.
``complete_s`` is a watermark: everything that arrived before that second has been delivered.
``end_of_feed`` signals that no more data will follow. Only these signals close windows; the
contents of a report cannot advance the watermark or end the feed.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from milepost import schema
from milepost.operators import parsing
from milepost.sources import storage, text

# Sentinel time, in seconds, later than any time in a run.
END_S = 2**40

# Spark cannot split a Parquet row group across tasks, so write large batches as multiple files.
ROWS_PER_FILE = 250_000

MARK_SUFFIX = ".mark"
END_OF_FEED = "END_OF_FEED"

NO_STAMP = "no_stamp"
BAD_MARK = "bad_mark"


def feed_parquet_options() -> dict[str, str]:
    """Return Parquet options for the feed. Delta encoding writes faster than dictionary encoding."""
    return {
        "maxRecordsPerFile": str(ROWS_PER_FILE),
        "parquet.enable.dictionary": "false",
        "parquet.writer.version": "v2",
    }


@dataclass(frozen=True)
class Inbox(ABC):
    """A landing directory that receives fully written files."""

    spark: SparkSession
    path: str

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future input files."""

    @abstractmethod
    def deliver(self, df: DataFrame, complete_s: int | None = None) -> None:
        """Append a batch of recorded rows that completes all arrivals before ``complete_s``."""

    @abstractmethod
    def close(self) -> None:
        """Mark the end of the feed."""

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file.
        return self.spark.readStream.option("maxFileAge", "36500d")


class RecordInbox(Inbox):
    """A Parquet source of typed records in arrival order, so arrival time is the watermark."""

    def stream(self) -> DataFrame:
        file_schema = StructType(list(schema.FEED_SCHEMA)).add("end_of_feed", "boolean")
        records = (
            self._reader()
            .schema(file_schema)
            .parquet(self.path)
            .fillna({"end_of_feed": False})
        )
        complete_s = F.when(F.col("end_of_feed"), END_S).otherwise(F.col("arrival_s"))
        return records.withColumn("complete_s", complete_s)

    def deliver(self, df: DataFrame, complete_s: int | None = None) -> None:
        df.write.mode("append").options(**feed_parquet_options()).parquet(self.path)

    def close(self) -> None:
        self.deliver(
            self.spark.range(1, numPartitions=1).select(
                F.lit(True).alias("end_of_feed")
            )
        )


@dataclass(frozen=True)
class LineInbox(Inbox):
    """A text source of report lines that adds ``file_name``, ``line_text`` and ``fault`` columns.

    If ``run_start``, the Unix time of second 0, is set, files contain plain lines. Arrival time is
    derived from the file modification time, and files are expected in that order.

    Otherwise, each line starts with a prefix and a tab. The prefix is the arrival time in seconds,
    optionally followed by a space and the URL-encoded name of the original source file.
    Timestamped files may arrive out of order, so only marker files advance the watermark.

    A marker file has the suffix ``.mark``. It contains either the second before which all arrivals
    have been delivered or ``END_OF_FEED``. It appears in the stream as a row with no record data.
    """

    run_start: int | None = None

    def stream(self) -> DataFrame:
        value = F.col("value")
        file_name = F.col("_metadata.file_name")
        is_marker = file_name.endswith(MARK_SUFFIX)
        marker_s = F.when(value == END_OF_FEED, END_S).otherwise(value.try_cast("int"))
        if self.run_start is None:
            arrival_s, source_file, line = _parse_stamped_line(value)
            complete_s = F.lit(None)
        else:
            modified_s = (
                F.unix_seconds("_metadata.file_modification_time") - self.run_start
            )
            arrival_s = complete_s = modified_s.try_cast("int")
            source_file, line = file_name, value

        raw_lines = self._reader().text(self.path)
        lines = raw_lines.select(
            F.coalesce(source_file, file_name).alias("file_name"),
            line.alias("line_text"),
            F.when(~is_marker, arrival_s).alias("arrival_s"),
            F.when(is_marker, marker_s).otherwise(complete_s).alias("complete_s"),
            is_marker.alias("is_mark"),
        )
        reject_reason = (
            F.when(F.col("is_mark"), F.when(F.isnull("complete_s"), BAD_MARK))
            .when(F.isnull("arrival_s"), NO_STAMP)
            .otherwise(F.col("fault"))
        )
        return (
            parsing.parse_lines(lines, schema.RECORD_SCHEMA)
            .withColumns(
                {
                    "fault": reject_reason,
                    "end_of_feed": F.col("complete_s").eqNullSafe(END_S),
                }
            )
            .drop("is_mark")
        )

    def deliver(self, df: DataFrame, complete_s: int | None = None) -> None:
        if self.run_start is not None:
            raise ValueError(
                "A recording can only be delivered to an inbox of stamped lines."
            )
        prefix = F.concat_ws(" ", "arrival_s", F.url_encode("file_name"))
        prefixed_line = F.concat_ws("\t", prefix, text.escape(F.col("line_text")))
        df.select(prefixed_line).write.mode("append").text(self.path)
        if complete_s is not None:
            self._mark(str(complete_s))

    def close(self) -> None:
        self._mark(END_OF_FEED)

    def _mark(self, content: str) -> None:
        storage.write_text_if_absent(
            self.spark, f"{self.path}/{content}{MARK_SUFFIX}", content
        )


def _parse_stamped_line(value: Column) -> tuple[Column, Column, Column]:
    """Parse a timestamped line into its arrival time, source file name and original text."""
    prefix = F.substring_index(value, "\t", 1)
    arrival_s = F.when(
        value.contains("\t"), F.substring_index(prefix, " ", 1).try_cast("int")
    )
    has_timestamp = arrival_s.isNotNull()
    source_file = F.try_url_decode(F.substring_index(prefix, " ", -1))
    line = text.unescape(F.substr(value, F.length(prefix) + 2))
    return (
        arrival_s,
        F.when(has_timestamp & prefix.contains(" "), source_file),
        F.when(has_timestamp, line).otherwise(value),
    )
