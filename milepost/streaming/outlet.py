"""Sink, checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.session import configured, is_local_mode, small_split_settings
from milepost.sources import storage

_STATE_STORE = "spark.sql.streaming.stateStore"
_PARTITIONS = "spark.sql.shuffle.partitions"

# State grows with traffic volume, so store it on disk. Session settings override these defaults.
STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Pre-aggregate reports into trips within each task to limit shuffle skew from hot IDs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

BatchHandler = Callable[[DataFrame, int], bool]


@dataclass(frozen=True)
class StreamSink:
    """The sink for one streaming query. Restarting with the same sink resumes from its checkpoint.

    Attributes:
        output_path: Output directory.
        state_path: Directory for the checkpoint and any other job state.
        interval_s: Trigger interval in seconds. If None, the query processes the available data
            and then stops.
        state_partitions: Number of shuffle and state partitions, which Spark fixes at the first
            start. Defaults to the session's ``spark.sql.shuffle.partitions``, or to one per core
            in local mode if that is unset.
    """

    output_path: str
    state_path: str
    interval_s: float | None = None
    state_partitions: int | None = None

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append a stream's rows to the output as Parquet, exactly once."""
        writer = stream.writeStream.format("parquet").option("path", self.output_path)
        return self.start(stream.sparkSession, writer)

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``handler``, which returns True if it wrote it.

        After a failure, the handler may receive a batch it has already written. That batch is
        still evaluated, because stateful operators need this to update their state.
        """

        def write_or_drain(batch_df: DataFrame, batch_id: int) -> None:
            if not handler(batch_df, batch_id):
                batch_df.write.format("noop").mode("overwrite").save()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_or_drain)
        return self.start(stream.sparkSession, writer)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start any writer, such as Spark's console sink, with this checkpoint and trigger."""
        checkpoint_path = f"{self.state_path}/checkpoint"
        is_new_query = not storage.exists(spark, checkpoint_path)
        if is_new_query and any(storage.glob_names(spark, f"{self.output_path}/*")):
            # A new query would reuse the old query's batch IDs and skip them as already committed.
            raise ValueError(
                f"{self.output_path} is not empty, but has no state to resume from."
            )

        if self.interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        with configured(spark, self._settings(spark)):
            return writer.option("checkpointLocation", checkpoint_path).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        # A task sorts or groups its whole split before the shuffle, so keep input splits small.
        defaults = STATE_DEFAULTS | small_split_settings(spark)
        if self.interval_s is not None:
            # Changelog checkpointing speeds up batches but slows restarts, which replay the log.
            defaults[f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"] = "true"
        if is_local_mode(spark):
            defaults[_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
            # Hadoop already writes a checksum for every file on the local filesystem.
            defaults["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
        settings = {
            key: spark.conf.get(key, default) for key, default in defaults.items()
        }
        if self.state_partitions:
            settings[_PARTITIONS] = str(self.state_partitions)
        return settings


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
