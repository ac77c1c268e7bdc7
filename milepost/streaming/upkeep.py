"""Streaming jobs that maintain tables. Each takes an inbox's stream and returns its queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milepost import schema
from milepost.functions import clock
from milepost.operators import feed
from milepost.operators.joins import KeyFilter
from milepost.rules import MINUTE_S
from milepost.schema import SEGMENT, SEGMENT_WINDOW
from milepost.sources.versions import KeyedTable, NumberedFolders
from milepost.streaming import windows
from milepost.streaming.outlet import StreamSink


def start_cleaning(
    stream: DataFrame, clean_sink: StreamSink, rejects_sink: StreamSink
) -> list[StreamingQuery]:
    """Deduplicate on-time records, and route all other rows to a side table."""
    output = NumberedFolders(stream.sparkSession, clean_sink.output_path)
    deduplicated = windows.distinct_records(windows.on_event_time(stream))
    return [
        clean_sink.for_each_batch(deduplicated, output.append, "update"),
        rejects_sink.append(
            stream.filter(~clock.is_on_time()).select(*schema.FEED_SCHEMA.names)
        ),
    ]


def vehicle_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the :func:`start_counting` table. ``settled_s`` is when ``nov`` last increased."""
    table_schema = (
        "window_end int, xway long, dir int, seg int, nov long, settled_s int"
    )
    return KeyedTable(spark, path, table_schema, SEGMENT_WINDOW, keep_history=False)


def start_counting(stream: DataFrame, outlet: StreamSink) -> StreamingQuery:
    """Count distinct vehicles per segment and minute, updating counts for arbitrarily late data.

    Windows never close, so there is no watermark. The state store tracks the vehicles seen in each
    segment and minute, and a micro-batch only adds those not seen before.
    """
    table = vehicle_counts_table(stream.sparkSession, outlet.output_path)
    staging = NumberedFolders(
        stream.sparkSession, f"{outlet.state_path}/added", disposable=True
    )
    positions = feed.positions(stream, "arrival_s").withColumnRenamed(
        "arrival_s", "settled_s"
    )
    new_vehicles = windows.first_seen(
        positions,
        clock.window_end(MINUTE_S),
        MINUTE_S,
        [*SEGMENT, "vid"],
        settled_s="min",
    ).withColumn("nov", F.lit(1))

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*SEGMENT_WINDOW).agg(
            F.sum("nov").alias("nov"), F.max("settled_s").alias("settled_s")
        )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> bool:
        # Stage the counts: Spark recomputes a cached micro-batch if one plan reads it twice.
        batch_counts = aggregate_counts(batch_df)
        has_run = staging.append(batch_counts, batch_id)
        increments = staging.read([batch_id], batch_counts.schema).drop("batch")
        existing = table.read(
            before=batch_id, only=KeyFilter(increments, SEGMENT_WINDOW)
        )
        table.upsert(aggregate_counts(existing.unionByName(increments)), batch_id)
        staging.discard_all_but(())
        return has_run

    return outlet.for_each_batch(new_vehicles, upsert_counts, "update")


def vehicle_positions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_tracking`."""
    table_schema = StructType(
        [schema.FEED_SCHEMA[name] for name in schema.POSITION_COLUMNS]
    ).add("on_road", "boolean")
    return KeyedTable(spark, path, table_schema, ["vid"], keep_history=False)


def start_tracking(stream: DataFrame, outlet: StreamSink) -> StreamingQuery:
    """Upsert the last known position of every vehicle that reports."""
    table = vehicle_positions_table(stream.sparkSession, outlet.output_path)
    return outlet.for_each_batch(
        windows.latest_positions(stream), table.upsert, "update"
    )
