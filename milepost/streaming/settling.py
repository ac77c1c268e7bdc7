"""Run batch operators on the streaming feed, over complete windows and in event-time order.

Per-report results need the report's segment and, for billing, its vehicle. A stream-stream join
would keep all reports of a hot segment in one state partition, and per-key Python state would do
the same for a cloned vehicle id. So each micro-batch is staged once, without a shuffle, and read
back when its windows are complete. It then goes through the batch operators, which split hot keys.
"""

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost import schema
from milepost.functions import clock
from milepost.operators import accidents, feed, segments
from milepost.operators.skew import HOT_VEHICLE_ROWS, NO_HOT_KEYS, HotKeys
from milepost.rules import (
    MAX_DELAY_S,
    MINUTE_S,
    REPORT_INTERVAL_S,
    STANDARD,
    STOP_WINDOW_S,
    VELOCITY_WINDOW_S,
    Rules,
)
from milepost.schema import JOURNAL_SCHEMA, VEHICLE_MINUTE_SCHEMA
from milepost.sources import storage
from milepost.sources.versions import NumberedFolders
from milepost.streaming.inbox import END_S, feed_parquet_options
from milepost.streaming.outlet import StreamSink

log = logging.getLogger(__name__)

# Rejection reasons for well-formed records.
EARLY = "early"
LATE = "late"
NOT_ANSWERED = "not_answered"
OVERTAKEN = "overtaken"

BATCHES_BETWEEN_PROBES = 20


class FinalizedBatch(NamedTuple):
    """The data that is ready to process in one micro-batch.

    Attributes:
        number: The micro-batch id.
        read_s: The maximum arrival time read so far, in seconds.
        records: The records of the windows that this batch closes, plus its own expenditure
            requests, which are processed without waiting for a window.
        minutes: The per-minute ``nov`` and ``lav`` used to price these records; None if no window
            closes or the job needs no prices.
        zones: The accident zones that affect these records; None if no window closes.
        hot: The hot keys detected in a recent batch.
        n_rows: An approximate upper bound on the row count of the closing windows; 0 if none close.
    """

    number: int
    read_s: int | None
    records: DataFrame
    minutes: DataFrame | None = None
    zones: DataFrame | None = None
    hot: HotKeys = NO_HOT_KEYS
    n_rows: int = 0

    @property
    def positions(self) -> DataFrame:
        """The position reports among the batch's records."""
        return feed.positions(self.records)


def for_each_finalized_batch(
    stream: DataFrame,
    sink: StreamSink,
    handler: Callable[[FinalizedBatch], object],
    rules: Rules = STANDARD,
    *,
    request_types: tuple[int, ...] = (),
    needs_prices: bool = True,
    rejects_path: str | None = None,
) -> StreamingQuery:
    """Pass the on-time positions and requests of an inbox to ``handler`` as their windows close.

    A 30-second window closes once the inbox is complete up to 30 seconds after its end. After a
    failure a batch may be replayed to ``handler``, with the same id and rows. The first batch is
    passed even if it is empty, so that a job without any records still creates its output.

    Every rejected row is written to the table at ``rejects_path`` with its ``fault``. Without that
    path only ``OVERTAKEN`` records are written, next to the output: on-time records that were
    delivered after the inbox had marked their window complete.
    """
    spark = stream.sparkSession
    finalizer = _WindowFinalizer(
        spark, sink, rules, request_types, needs_prices, rejects_path
    )

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch := finalizer.take(batch_df, batch_id):
            handler(batch)

    # Prune columns up front: Spark reads every column passed to foreachBatch, even unused ones.
    pruned = stream.select(
        *(name for name in stream.columns if name in JOURNAL_SCHEMA.names)
    )
    return sink.start(spark, pruned.writeStream.foreachBatch(process_micro_batch))


class _Progress(NamedTuple):
    """A job's progress after a micro-batch.

    Windows that end at or before ``closed_s`` have been processed. ``journal`` and ``sums`` list
    the batches whose folders are still needed, each as (batch id, max event time, row count).
    """

    read_s: int | None = None
    closed_s: int = -END_S // MINUTE_S * MINUTE_S
    journal: tuple[tuple[int, int, int], ...] = ()
    sums: tuple[tuple[int, int, int], ...] = ()


class _WindowFinalizer:
    """Maintains two staging tables in the state folder, with a subfolder for each micro-batch.

    ``journal`` holds the rows as they arrived. ``sums`` holds each vehicle's speeds by minute and
    segment; a position is aggregated into it when its window closes, if a later batch needs it. The
    folders that this process wrote are deleted as soon as neither an open window nor a restart can
    need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: StreamSink,
        rules: Rules,
        request_types: tuple[int, ...],
        needs_prices: bool,
        rejects_path: str | None,
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._request_types = list(request_types)
        self._needs_prices = needs_prices
        self._journal = NumberedFolders(
            spark, f"{sink.state_path}/journal", disposable=True
        )
        self._sums = NumberedFolders(spark, f"{sink.state_path}/sums", disposable=True)
        self._lists_all_faults = rejects_path is not None
        rejects_path = rejects_path or storage.sibling_path(sink.output_path, OVERTAKEN)
        self._rejects = NumberedFolders(spark, rejects_path)
        self._hot = NO_HOT_KEYS
        self._probed_batch = 0
        self._probed_rows = 0

    def take(self, batch_df: DataFrame, batch_id: int) -> FinalizedBatch | None:
        """Stage a micro-batch and return the data that is ready to process, if any."""
        previous = self._progress_after(batch_id - 1) if batch_id else _Progress()
        self._journal.discard_all_but(
            {batch_id - 1, batch_id, *(n for n, _, _ in previous.journal)}
        )
        self._sums.discard_all_but({batch_id, *(n for n, _, _ in previous.sums)})

        validated = self._with_faults(batch_df, previous.closed_s)
        self._journal.append(validated, batch_id, **feed_parquet_options())
        stats = self._summarise(batch_id)
        current = self._advanced(previous, stats, batch_id)
        n_pending = sum(
            rows for _, last_s, rows in current.journal if last_s >= previous.closed_s
        )
        closes_windows = batch_id == 0 or (
            current.closed_s > previous.closed_s and n_pending > 0
        )

        is_due = (
            F.col("time_s").between(previous.closed_s, current.closed_s - 1)
            & ~_is_immediate_request()
        )
        pending_ids = (
            _batches_since(current.journal, previous.closed_s) if closes_windows else []
        )
        # A simple time predicate lets every scan skip the files that are already processed.
        first_s = min(s for s in (previous.closed_s, stats.first_s) if s is not None)
        recent = self._usable({batch_id, *pending_ids}).filter(
            F.col("time_s") >= first_s
        )
        records = recent.filter(
            is_due | (_is_immediate_request() & (F.col("batch") == batch_id))
        )
        batch = FinalizedBatch(
            batch_id, current.read_s, records.select(*schema.ANSWERED_FIELDS)
        )
        if closes_windows:
            log.info(
                "Batch %d closes the windows up to second %d",
                batch_id,
                current.closed_s,
            )
            hot_keys = self._hot_keys(batch, n_pending)
            zones = self._zones(previous, current, batch_id)
            batch = batch._replace(zones=zones, hot=hot_keys, n_rows=n_pending)
        if closes_windows and self._needs_prices:
            is_retained = (
                F.col("time_s")
                >= self._first_window_end(current.closed_s) - VELOCITY_WINDOW_S
            )
            sums = segments.vehicle_minutes(batch.positions.filter(is_retained))
            self._sums.append(sums, batch_id, **feed_parquet_options())
            current = current._replace(
                sums=(*current.sums, (batch_id, current.closed_s - 1, n_pending))
            )
            unaggregated = batch.positions.filter(~is_retained)
            batch = batch._replace(
                minutes=self._minutes(previous, current, unaggregated, hot_keys)
            )

        self._save(current, batch_id)
        return batch if closes_windows or stats.n_immediate else None

    def _with_faults(self, batch_df: DataFrame, closed_s: int) -> DataFrame:
        missing = {
            name: F.lit(None)
            for name in JOURNAL_SCHEMA.names
            if name not in batch_df.columns
        }
        is_handled_type = feed.is_position() | F.col("rec_type").isin(
            self._request_types
        )
        fault = (
            F.when(F.isnotnull("fault") | F.isnull("arrival_s"), F.col("fault"))
            .when(clock.arrival_delay_s() < 0, EARLY)
            .when(~clock.is_on_time(), LATE)
            .when(
                ~(is_handled_type & clock.is_on_time()).eqNullSafe(True), NOT_ANSWERED
            )
            .when((F.col("time_s") < closed_s) & ~_is_immediate_request(), OVERTAKEN)
        )
        is_rejected = F.isnotnull("fault")
        return (
            batch_df.withColumns(missing)
            .withColumn("fault", fault)
            .withColumns(
                {n: F.when(is_rejected, F.col(n)) for n in ("file_name", "line_text")}
            )
            .selectExpr(
                *(
                    f"CAST({f.name} AS {f.dataType.simpleString()})"
                    for f in JOURNAL_SCHEMA
                )
            )
        )

    def _summarise(self, batch_id: int) -> Row:
        """Compute statistics for a staged micro-batch and write out its rejected rows."""
        rows = self._journal.read([batch_id], JOURNAL_SCHEMA)
        is_valid = F.isnull("fault") & F.isnotnull("time_s")
        is_quarantined = (
            F.isnotnull("fault")
            if self._lists_all_faults
            else F.col("fault") == OVERTAKEN
        )
        stats = rows.agg(
            F.max("arrival_s").alias("read_s"),
            F.max("complete_s").alias("complete_s"),
            F.min(F.when(is_valid, F.col("time_s"))).alias("first_s"),
            F.max(F.when(is_valid, F.col("time_s"))).alias("last_s"),
            F.count_if(is_valid).alias("n_usable"),
            F.count_if(is_valid & _is_immediate_request()).alias("n_immediate"),
            F.count_if(is_quarantined).alias("n_listed"),
        ).first()
        if stats.n_listed or (self._lists_all_faults and batch_id == 0):
            log.info(
                "Batch %d sets %d rows aside in %s",
                batch_id,
                stats.n_listed,
                self._rejects.path,
            )
            self._rejects.append(
                rows.filter(is_quarantined).drop("batch", "complete_s"), batch_id
            )
        return stats

    def _advanced(self, previous: _Progress, stats: Row, batch_id: int) -> _Progress:
        read_s = max(
            (s for s in (previous.read_s, stats.read_s) if s is not None), default=None
        )
        closed_s = previous.closed_s
        if stats.complete_s is not None:
            closed_s = max(
                closed_s,
                _floor_to_window(stats.complete_s - MAX_DELAY_S, REPORT_INTERVAL_S),
            )
        new_entries = (
            [(batch_id, stats.last_s, stats.n_usable)] if stats.n_usable else []
        )
        return _Progress(
            read_s, closed_s, (*previous.journal, *new_entries), previous.sums
        )

    def _first_window_end(self, closed_s: int) -> int:
        """Return the end of the earliest window that affects reports at or after ``closed_s``."""
        if self._rules.prior_minute:
            return _floor_to_window(closed_s, MINUTE_S) - REPORT_INTERVAL_S
        return closed_s + REPORT_INTERVAL_S

    def _zones(
        self, previous: _Progress, current: _Progress, batch_id: int
    ) -> DataFrame:
        first_end = self._first_window_end(previous.closed_s)
        first_s = first_end - STOP_WINDOW_S
        recent = self._usable({batch_id, *_batches_since(current.journal, first_s)})
        positions = feed.positions(
            recent.filter(F.col("time_s").between(first_s, current.closed_s - 1))
        )
        zones = accidents.accident_zones(positions, self._rules)
        return zones.filter(F.col("window_end").between(first_end, current.closed_s))

    def _minutes(
        self,
        previous: _Progress,
        current: _Progress,
        unaggregated: DataFrame,
        hot_keys: HotKeys,
    ) -> DataFrame:
        first_end = _floor_to_window(
            self._first_window_end(previous.closed_s) + REPORT_INTERVAL_S, MINUTE_S
        )
        sums = self._sums.read(
            _batches_since(current.sums, first_end - VELOCITY_WINDOW_S),
            VEHICLE_MINUTE_SCHEMA,
        )
        single_reports = unaggregated.withColumn("n_reports", F.lit(1)).select(
            *VEHICLE_MINUTE_SCHEMA.names
        )
        sums = sums.drop("batch").unionByName(single_reports)
        n_rows = sum(rows for _, _, rows in current.sums)
        return segments.compute_segment_stats_between(
            sums, first_end, current.closed_s, hot_keys, n_rows
        )

    def _hot_keys(self, batch: FinalizedBatch, n_rows: int) -> HotKeys:
        """Return cached hot keys. They change slowly, so refresh periodically or on a spike."""
        is_stale = batch.number >= self._probed_batch + BATCHES_BETWEEN_PROBES
        if n_rows > HOT_VEHICLE_ROWS and (is_stale or n_rows > 2 * self._probed_rows):
            self._hot = HotKeys.of(batch.records)
            self._probed_batch, self._probed_rows = batch.number, n_rows
        return self._hot

    def _usable(self, batch_ids: set[int]) -> DataFrame:
        return self._journal.read(sorted(batch_ids), JOURNAL_SCHEMA).filter(
            F.isnull("fault")
        )

    def _progress_after(self, batch_id: int) -> _Progress:
        return _Progress(
            **json.loads(storage.read_text_file(self._spark, self._note_path(batch_id)))
        )

    def _save(self, current: _Progress, batch_id: int) -> None:
        first_end = self._first_window_end(current.closed_s)
        retained = current._replace(
            journal=[
                entry
                for entry in current.journal
                if entry[1] >= first_end - STOP_WINDOW_S
            ],
            sums=[
                entry
                for entry in current.sums
                if entry[1] >= first_end - VELOCITY_WINDOW_S
            ],
        )
        storage.write_text_if_absent(
            self._spark, self._note_path(batch_id), json.dumps(retained._asdict())
        )

    def _note_path(self, batch_id: int) -> str:
        return f"{self._journal.folder(batch_id)}/_progress.json"


def _is_immediate_request() -> Column:
    return F.col("rec_type") == schema.EXPENDITURE_REQUEST


def _batches_since(
    entries: tuple[tuple[int, int, int], ...], first_s: int
) -> list[int]:
    return [batch_id for batch_id, last_s, _ in entries if last_s >= first_s]


def _floor_to_window(time_s: int, length_s: int) -> int:
    return time_s // length_s * length_s
