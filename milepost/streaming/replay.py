"""Replay a recorded feed into an inbox in ``arrival_s`` order to backfill or test a streaming job.

The job starts after each input batch is written and stops once it has caught up, so it never
reads a partial batch. Every run after the first resumes from the checkpoint.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.session import configured, small_split_settings
from milepost.streaming.inbox import Inbox
from milepost.streaming.outlet import await_queries

MIN_DELIVERIES = 2
# Each input batch passes through the state store in full, so scale its size with the cluster.
ROWS_PER_CORE = 2_000_000

StartJob = Callable[[], StreamingQuery | Iterable[StreamingQuery]]


def replay(
    recording: DataFrame,
    inbox: Inbox,
    start_job: StartJob,
    cutoffs: Iterable[int] | None = None,
) -> None:
    """Run a job over an entire recorded feed, closing the inbox after the last batch is written.

    Args:
        recording: Recorded rows with an ``arrival_s`` column.
        inbox: The landing directory that the job reads.
        start_job: Starts the job with a sink that has no trigger interval.
        cutoffs: Ascending arrival times, in seconds, after which the job stops and resumes. By
            default, rows are split evenly into as few batches as the recording's size allows.
    """
    spark = recording.sparkSession

    def write_batch(df: DataFrame, complete_s: int | None = None) -> None:
        # A batch may cover a narrow range of the recording; small splits spread it over all cores.
        with configured(spark, small_split_settings(spark)):
            inbox.deliver(df, complete_s)

    remaining = recording
    for cutoff_s in _quantile_cutoffs(recording) if cutoffs is None else cutoffs:
        write_batch(
            remaining.filter(F.col("arrival_s") <= cutoff_s), complete_s=cutoff_s + 1
        )
        await_queries(start_job())
        remaining = recording.filter(F.col("arrival_s") > cutoff_s)
    write_batch(remaining)
    inbox.close()
    await_queries(start_job())


def periodic_cutoffs(recording: DataFrame, period_s: int) -> list[int]:
    """Return cutoffs that produce one input batch per non-empty arrival period."""
    periods = (
        recording.select(F.floor(F.col("arrival_s") / period_s)).distinct().collect()
    )
    return sorted((period + 1) * period_s - 1 for (period,) in periods)[:-1]


def _quantile_cutoffs(recording: DataFrame) -> list[int]:
    arrival_counts = recording.groupBy("arrival_s").count()
    target_batch_rows = (
        ROWS_PER_CORE * recording.sparkSession.sparkContext.defaultParallelism
    )
    n_batches = max(MIN_DELIVERIES, math.ceil(recording.count() / target_batch_rows))
    quantiles = [i / n_batches for i in range(1, n_batches)]
    (cutoffs,) = arrival_counts.agg(
        F.percentile("arrival_s", quantiles, F.col("count"))
    ).first()
    return sorted({math.floor(cutoff_s) for cutoff_s in cutoffs or [0]})
