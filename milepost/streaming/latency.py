"""Measure the streaming job's response latency."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from milepost import schema
from milepost.functions import clock
from milepost.operators.joins import binned_range_join
from milepost.operators.percentiles import histogram, mean, percentile
from milepost.rules import MAX_DELAY_S, REPORT_INTERVAL_S

_LAG_COMPONENTS = ("hold_s", "queue_s", "work_s")


def with_lag_columns(
    answers: DataFrame, progress: Iterable[StreamingQueryProgress]
) -> DataFrame:
    """Add ``lag_s``, the latency in seconds from a record's event time to its answer.

    The lag is the sum of three components, rounded up:

    - ``hold_s``: time until the record's window and its late-data grace period end. Zero for
      expenditure requests.
    - ``queue_s``: feed time from then until the input batch that allowed the job to answer.
    - ``work_s``: wall-clock duration of that micro-batch, including its write and commit.

    Args:
        answers: The job's output table, with ``read_s`` and ``batch`` columns.
        progress: Spark's micro-batch progress reports. Answers from other batches are dropped.
    """
    durations = {
        p.batchId: p.batchDuration / 1000
        for p in progress
        if "addBatch" in p.durationMs
    }
    durations_df = answers.sparkSession.createDataFrame(
        durations.items(), "batch int, work_s double"
    )
    is_immediate = F.col("answer_type") == schema.EXPENDITURE_ANSWER
    complete_s = clock.window_start(REPORT_INTERVAL_S) + REPORT_INTERVAL_S + MAX_DELAY_S
    due_s = F.when(is_immediate, F.col("time_s")).otherwise(complete_s)
    waits = {
        "hold_s": due_s - F.col("time_s"),
        "queue_s": F.greatest("read_s", due_s) - due_s,
    }
    lag_df = binned_range_join(
        answers, durations_df, ["batch"], is_hot=F.lit(True)
    ).withColumns(waits)
    return lag_df.withColumn("lag_s", F.ceil(F.expr(" + ".join(_LAG_COMPONENTS))))


def summarize_response_times(lag_df: DataFrame) -> DataFrame:
    """Compute lag statistics and component means per answer type from :func:`with_lag_columns`."""
    return (
        histogram(
            lag_df,
            ["answer_type"],
            "lag_s",
            *(F.sum(c).alias(c) for c in _LAG_COMPONENTS),
        )
        .groupBy("answer_type")
        .agg(
            F.sum("n").alias("n_answers"),
            mean("lag_s"),
            percentile("lag_s", 50),
            percentile("lag_s", 99),
            F.max("lag_s").alias("max_lag_s"),
            *((F.sum(c) / F.sum("n")).alias(f"mean_{c}") for c in _LAG_COMPONENTS),
        )
    )
