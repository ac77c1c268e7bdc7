"""Time windows computed with integer arithmetic on ``time_s``, the seconds since the run began.

A window covers ``[window_end - length, window_end)`` and is identified by its end time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.rules import MAX_DELAY_S

# 2040-01-01 UTC. Hour-aligned to preserve window boundaries, and late enough that every 32-bit
# offset falls after 1970, the initial watermark of a new stream.
EVENT_TIME_ORIGIN = 2_208_988_800


def window_start(length_s: int) -> Column:
    """Return the start of the row's tumbling window."""
    time_s = F.col("time_s").cast("long")
    return time_s - F.pmod(time_s, F.lit(length_s))


def window_end(length_s: int) -> Column:
    """Return the end of the row's tumbling window, or null on 32-bit overflow."""
    return (window_start(length_s) + length_s).try_cast("int").alias("window_end")


def previous_window_end(length_s: int) -> Column:
    """Return the end of the last completed tumbling window as of the row's time."""
    return window_start(length_s).try_cast("int").alias("window_end")


def sliding_window_ends(length_s: int, slide_s: int) -> Column:
    """Explode each row into one row per sliding window that contains it."""
    start = window_start(slide_s)
    ends = [
        (start + offset).try_cast("int")
        for offset in range(slide_s, length_s + 1, slide_s)
    ]
    return F.explode(F.array(*ends)).alias("window_end")


def arrival_delay_s() -> Column:
    """Return the arrival delay in seconds; negative if the sender's clock runs ahead."""
    return F.col("arrival_s").cast("long") - F.col("time_s")


def is_on_time() -> Column:
    """Return whether the row's arrival delay is within the range the streaming jobs accept."""
    return arrival_delay_s().between(0, MAX_DELAY_S)


def to_event_time(time_s: Column) -> Column:
    """Convert seconds since the run began to a timestamp for Spark's watermarks and windows."""
    return F.timestamp_seconds(time_s.cast("long") + EVENT_TIME_ORIGIN)


def to_run_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the run began; the inverse of :func:`to_event_time`."""
    return (F.unix_seconds(timestamp) - EVENT_TIME_ORIGIN).try_cast("int")
