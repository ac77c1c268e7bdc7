"""Group each segment's consecutive time windows into episodes (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.schema import SEGMENT

EPISODE_KEY = (*SEGMENT, "first_window_end")


def with_episode_start(windows: DataFrame, step_s: int) -> DataFrame:
    """Add the ``first_window_end`` of each row's episode, a run of windows ``step_s`` apart.

    ``windows`` has one row per segment and window, so partition size does not depend on traffic
    volume.
    """
    window_spec = Window.partitionBy(*SEGMENT).orderBy("window_end")
    is_consecutive = (
        F.lag("window_end").over(window_spec).eqNullSafe(F.col("window_end") - step_s)
    )
    return windows.withColumn(
        "first_window_end", F.when(~is_consecutive, F.col("window_end"))
    ).withColumn("first_window_end", F.max("first_window_end").over(window_spec))
