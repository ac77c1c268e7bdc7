"""Forecast the daily number of toll entries for each expressway."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators import history
from milepost.rules import WEEK_DAYS
from milepost.schema import OLDEST_DAY

# Entries per weekday at which expressway-level and network-level seasonality get equal weight.
_CREDIBILITY_ENTRIES = 500


def forecast_week(toll_history: DataFrame) -> DataFrame:
    """Backtest the latest week, returning daily ``n_entries`` and the forecast from earlier days.

    Counts for small expressways are mostly noise, so weekly seasonality and trend are fitted on
    the whole network. That baseline is scaled to each expressway and adjusted for the expressway's
    own seasonality, weighted by how much data it has.
    """
    daily_counts = history.daily_series(toll_history, "n_entries", F.count("*"))
    is_training = F.col("day_no") > WEEK_DAYS
    baseline = F.lit(_fit_network_baseline(daily_counts.filter(is_training)).tolist())[
        F.col("day_no")
    ]

    observed = F.sum(F.when(is_training, F.col("n_entries")))
    expected = F.sum(F.when(is_training, baseline))
    xway_window = Window.partitionBy("xway")
    weekday_window = Window.partitionBy("xway", F.col("day_no") % WEEK_DAYS)
    share = F.try_divide(observed.over(xway_window), expected.over(xway_window))
    seasonal_factor = (observed.over(weekday_window) + _CREDIBILITY_ENTRIES) / (
        F.col("share") * expected.over(weekday_window) + _CREDIBILITY_ENTRIES
    )
    return (
        daily_counts.withColumn("share", share)
        .withColumn("predicted_entries", F.col("share") * baseline * seasonal_factor)
        .filter(~is_training & (F.col("share") > 0))
        .drop("share")
    )


def _fit_network_baseline(training_days: DataFrame) -> np.ndarray:
    """Return expected network entries indexed by ``day_no``: weekday means times a linear trend."""
    entries = np.zeros(OLDEST_DAY + 1)
    for day_no, total in training_days.groupBy("day_no").sum("n_entries").collect():
        entries[day_no] = total

    day_no = np.arange(OLDEST_DAY + 1)
    is_training = day_no > WEEK_DAYS
    weekday = day_no % WEEK_DAYS
    seasonality = (
        np.bincount(weekday[is_training], entries[is_training])
        / np.bincount(weekday[is_training])
    )[weekday]
    design_matrix = np.column_stack([seasonality, seasonality * day_no])
    weights, *_ = np.linalg.lstsq(design_matrix[is_training], entries[is_training])
    return np.maximum(design_matrix @ weights, 0)
