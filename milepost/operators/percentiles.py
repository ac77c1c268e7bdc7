"""Exact percentiles of integer columns, without sorting or collecting a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Count rows per group and value (``n``), with cumulative ``n_up_to`` and total ``n_all``.

    Rows are aggregated first, so each window partition has only one row per distinct value.
    ``aggs`` are additional aggregates computed per group and value.
    """
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"), *aggs)
        .withColumns(
            {
                "n_up_to": F.sum("n").over(group_window.orderBy(value_col)),
                "n_all": F.sum("n").over(group_window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a :func:`histogram`."""
    meets_rank = F.col("n_up_to") * 100 >= F.col("n_all") * percent
    return F.min(F.when(meets_rank, F.col(value_col))).alias(f"p{percent}_{value_col}")


def mean(value_col: str) -> Column:
    """Return an aggregate expression for the count-weighted mean of a :func:`histogram`."""
    return (F.sum(F.col("n") * F.col(value_col)) / F.sum("n")).alias(
        f"mean_{value_col}"
    )
