"""Skew-tolerant window functions over each vehicle's rows in travel order.

A real vehicle sends two reports a minute, which easily fit in one window partition. A cloned or
factory-default id can account for much of the feed and must not end up in a single task. These hot
ids use a more expensive per-second strategy; all others need only one shuffle. Both strategies are
exact, so the choice affects only performance.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    exceeds_one_task,
    repartition_by_key,
)
from milepost.schema import SEGMENT

TIE_BREAK_COLUMNS = (*SEGMENT, "lane")


class WindowStrategy(ABC):
    """Strategy for computing order-dependent columns for the vehicles that match a condition.

    Rows are ordered by ``time_s``, segment and lane. A strategy may deduplicate its input, so
    results must not depend on duplicate rows.
    """

    def __init__(self, condition: Column) -> None:
        self._condition = condition

    def share_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the vehicles that this strategy handles."""
        return df.filter(self._condition)

    def sized(self, df: DataFrame, n_rows: int | None) -> DataFrame:
        """Repartition ``df`` for this strategy if its estimated size, ``n_rows``, requires it."""
        return df

    @abstractmethod
    def with_previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add lagged columns under new names; they are null on each vehicle's first row."""

    @abstractmethod
    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add named per-vehicle running sums of non-null ``exprs``, including the current row."""


def apply_in_travel_order(
    transform: Callable[[WindowStrategy], DataFrame], hot: HotKeys
) -> DataFrame:
    """Apply ``transform`` separately to regular and ``hot`` vehicles, and union the results."""
    is_hot = hot.is_hot_vehicle()
    if is_hot is None:
        return transform(_PerVehicleStrategy(F.lit(True)))
    return transform(_PerVehicleStrategy(~is_hot)).unionByName(
        transform(_PerSecondStrategy(is_hot))
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class _PerVehicleStrategy(WindowStrategy):
    """Use one window partition per vehicle. Successive operations share a shuffle and a sort."""

    def __init__(self, condition: Column) -> None:
        super().__init__(condition)
        self._vehicle = Window.partitionBy("vid").orderBy("time_s", *TIE_BREAK_COLUMNS)

    def sized(self, df: DataFrame, n_rows: int | None) -> DataFrame:
        return (
            repartition_by_key(df, ["vid"], NO_HOT_KEYS, n_rows)
            if exceeds_one_task(n_rows)
            else df
        )

    def with_previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        return df.withColumns(
            {
                name: F.lag(source).over(self._vehicle)
                for name, source in columns.items()
            }
        )

    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        cumulative = _cumulative_window(self._vehicle)
        return df.withColumns(
            {name: F.sum(expr).over(cumulative) for name, expr in exprs.items()}
        )


class _PerSecondStrategy(WindowStrategy):
    """Use one window partition per vehicle and second, plus one per vehicle across seconds.

    The first row of each second (the head row) stores that second's partial aggregate. Only head
    rows enter the cross-second partition, so it has at most one row per second of the run.
    """

    def __init__(self, condition: Column) -> None:
        super().__init__(condition)
        self._is_head = F.col("is_head")
        self._second = Window.partitionBy("vid", "time_s").orderBy(*TIE_BREAK_COLUMNS)
        self._whole_second = self._second.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        non_head_time_s = F.when(~self._is_head, F.col("time_s"))
        self._heads = Window.partitionBy("vid", non_head_time_s).orderBy("time_s")

    def share_of(self, df: DataFrame) -> DataFrame:
        return super().share_of(df).distinct()

    def with_previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        local_lags, global_lags = {}, {}
        for name, source in columns.items():
            last_in_second = F.last(source).over(self._whole_second)
            local_lags[name] = self._on_heads(
                last_in_second, F.lag(source).over(self._second)
            )
            global_lags[name] = self._on_heads(
                F.lag(name).over(self._heads), F.col(name)
            )
        return (
            self._mark_heads(df)
            .withColumns(local_lags)
            .withColumns(global_lags)
            .drop("is_head")
        )

    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        per_second_sums = {}
        offsets = {}
        running_sums = {}
        cumulative = _cumulative_window(self._second)
        for name, expr in exprs.items():
            per_second_sums[name] = F.sum(expr).over(self._whole_second)
            offsets[name] = F.sum(name).over(_cumulative_window(self._heads)) - F.col(
                name
            )
            running_sums[name] = F.first(name).over(cumulative) + F.sum(expr).over(
                cumulative
            )
        return (
            self._mark_heads(df)
            .withColumns(per_second_sums)
            .withColumns(offsets)
            .withColumns(running_sums)
            .drop("is_head")
        )

    def _mark_heads(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_head", F.row_number().over(self._second) == 1)

    def _on_heads(self, head_value: Column, other_value: Column) -> Column:
        return F.when(self._is_head, head_value).otherwise(other_value)
