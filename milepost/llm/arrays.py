"""Column expression helpers for per-document arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced.

    Spark does not eliminate common subexpressions across the lambdas of higher-order functions, so
    an expression referenced inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative ints using ``combine``.

    The stride doubles in each of log n passes. Appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(value, F.ifnull(F.get(acc, i - stride), F.lit(0))),
        )

    def scan(initial: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(initial) - 1, F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return bind_once(values, scan)
