"""Discover the named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    answers,
    forecasts,
    intake,
    journeys,
    live,
    safety,
    spending,
    tolling,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    answers,
    intake,
    traffic,
    safety,
    tolling,
    spending,
    journeys,
    forecasts,
    live,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
