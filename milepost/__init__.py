"""Toll-road analytics on Apache Spark: traffic statistics, accidents, tolls and billing."""

from milepost.rules import STANDARD, Rules

__all__ = ["STANDARD", "Rules"]
