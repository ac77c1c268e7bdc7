"""Queries for stopped vehicles, accidents, alerts, and the accident log."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import accidents as detection
from milepost.operators import feed, incidents
from milepost.operators.skew import HotKeys
from milepost.rules import STANDARD, Rules
from milepost.sources import storage, tables


def stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with four zero-speed reports in a two-minute window sliding by 30 seconds."""
    return detection.find_stopped_vehicles(tables.positions(spark, data_dir))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments with two or more stopped vehicles, evaluated every 30 seconds."""
    return detection.detect_accidents(stopped_vehicles(spark, data_dir))


def accidents_same_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents where multiple vehicles are stopped in the same lane and position."""
    return detection.detect_colocated_accidents(
        tables.positions(spark, data_dir, "pos")
    )


def accident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's segment and the four numbered below it, with the nearest accident."""
    return detection.accident_zones(tables.positions(spark, data_dir))


def accident_zones_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's segment and the four upstream of it, with the nearest accident."""
    return detection.accident_zones(
        tables.positions(spark, data_dir), Rules(directional=True)
    )


def accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert for each report inside an accident zone at detection time."""
    return _build_alerts(tables.car_reports(spark, data_dir), STANDARD)


def accident_alerts_prior_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert for each report inside an accident zone detected in the previous minute."""
    return _build_alerts(tables.car_reports(spark, data_dir), Rules(prior_minute=True))


def _build_alerts(records: DataFrame, rules: Rules) -> DataFrame:
    positions = feed.positions(records)
    zones = storage.materialize(
        detection.accident_zones(positions, rules), "accident-zones"
    )
    return detection.build_alerts(positions, zones, rules, HotKeys.of(records))


def accident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accident, with its duration and the vehicles involved."""
    return incidents.build_accident_episodes(
        storage.materialize(stopped_vehicles(spark, data_dir), "stopped-vehicles")
    )


def accident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize affected vehicles and zone speeds before, during and after each accident."""
    records = tables.car_reports(spark, data_dir)
    episodes = storage.materialize(
        accident_episodes(spark, data_dir), "accident-episodes"
    )
    return incidents.compute_accident_impact(
        episodes, feed.positions(records), hot=HotKeys.of(records)
    )


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident with the root accident of its chain and its depth in that chain."""
    return incidents.trace_accident_chains(accident_episodes(spark, data_dir))
