"""Queries for vehicle counts, speeds, and congestion per segment."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import congestion, jams, segments, sketches, tolls
from milepost.sources import storage, tables


def number_of_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct vehicle count per segment and minute."""
    return segments.number_of_vehicles(tables.positions(spark, data_dir))


def vehicle_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed per vehicle and segment over a five-minute window sliding every minute."""
    return segments.vehicle_average_speed(tables.positions(spark, data_dir))


def latest_average_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute average velocity per segment and minute, weighting vehicles equally."""
    return segments.latest_average_velocity(tables.positions(spark, data_dir))


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count and velocity per occupied segment and minute."""
    return segments.compute_segment_stats(tables.positions(spark, data_dir))


def congested_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's congested minutes, with the toll before any accident waiver."""
    return tolls.congested_segments(tables.positions(spark, data_dir))


def segment_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count and velocity per segment and minute, filling in missing minutes."""
    return congestion.forward_fill_speeds(
        segments.segment_statistics(tables.positions(spark, data_dir))
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods of congestion per segment, with their start, end and peak."""
    return congestion.find_congestion_episodes(congested_segments(spark, data_dir))


def worst_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five segments per expressway by congested vehicle-minutes."""
    return congestion.top_bottlenecks(congested_segments(spark, data_dir))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster slow segment-minutes that are connected in space and time into traffic jams."""
    return jams.jam_clusters(segment_statistics(spark, data_dir))


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of velocity on vehicle count for each road."""
    return congestion.fit_speed_density(segment_statistics(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per 15 minutes, expressway and network from stored sketches."""
    vehicle_sketches = sketches.build_vehicle_sketches(
        tables.positions(spark, data_dir)
    )
    return sketches.estimate_distinct_vehicles(
        storage.materialize(vehicle_sketches, "vehicle-sketches")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of speed per segment and hour."""
    return sketches.compute_speed_percentiles(tables.positions(spark, data_dir))
