"""Queries that train models on earlier data and compare their predictions with later data."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models import demand, durations, styles, traffic
from milepost.sources import tables


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's velocity five minutes ahead, alongside the actual value."""
    return traffic.forecast_velocity(tables.positions(spark, data_dir))


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a segment is congested, and thus tolled, two minutes ahead."""
    return traffic.forecast_congestion(tables.positions(spark, data_dir))


def accident_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each currently clear segment's risk of an accident within five minutes."""
    return traffic.score_accident_risk(tables.positions(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each completed trip's duration as of its entry, alongside the actual value."""
    return durations.predict_durations(tables.positions(spark, data_dir))


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle one of three driving styles, ordered from slow to fast."""
    return styles.assign_profiles(
        styles.compute_driving_features(tables.positions(spark, data_dir))
    )


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily tolls per expressway for the latest week from the preceding weeks."""
    return demand.forecast_week(tables.toll_history(spark, data_dir))
