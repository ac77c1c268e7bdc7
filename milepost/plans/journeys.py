"""Queries for observed vehicle trips and travel-time requests."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import billing, feed, routes, tolls
from milepost.operators import trips as sessions
from milepost.operators.skew import HotKeys
from milepost.sources import storage, tables


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's position reports into trips."""
    return sessions.trips(tables.positions(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed trips and travel times for each pair of entry and exit segments."""
    return sessions.origin_destination_flows(trips(spark, data_dir))


def trip_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the tolls for each trip."""
    records = tables.car_reports(spark, data_dir)
    charges = billing.filter_charges(billing.ledger(records, money_only=True))
    return sessions.compute_trip_bills(feed.positions(records), charges)


def travel_time_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each travel-time request using conditions from the last completed minute."""
    records = tables.car_reports(spark, data_dir)
    conditions = tolls.segment_tolls(feed.positions(records))
    requests = feed.travel_time_requests(records)
    return routes.answer_travel_times(requests, conditions, HotKeys.of(records))


def route_replay_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested journey's travel time and toll by replaying historical conditions."""
    records = tables.car_reports(spark, data_dir)
    requests = storage.materialize(
        feed.travel_time_requests(records), "travel-time-requests"
    )
    conditions = tolls.segment_tolls(feed.positions(records))
    return routes.replay_routes(requests, conditions, HotKeys.of(records))


def expected_onward_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining toll for a vehicle in each segment."""
    ledger = billing.ledger(tables.car_reports(spark, data_dir), money_only=True)
    return routes.expected_onward_toll(ledger)
