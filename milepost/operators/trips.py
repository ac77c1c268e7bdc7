"""Sessionize positions into trips per vehicle and road, splitting on gaps over two minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions import clock
from milepost.functions.packing import pack_sort_key
from milepost.operators.percentiles import histogram, mean, percentile
from milepost.rules import TRIP_GAP_S
from milepost.schema import EXIT_LANE, ROAD

# Times are whole seconds, so the extra 0.5 s keeps a gap of exactly two minutes in the same trip.
_SESSION_GAP = f"{TRIP_GAP_S}.5 seconds"


def trips(positions: DataFrame) -> DataFrame:
    """Return one row per trip. Also accepts a stream with a watermark on ``event_time``."""
    partial_trips = positions.withColumns(
        {
            "entry_seg": F.col("seg"),
            "exit_seg": F.col("seg"),
            "n_reports": F.lit(1),
            "speed_sum": F.col("speed"),
            "exited": F.col("lane") == EXIT_LANE,
        }
    )
    merged_trips = _merge_partial_trips(
        partial_trips,
        entry_seg=F.min_by("entry_seg", pack_sort_key("start_s", "entry_seg")),
        exit_seg=F.max_by("exit_seg", pack_sort_key("end_s", "exit_seg")),
        n_reports=F.sum("n_reports"),
        speed_sum=F.sum("speed_sum"),
        exited=F.bool_or("exited"),
    )
    mean_speed = (F.col("speed_sum") / F.col("n_reports")).alias("mean_speed")
    return merged_trips.select(
        "vid",
        *ROAD,
        "start_s",
        "end_s",
        "entry_seg",
        "exit_seg",
        "n_reports",
        mean_speed,
        "exited",
    )


def compute_trip_bills(positions: DataFrame, charges: DataFrame) -> DataFrame:
    """Count and sum the tolls quoted during each trip, regardless of when they were charged.

    A quote has the same time and road as one of the trip's positions, so sessionizing the union
    of charges and positions assigns each charge to its trip without a join.
    """
    position_rows = positions.select("vid", *ROAD, "time_s", F.lit(0).alias("amount"))
    charge_rows = charges.filter(F.col("charge") > 0).select(
        "vid",
        *[F.col(f"quote_{name}").alias(name) for name in (*ROAD, "time_s")],
        F.col("charge").alias("amount"),
    )
    partial_trips = position_rows.unionByName(charge_rows).withColumn(
        "n_tolls", (F.col("amount") > 0).cast("int")
    )
    return _merge_partial_trips(
        partial_trips, n_tolls=F.sum("n_tolls"), amount=F.sum("amount")
    )


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Summarize completed trips, distinct vehicles and travel times per entry and exit segment."""
    route_key = (*ROAD, "entry_seg", "exit_seg")
    # Trips are already partitioned by vehicle and road, so this window needs no shuffle.
    is_first = (
        F.row_number().over(Window.partitionBy("vid", *route_key).orderBy("start_s"))
        == 1
    )
    completed_trips = trips.filter("exited").withColumns(
        {"duration_s": F.col("end_s") - F.col("start_s"), "is_first": is_first}
    )
    return (
        histogram(
            completed_trips,
            route_key,
            "duration_s",
            F.count_if("is_first").alias("n_vehicles"),
        )
        .groupBy(*route_key)
        .agg(
            F.sum("n").alias("n_trips"),
            F.sum("n_vehicles").alias("n_vehicles"),
            mean("duration_s"),
            percentile("duration_s", 50),
            percentile("duration_s", 95),
        )
    )


def _merge_partial_trips(partial_trips: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Sessionize rows into trips. Each aggregate must be able to merge its own partial results.

    In batch mode, rows are pre-aggregated in two-minute tumbling windows, which are too short to
    span two trips. This leaves few rows to sort, even for a hot vehicle ID.
    """
    agg_exprs = {"start_s": F.min("start_s"), "end_s": F.max("end_s"), **agg_exprs}

    def aggregate_by(df: DataFrame, group_col: Column) -> DataFrame:
        aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
        return (
            df.groupBy("vid", *ROAD, group_col)
            .agg(*aggregates)
            .select("vid", *ROAD, *agg_exprs)
        )

    partial_trips = partial_trips.withColumns(
        {"start_s": F.col("time_s"), "end_s": F.col("time_s")}
    )
    if partial_trips.isStreaming:
        return aggregate_by(partial_trips, F.session_window("event_time", _SESSION_GAP))

    vehicle_window = Window.partitionBy("vid", *ROAD).orderBy("start_s")
    gap_s = F.col("start_s").cast("long") - F.lag("end_s").over(vehicle_window)
    sessionized = (
        aggregate_by(partial_trips, clock.window_end(TRIP_GAP_S))
        .withColumn("resumes", gap_s > TRIP_GAP_S)
        .withColumn("trip_no", F.count_if("resumes").over(vehicle_window))
    )
    return aggregate_by(sessionized, F.col("trip_no"))
