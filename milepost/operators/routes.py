"""Travel time and toll calculations for expressway routes."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock
from milepost.operators import billing
from milepost.operators.joins import salted_join
from milepost.operators.skew import NO_HOT_KEYS, HotKeys, detect_hot_key_condition
from milepost.rules import HOUR_S, MINUTE_S
from milepost.schema import ASCENDING, DESCENDING, FIRST_SEG, LAST_SEG, ROAD, SEGMENT
from milepost.session import register_pickle_by_value

register_pickle_by_value(__name__)

FREE_FLOW_MPH = 60
MIN_SPEED_MPH = 1

_N_SEGS = LAST_SEG - FIRST_SEG + 1
_MAX_JOURNEY_S = _N_SEGS * HOUR_S // MIN_SPEED_MPH
_JOURNEY_KEY = ("time_s", "xway", "s_init", "s_end")


def answer_travel_times(
    requests: DataFrame,
    tolls: DataFrame,
    hot: HotKeys = NO_HOT_KEYS,
    direction: Column | None = None,
) -> DataFrame:
    """Estimate each request's travel time and toll from the last completed minute.

    Both are null for an invalid route. Segments are collected into one row per road and minute
    (at most 100 per row), so each request needs a single lookup regardless of route length.
    If ``direction`` is omitted, it is inferred from the request's start and end segments.
    """
    mile_s = (HOUR_S / F.greatest("lav", F.lit(MIN_SPEED_MPH))).alias("mile_s")
    roads = (
        tolls.where(_is_valid_segment("seg"))
        .groupBy("window_end", "xway", F.col("dir").alias("heading"))
        .agg(
            F.sort_array(F.collect_list(F.struct("seg", mile_s, "toll"))).alias("known")
        )
    )
    min_seg = F.least("s_init", "s_end")
    max_seg = F.greatest("s_init", "s_end")
    route_segments = F.filter(
        F.coalesce("known", F.array()),
        lambda mile: mile["seg"].between(min_seg, max_seg),
    )
    n_empty = max_seg - min_seg + 1 - F.size("known")
    travel_s = F.aggregate(
        "known",
        n_empty * (HOUR_S / FREE_FLOW_MPH),
        lambda acc, mile: acc + mile["mile_s"],
    )
    route_toll = F.aggregate(
        "known", F.lit(0).cast("long"), lambda acc, mile: acc + mile["toll"]
    )
    heading = (_direction() if direction is None else direction).alias("heading")
    keyed_requests = requests.select("*", heading, clock.previous_window_end(MINUTE_S))
    return (
        salted_join(
            keyed_requests,
            roads,
            ["window_end", "xway", "heading"],
            is_hot=hot.is_hot_road(),
        )
        .withColumn("known", route_segments)
        .select(
            *requests.columns,
            F.when(is_valid_route(), travel_s).alias("travel_s"),
            F.when(is_valid_route(), route_toll).alias("route_toll"),
        )
    )


def replay_routes(
    requests: DataFrame,
    tolls: DataFrame,
    hot: HotKeys = NO_HOT_KEYS,
    shard_size: int = 100_000,
) -> DataFrame:
    """Compute each valid request's travel time and toll by replaying historical conditions.

    The arrival time at a segment depends on all preceding segments, so journeys are simulated
    iteratively in NumPy. Each task receives about ``shard_size`` distinct journeys that start on
    the same road in the same period, plus that road's conditions for the maximum journey duration.
    """
    requests = requests.where(is_valid_route())
    period_key = (*ROAD, "period")
    is_hot = hot.is_hot_road()
    journeys = (
        requests.select(*_JOURNEY_KEY)
        .distinct()
        .withColumns(
            {"dir": _direction(), "period": F.floor(F.col("time_s") / _MAX_JOURNEY_S)}
        )
    )
    shard_counts = journeys.groupBy(*period_key).agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    journeys = salted_join(
        journeys, shard_counts, period_key, is_hot=is_hot
    ).withColumn("shard", F.pmod(F.xxhash64(*_JOURNEY_KEY), "n_shards"))

    minute_start = F.col("window_end") - MINUTE_S
    period = F.floor(minute_start / _MAX_JOURNEY_S)
    conditions = tolls.where(_is_valid_segment("seg")).select(
        *SEGMENT,
        minute_start.alias("minute_start"),
        F.ceil(HOUR_S / F.greatest(F.floor("lav"), F.lit(MIN_SPEED_MPH))).alias(
            "mile_s"
        ),
        "toll",
        F.explode(F.array(period - 1, period)).alias("period"),
    )
    conditions = salted_join(
        conditions, shard_counts, period_key, "inner", is_hot
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))

    # Both sides share lineage, so re-alias their columns to avoid ambiguity in the cogroup.
    journeys, conditions = (
        df.toDF(*df.columns).groupBy(*period_key, "shard")
        for df in (journeys, conditions)
    )
    results = journeys.cogroup(conditions).applyInPandas(
        _simulate_journeys,
        "time_s int, xway long, s_init int, s_end int, travel_s long, route_toll long",
    )
    joined = salted_join(
        requests,
        results,
        _JOURNEY_KEY,
        is_hot=detect_hot_key_condition(requests, _JOURNEY_KEY),
    )
    return joined.select(*requests.columns, "travel_s", "route_toll")


def _simulate_journeys(
    journeys: pd.DataFrame, conditions: pd.DataFrame
) -> pd.DataFrame:
    """Simulate journeys on one road, advancing all of them one segment per vectorized step."""
    lookup_index = pd.Index(
        conditions["minute_start"].astype(np.int64) * _N_SEGS + conditions["seg"]
    )
    # Missing keys get index -1, which selects the free-flow defaults appended here.
    mile_s = np.append(conditions["mile_s"].to_numpy(np.int64), HOUR_S // FREE_FLOW_MPH)
    toll = np.append(conditions["toll"].to_numpy(np.int64), 0)

    start_seg = journeys["s_init"].to_numpy()
    end_seg = journeys["s_end"].to_numpy()
    heading = np.sign(end_seg - start_seg)
    distance = np.abs(end_seg - start_seg)
    current_s = journeys["time_s"].to_numpy(np.int64, copy=True)
    total_toll = np.zeros_like(current_s)
    for step in range(distance.max(initial=0) + 1):
        active = np.flatnonzero(distance >= step)
        seg = start_seg[active] + step * heading[active]
        row_idx = lookup_index.get_indexer(
            current_s[active] // MINUTE_S * MINUTE_S * _N_SEGS + seg
        )
        current_s[active] += mile_s[row_idx]
        total_toll[active] += toll[row_idx]
    return journeys[list(_JOURNEY_KEY)].assign(
        travel_s=current_s - journeys["time_s"], route_toll=total_toll
    )


def expected_onward_toll(ledger: DataFrame) -> DataFrame:
    """Compute the expected remaining toll on the same road for a vehicle quoted in each segment.

    The ledger is aggregated into transition counts per segment pair, a few thousand rows per road
    regardless of traffic volume. Transitions only go downstream, so a single fold over the
    segments in reverse travel order derives each value from those already computed.
    """
    downstream_first = F.col("seg").cast("long") * F.when(
        F.col("dir") == DESCENDING, 1
    ).otherwise(-1)
    transition = F.when(F.col("to_seg").isNotNull(), F.struct("to_seg", "n"))
    roads = (
        _quotes_and_transitions(ledger)
        .groupBy(*SEGMENT, "to_seg")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("charge").cast("decimal(38,0)")).alias("revenue"),
        )
        .repartition(*ROAD)
        .groupBy(*SEGMENT)
        .agg(
            F.sum(F.when(F.col("to_seg").isNull(), F.col("n"))).alias("n_quotes"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sort_array(F.collect_list(transition)).alias("moves"),
        )
        .withColumn(
            "mile", F.struct(downstream_first, "seg", "n_quotes", "revenue", "moves")
        )
        .groupBy(*ROAD)
        .agg(F.sort_array(F.collect_list("mile")).alias("miles"))
    )
    empty_map = F.create_map().cast("map<int, double>")
    return (
        roads.withColumn("onward", F.aggregate("miles", empty_map, _add_onward_toll))
        .select(*ROAD, "onward", F.inline("miles"))
        .select(
            *SEGMENT, "n_quotes", F.col("onward")[F.col("seg")].alias("onward_toll")
        )
    )


def _quotes_and_transitions(ledger: DataFrame) -> DataFrame:
    """Return one row per quote (null ``to_seg``) and one per charged downstream transition."""
    seg, quote_seg = F.col("seg"), F.col("quote_seg")
    is_transition = (
        F.col("charge").isNotNull()
        & (F.col("xway") == F.col("quote_xway"))
        & (F.col("dir") == F.col("quote_dir"))
        & F.when(F.col("dir") == DESCENDING, seg < quote_seg).otherwise(seg > quote_seg)
    )
    quote = F.struct(seg, F.lit(None).alias("to_seg"), F.lit(0).alias("charge"))
    transition = F.struct(quote_seg.alias("seg"), seg.alias("to_seg"), "charge")
    entries = F.when(is_transition, F.array(quote, transition)).otherwise(
        F.array(quote)
    )
    return billing.filter_quotes(ledger).select(*ROAD, F.inline(entries))


def _add_onward_toll(known: Column, mile: Column) -> Column:
    total_onward_toll = F.aggregate(
        mile["moves"],
        mile["revenue"],
        lambda acc, transition: acc + transition["n"] * known[transition["to_seg"]],
    )
    return F.map_concat(
        known, F.create_map(mile["seg"], total_onward_toll / mile["n_quotes"])
    )


def _is_valid_segment(column: str) -> Column:
    return F.col(column).between(FIRST_SEG, LAST_SEG)


def is_valid_route() -> Column:
    """Return a predicate for requests with a non-null expressway and both segments in range."""
    return (
        F.col("xway").isNotNull()
        & _is_valid_segment("s_init")
        & _is_valid_segment("s_end")
    )


def _direction() -> Column:
    return F.when(F.col("s_end") >= F.col("s_init"), ASCENDING).otherwise(DESCENDING)
