"""Post-incident analysis: accident episodes, their traffic impact and secondary accidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions import clock
from milepost.operators import accidents
from milepost.operators.episodes import EPISODE_KEY, with_episode_start
from milepost.operators.joins import salted_join, binned_range_join
from milepost.operators.skew import NO_HOT_KEYS, HotKeys
from milepost.rules import REPORT_INTERVAL_S, STANDARD, STOP_WINDOW_S, Rules
from milepost.schema import ROAD, SEGMENT_WINDOW
from milepost.sources import storage


def build_accident_episodes(stopped: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Merge consecutive detections in a segment into one episode and count its vehicles."""
    detections = with_episode_start(
        accidents.detect_accidents(stopped, rules), REPORT_INTERVAL_S
    )
    return (
        salted_join(stopped, detections, SEGMENT_WINDOW, "inner")
        .groupBy(*EPISODE_KEY)
        .agg(
            F.max("window_end").alias("last_window_end"),
            F.max("n_stopped").alias("peak_stopped"),
            F.count_distinct("vid").alias("n_vehicles"),
        )
    )


def compute_accident_impact(
    episodes: DataFrame,
    positions: DataFrame,
    rules: Rules = STANDARD,
    hot: HotKeys = NO_HOT_KEYS,
    margin_s: int = 300,
) -> DataFrame:
    """Count vehicles in each accident's zone and average their speed before, during and after it.

    An accident starts with the stop window that first detected it. Its zone and time range are
    exploded into 30-second bins, so each position joins only the few accidents that cover its bin.
    """
    start_s = F.col("first_window_end") - STOP_WINDOW_S
    end_s = F.col("last_window_end")
    bin_ends = F.sequence(
        start_s - margin_s + REPORT_INTERVAL_S,
        end_s + margin_s,
        F.lit(REPORT_INTERVAL_S),
    )
    accident_key = (*ROAD, "accident_seg", "first_window_end", "last_window_end")
    bins = (
        episodes.withColumn("accident_seg", F.col("seg"))
        .withColumn("seg", F.explode(accidents.zone_segments(rules)))
        .select(*accident_key, "seg", F.explode(bin_ends).alias("window_end"))
    )
    binned_positions = positions.select("*", clock.window_end(REPORT_INTERVAL_S))
    is_before = F.col("time_s") < start_s
    is_after = F.col("time_s") >= end_s
    is_during = ~is_before & ~is_after
    return (
        binned_range_join(binned_positions, bins, SEGMENT_WINDOW, hot.is_hot_segment())
        .groupBy(*accident_key)
        .agg(
            F.count_distinct(F.when(is_during, F.col("vid"))).alias("n_affected"),
            F.avg(F.when(is_before, F.col("speed"))).alias("speed_before"),
            F.avg(F.when(is_during, F.col("speed"))).alias("speed_during"),
            F.avg(F.when(is_after, F.col("speed"))).alias("speed_after"),
        )
        .withColumnRenamed("accident_seg", "seg")
    )


def trace_accident_chains(
    episodes: DataFrame, rules: Rules = STANDARD, max_gap_s: int = 120
) -> DataFrame:
    """Find the root of each accident's chain and the number of steps to it.

    An accident's parent is the latest nearby one that started earlier and was still active, or had
    been cleared for at most ``max_gap_s``. Roots are found by pointer jumping, which doubles the
    distance covered on each iteration: a chain of n steps takes about log2(n) iterations.
    """
    links = storage.materialize(
        _parent_links(episodes, rules, max_gap_s), "accident-links"
    )
    while not links.filter(~F.col("at_root")).isEmpty():
        links = storage.materialize(_jump_to_grandparent(links), "accident-links")
    return links.select(*EPISODE_KEY, "root_seg", "root_window_end", "n_steps")


def _parent_links(episodes: DataFrame, rules: Rules, max_gap_s: int) -> DataFrame:
    """Link each episode to its parent, or to itself if it has none.

    Each episode is exploded into the segments and windows where a child could start, and the
    top-ranked candidate is kept for each. This avoids comparing episodes pairwise.
    """
    seg = F.col("seg").cast("long")
    start = F.col("first_window_end")
    nearby_segs = F.sequence(seg - rules.zone_reach, seg + rules.zone_reach)
    child_starts = F.sequence(
        start, F.col("last_window_end") + max_gap_s, F.lit(REPORT_INTERVAL_S)
    )
    parents = (
        episodes.withColumns(
            {"parent": F.struct("seg", start), "rank": F.struct(start, -seg)}
        )
        .withColumn("seg", F.explode(nearby_segs))
        .withColumn("first_window_end", F.explode(child_starts))
        .filter(start > F.col("parent.first_window_end"))
        .groupBy(*EPISODE_KEY)
        .agg(F.max_by("parent", "rank").alias("parent"))
    )
    return episodes.join(parents.hint("merge"), list(EPISODE_KEY), "left").select(
        *EPISODE_KEY,
        F.coalesce("parent.seg", "seg").alias("root_seg"),
        F.coalesce("parent.first_window_end", start).alias("root_window_end"),
        F.col("parent").isNotNull().cast("int").alias("n_steps"),
        F.col("parent").isNull().alias("at_root"),
    )


def _jump_to_grandparent(links: DataFrame) -> DataFrame:
    ancestors = links.select(
        *ROAD,
        F.struct("root_seg", "root_window_end", "n_steps", "at_root").alias("next"),
        F.col("seg").alias("root_seg"),
        F.col("first_window_end").alias("root_window_end"),
    )
    return links.join(ancestors, [*ROAD, "root_seg", "root_window_end"]).select(
        *EPISODE_KEY,
        "next.root_seg",
        "next.root_window_end",
        (F.col("n_steps") + F.col("next.n_steps")).alias("n_steps"),
        "next.at_root",
    )
