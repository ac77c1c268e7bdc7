"""Aggregates and reports over historical tolls. A larger ``day_no`` is an earlier day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import prefiltered_left_join
from milepost.rules import WEEK_DAYS
from milepost.schema import HISTORY_KEY, OLDEST_DAY, RUN_DAY


def daily_totals(history: DataFrame) -> DataFrame:
    """Count and sum tolls per vehicle, day and expressway, dropping rows with a null key."""
    return (
        history.dropna(subset=list(HISTORY_KEY))
        .groupBy(*HISTORY_KEY)
        .agg(
            F.count("*").alias("n_tolls"),
            F.coalesce(F.sum("toll"), F.lit(0)).alias("total_toll"),
        )
    )


def cluster_by_day_and_vehicle(totals: DataFrame) -> DataFrame:
    """Range-partition and sort daily totals by day and vehicle so that lookups can skip files."""
    return totals.repartitionByRange("day_no", "vid").sortWithinPartitions(
        "day_no", "vid"
    )


def answer_expenditures(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Look up each request's expenditure in the :func:`daily_totals`, defaulting to 0."""
    expenditures = totals.select(*HISTORY_KEY, F.col("total_toll").alias("expenditure"))
    joined = prefiltered_left_join(requests, expenditures, HISTORY_KEY)
    return joined.fillna({"expenditure": 0}).select(*requests.columns, "expenditure")


def top_spenders(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` vehicles by tolls paid for each expressway and past week.

    Spark applies the limit on ``place`` within every task before it shuffles by week, so a
    skewed expressway is never fully sorted in a single task.
    """
    week_no = F.ceil(F.col("day_no") / WEEK_DAYS).cast("int").alias("week_no")
    rank_window = Window.partitionBy("xway", "week_no").orderBy(
        F.desc("total_toll"), "vid"
    )
    return (
        history.dropna()
        .filter(F.col("day_no") > RUN_DAY)
        .groupBy("xway", week_no, "vid")
        .agg(F.sum("toll").alias("total_toll"))
        .filter(F.col("total_toll") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("xway", "week_no", "place", "vid", "total_toll")
    )


def daily_series(history: DataFrame, name: str, measure: Column) -> DataFrame:
    """Aggregate ``measure`` per expressway and past day, filling missing days with 0."""
    days = F.explode(F.sequence(F.lit(RUN_DAY + 1), F.lit(OLDEST_DAY)))
    return (
        history.filter(
            F.col("xway").isNotNull() & F.col("day_no").between(RUN_DAY + 1, OLDEST_DAY)
        )
        .groupBy("xway", "day_no")
        .agg(measure.alias(name))
        .groupBy("xway")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day_no", name))).alias("by_day")
        )
        .withColumn("day_no", days)
        .select("xway", "day_no", F.try_element_at("by_day", "day_no").alias(name))
        .fillna({name: 0})
    )


def rolling_revenue(history: DataFrame) -> DataFrame:
    """Compute each expressway's daily revenue, rolling seven-day total and week-over-week change.

    The last two are null where there is not enough history.
    """
    day_window = Window.partitionBy("xway").orderBy("day_no")
    has_full_week = F.col("day_no") + WEEK_DAYS - 1 <= OLDEST_DAY
    week_total = F.sum("revenue").over(day_window.rowsBetween(0, WEEK_DAYS - 1))
    return daily_series(history, "revenue", F.sum("toll")).withColumns(
        {
            "revenue_7d": F.when(has_full_week, week_total),
            "week_change": F.col("revenue")
            - F.lead("revenue", WEEK_DAYS).over(day_window),
        }
    )


def build_statements(totals: DataFrame, account_totals: DataFrame) -> DataFrame:
    """Build one statement per vehicle from its past daily ``totals`` and current-run charges."""
    past_totals = totals.filter(F.col("day_no") > RUN_DAY)
    last_week_toll = F.when(F.col("day_no") <= WEEK_DAYS, F.col("total_toll"))
    # Each total appears in two grouping sets: once by day and once by expressway.
    subtotals = past_totals.groupingSets(
        [["vid", "day_no"], ["vid", "xway"]], *HISTORY_KEY
    ).agg(F.sum("total_toll").alias("total_toll"))
    is_xway_subtotal = F.col("xway").isNotNull()
    xway_sort_key = F.when(is_xway_subtotal, F.struct(-F.col("total_toll"), "xway"))
    amount_cols = ["history_total", "last_week_total", "run_total"]
    return (
        subtotals.unionByName(account_totals, allowMissingColumns=True)
        .groupBy("vid")
        .agg(
            F.count("day_no").alias("n_days"),
            F.sum(F.when(is_xway_subtotal, F.col("total_toll"))).alias("history_total"),
            F.sum(last_week_toll).alias("last_week_total"),
            F.sum("total_charged").alias("run_total"),
            F.min_by("xway", xway_sort_key).alias("main_xway"),
        )
        .fillna(dict.fromkeys(amount_cols, 0))
        .withColumn("grand_total", F.col("history_total") + F.col("run_total"))
        .select("vid", "n_days", *amount_cols, "grand_total", "main_xway")
    )
