"""Revenue reports over the billing ledger, and what-if analyses for alternative rules or data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions import tariff
from milepost.operators import billing, feed, tolls
from milepost.operators.skew import HotKeys
from milepost.rules import STANDARD, Rules
from milepost.schema import ALL, ROAD, SEGMENT
from milepost.sources import storage

GRAINS = {"segment": SEGMENT, "direction": ROAD, "expressway": ("xway",), "network": ()}


def rollup(charges: DataFrame) -> DataFrame:
    """Aggregate paid tolls, payers and revenue by quote location at each of the ``GRAINS``.

    Columns outside a grain are set to ``ALL``. The network row is emitted even if nothing was paid.
    """
    grouping_keys = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                (F.col(f"quote_{name}") if name in grain_cols else F.lit(ALL)).alias(
                    name
                )
                for name in SEGMENT
            ],
        )
        for grain, grain_cols in GRAINS.items()
    ]
    paid = charges.filter(F.col("charge") > 0).select(
        F.inline(F.array(*grouping_keys)), "vid", "charge"
    )
    network_row = charges.sparkSession.range(1).select(
        F.inline(F.array(grouping_keys[-1]))
    )
    return (
        paid.unionByName(network_row, allowMissingColumns=True)
        .groupBy("grain", *SEGMENT)
        .agg(
            F.count("charge").alias("n_tolls"),
            F.count_distinct("vid").alias("n_payers"),
            F.coalesce(F.sum("charge"), F.lit(0)).alias("revenue"),
        )
    )


def compute_revenue_by_tariff(
    charges: DataFrame, tariffs: Sequence[Rules]
) -> DataFrame:
    """Compute revenue per expressway by repricing the same charges under each of ``tariffs``.

    All tariffs are aggregated per vehicle in a single pass. Most charges are zero under every
    tariff, and those collapse into one row per expressway.
    """
    prices = {f"toll_{i}": tariff.toll(rules) for i, rules in enumerate(tariffs)}
    tariff_aggs = [
        F.struct(
            F.lit(rules.nov_limit).alias("nov_limit"),
            F.lit(rules.lav_limit).alias("lav_limit"),
            F.count_if(F.col(price_col) > 0).alias("n_tolls"),
            F.sum(price_col).alias("revenue"),
        )
        for price_col, rules in zip(prices, tariffs)
    ]
    quote_cols = [
        F.col(f"quote_{name}").alias(name) for name in ("xway", "nov", "lav", "in_zone")
    ]
    payer_id = F.when(F.greatest(F.lit(0), *prices) > 0, F.col("vid"))
    return (
        charges.select("vid", *quote_cols)
        .withColumns(prices)
        .groupBy("xway", payer_id)
        .agg(F.array(*tariff_aggs).alias("takings"))
        .select("xway", F.inline("takings"))
        .groupBy("nov_limit", "lav_limit", "xway")
        .agg(
            F.sum("n_tolls").alias("n_tolls"),
            F.count_if(F.col("n_tolls") > 0).alias("n_payers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def summarize_quote_outcomes(ledger: DataFrame) -> DataFrame:
    """Break down each segment's quoted tolls into charged, cancelled (on exit) and open totals.

    Each ledger row opens a quote and settles the previous one, so one pass yields both entries.
    """
    settlement = F.when(F.col("charge").isNull(), "cancelled").otherwise("charged")
    entries = F.array(
        F.struct(*SEGMENT, "toll", F.lit("quoted").alias("entry")),
        F.struct(
            *[F.col(f"quote_{name}").alias(name) for name in (*SEGMENT, "toll")],
            settlement.alias("entry"),
        ),
    )
    quoted, charged, cancelled = (
        F.sum(F.when(F.col("entry") == entry_type, F.col("toll")).otherwise(0))
        for entry_type in ("quoted", "charged", "cancelled")
    )
    return (
        billing.filter_quotes(ledger)
        .select(F.inline(entries))
        .filter(F.col("toll") > 0)
        .groupBy(*SEGMENT)
        .agg(
            F.count_if(F.col("entry") == "quoted").alias("n_quotes"),
            quoted.alias("quoted_total"),
            charged.alias("charged_total"),
            cancelled.alias("cancelled_total"),
            (quoted - charged - cancelled).alias("open_total"),
        )
    )


def compare_pricing_rules(records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compare each vehicle's quotes and charges under closing-minute and prior-minute pricing."""
    prices = tolls.segment_tolls(feed.positions(records), rules)
    prices = storage.materialize(
        prices.filter(tariff.is_congested(rules)), "segment-tolls"
    )
    hot = HotKeys.of(records)

    def compute_totals(prefix: str, prior_minute: bool) -> DataFrame:
        pricing = replace(rules, prior_minute=prior_minute)
        ledger = billing.ledger(
            records, pricing, segment_tolls=prices, hot=hot, money_only=True
        )
        return billing.account_totals(ledger).toDF(
            "vid", f"{prefix}_quotes", f"{prefix}_total"
        )

    return (
        compute_totals("closing", prior_minute=False)
        .join(compute_totals("prior", prior_minute=True), "vid", "full")
        .fillna(0)
        .withColumn("difference", F.col("prior_total") - F.col("closing_total"))
    )


def compute_late_adjustments(records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return vehicles whose charges change when late records missed by the live run are added."""
    hot = HotKeys.of(records)

    def compute_totals(df: DataFrame, total_col: str) -> DataFrame:
        ledger = billing.ledger(df, rules, hot=hot, money_only=True)
        return billing.account_totals(ledger).select(
            "vid", F.col("total_charged").alias(total_col)
        )

    return (
        compute_totals(feed.filter_on_time(records), "live_total")
        .join(compute_totals(records, "final_total"), "vid", "full")
        .fillna(0)
        .withColumn("adjustment", F.col("final_total") - F.col("live_total"))
        .filter(F.col("adjustment") != 0)
    )
