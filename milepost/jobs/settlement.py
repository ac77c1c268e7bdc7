"""Settle a recorded day: clean the feed, run billing, and hold charges on cloned vehicle ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import schema
from milepost.operators import billing, feed, quality
from milepost.operators.joins import salted_join
from milepost.operators.skew import HotKeys
from milepost.rules import STANDARD, Rules
from milepost.sources import storage


def settle_day(
    records: DataFrame, accounts: DataFrame, path: str, rules: Rules = STANDARD
) -> DataFrame:
    """Overwrite three settlement tables under ``path`` and return ``balances``.

    - ``quarantine``: the invalid records, each with its failure reason.
    - ``ledger``: the charges, with those of cloned vehicle ids flagged as ``held`` for review.
    - ``balances``: ``opening_balance``, ``charged``, ``held`` and ``closing_balance`` of every
      vehicle with a saved account or a valid position. The closing balance excludes held charges.

    Billing starts from the saved ``accounts`` and uses positions deduplicated by vehicle and
    second, including late arrivals. The inputs are not modified, so retries are idempotent.
    """
    validated = quality.with_failure_reason(records)
    storage.save(validated.filter(F.isnotnull("reason")), f"{path}/quarantine")
    valid_positions = feed.positions(validated.filter(F.isnull("reason")), "arrival_s")
    positions = quality.deduplicate_positions(valid_positions).select(
        F.lit(schema.POSITION_REPORT).alias("rec_type"), *schema.POSITION_COLUMNS
    )

    with storage.workspace(records.sparkSession, "settlement") as work_dir:
        positions = storage.save(positions, f"{work_dir}/positions")
        hot = HotKeys.of(positions)
        cloned_ids = quality.find_cloned_vehicle_ids(positions).select(
            "vid", F.lit(True).alias("held")
        )
        cloned_ids = storage.save(cloned_ids, f"{work_dir}/cloned")

        ledger_entries = billing.ledger(
            positions, rules, accounts=accounts, hot=hot, money_only=True
        )
        flagged = salted_join(
            billing.get_toll_assessments(ledger_entries),
            cloned_ids,
            ["vid"],
            is_hot=hot.is_hot_vehicle(),
        )
        ledger = storage.save(flagged.fillna({"held": False}), f"{path}/ledger")
        return storage.save(
            _compute_balances(accounts, positions, ledger, cloned_ids),
            f"{path}/balances",
        )


def _compute_balances(
    accounts: DataFrame, positions: DataFrame, ledger: DataFrame, cloned_ids: DataFrame
) -> DataFrame:
    """Compute vehicle balances with a union and one aggregation instead of three outer joins."""
    unioned = accounts.select("vid", "balance")
    for df in (positions.select("vid"), ledger.select("vid", "charge"), cloned_ids):
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    settled_amount = F.when(F.col("held"), 0).otherwise(F.col("charged"))
    return (
        unioned.groupBy("vid")
        .agg(
            F.zeroifnull(F.sum("balance")).alias("opening_balance"),
            F.zeroifnull(F.sum("charge")).alias("charged"),
            (F.count("held") > 0).alias("held"),
        )
        .withColumn("closing_balance", F.col("opening_balance") + settled_amount)
    )
