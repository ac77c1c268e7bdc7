"""Quote and charge tolls, and maintain vehicle account balances.

A vehicle is quoted a segment's toll on its first priced report and whenever its ``seg`` changes.
The quote is charged at the next change, unless the vehicle is then in the exit lane. All outputs
in this module are derived from a single :func:`ledger`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions import tariff
from milepost.operators import feed, ordering, tolls
from milepost.operators.joins import salted_join
from milepost.operators.skew import NO_HOT_KEYS, HotKeys
from milepost.rules import STANDARD, Rules
from milepost.schema import EXIT_LANE, SEGMENT
from milepost.sources import storage

QUOTED_SEGMENT_KEY = tuple(f"quote_{name}" for name in SEGMENT)
# Keep these columns when pruning a ledger for caching if it will be passed to closing_accounts.
RUNNING_COLUMNS = ("line_no", "balance")

_CONDITION_COLUMNS = ("nov", "lav", "in_zone")
_QUOTE_FIELDS = ("time_s", *SEGMENT, *_CONDITION_COLUMNS, "toll")


def ledger(
    records: DataFrame,
    rules: Rules = STANDARD,
    *,
    segment_tolls: DataFrame | None = None,
    accounts: DataFrame | None = None,
    hot: HotKeys | None = None,
    money_only: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Build one ledger entry per quote, with the charge due and the resulting balance.

    Each entry has the columns of its priced position, those of the vehicle's previous quote as
    ``quote_*``, and ``charge`` (null if nothing is due), ``charge_no``, ``line_no`` and
    ``balance``. Spark prunes any unused columns.

    Args:
        records: The feed whose position reports are billed.
        rules: The tariff and pricing rule.
        segment_tolls: Toll prices by segment. Computed from ``records`` by default.
        accounts: Saved accounts to resume from. Each adds an opening entry for its vehicle, with
            a null ``time_s`` and the saved balance as its ``charge``.
        hot: Skewed keys to spread across tasks. By default a lightweight job detects them in
            ``records``.
        money_only: Omit the traffic condition columns, so that only the few congested minutes
            need to be joined to the reports.
        n_rows: Approximate record count, used to choose the number of partitions for the price
            join and the sort by vehicle. It does not affect the result.
    """
    positions = feed.positions(records)
    if hot is None:
        hot = HotKeys.of(records)
    if segment_tolls is None:
        segment_tolls = tolls.segment_tolls(positions, rules, hot)
        if hot.vehicles:
            # Regular and hot ids are priced separately; materialize to avoid computing tolls twice.
            segment_tolls = storage.materialize(segment_tolls, "segment-tolls")
    if money_only:
        segment_tolls = segment_tolls.filter(tariff.is_congested(rules))
    # Congested minutes are usually few enough to broadcast, which sizing the join would prevent.
    n_join_rows = None if money_only else n_rows

    def build_entries(strategy: ordering.WindowStrategy) -> DataFrame:
        reports = strategy.share_of(positions.drop("speed"))
        priced = tolls.price_positions(reports, segment_tolls, rules, hot, n_join_rows)
        if money_only:
            priced = priced.drop(*_CONDITION_COLUMNS)
        if accounts is None:
            return _compute_ledger_entries(
                priced.withColumn("brought_forward", F.lit(None)), strategy, n_rows
            )
        opening_entries = strategy.share_of(accounts).selectExpr(
            "vid",
            "last_seg AS seg",
            "quoted_toll AS toll",
            "balance AS brought_forward",
        )
        return _compute_ledger_entries(
            priced.unionByName(opening_entries, allowMissingColumns=True),
            strategy,
            n_rows,
        )

    return ordering.apply_in_travel_order(build_entries, hot)


def _compute_ledger_entries(
    priced: DataFrame, strategy: ordering.WindowStrategy, n_rows: int | None
) -> DataFrame:
    segment_changes = strategy.with_previous(
        strategy.sized(priced, n_rows), {"last_seg": "seg"}
    ).filter(~F.col("last_seg").eqNullSafe(F.col("seg")))
    toll_due = F.when(F.col("lane") != EXIT_LANE, F.col("quote_toll"))
    previous_quote = {
        f"quote_{name}": name for name in _QUOTE_FIELDS if name in priced.columns
    }
    entries = (
        strategy.with_previous(segment_changes, previous_quote)
        .withColumn("charge", F.coalesce("brought_forward", toll_due))
        .drop("last_seg", "brought_forward")
    )
    return strategy.with_running_sums(
        entries,
        {
            "line_no": F.lit(1),
            "charge_no": toll_due.isNotNull().cast("int"),
            "balance": F.coalesce("charge", F.lit(0)),
        },
    )


def filter_quotes(ledger: DataFrame) -> DataFrame:
    """Return the ledger without its opening balance entries."""
    return ledger.filter(F.col("time_s").isNotNull())


def filter_charges(ledger: DataFrame) -> DataFrame:
    """Return the entries where a quoted toll is charged, including zero charges."""
    return filter_quotes(ledger).filter(F.col("charge").isNotNull())


def get_toll_notifications(ledger: DataFrame) -> DataFrame:
    """Return the toll notification sent to each vehicle on entering a segment."""
    return filter_quotes(ledger).select(*tolls.PRICED_REPORT_COLUMNS)


def get_toll_assessments(ledger: DataFrame) -> DataFrame:
    """Return each charge with the segments where it was assessed and quoted."""
    return filter_charges(ledger).select(
        "vid", "time_s", *SEGMENT, "quote_time_s", *QUOTED_SEGMENT_KEY, "charge"
    )


def running_balance(ledger: DataFrame) -> DataFrame:
    """Return each vehicle's numbered charges with the running balance."""
    charge_no = F.col("charge_no").cast("int")
    return filter_charges(ledger).select(
        "vid", charge_no, "time_s", "charge", "balance"
    )


def account_totals(ledger: DataFrame) -> DataFrame:
    """Return the quote count and total charges for each quoted vehicle."""
    total = F.coalesce(F.sum("charge"), F.lit(0))
    quotes_by_vehicle = filter_quotes(ledger).groupBy("vid")
    return quotes_by_vehicle.agg(
        F.count("*").alias("n_quotes"), total.alias("total_charged")
    )


def closing_accounts(ledger: DataFrame) -> DataFrame:
    """Return each vehicle's account state after its last ledger entry.

    ``continued`` flags accounts with an opening entry, and ``quoted`` those with new entries.
    """
    return ledger.groupBy("vid").agg(
        F.max_by("balance", "line_no").alias("balance"),
        F.max_by("seg", "line_no").alias("last_seg"),
        F.max_by("toll", "line_no").alias("quoted_toll"),
        F.bool_or(F.col("time_s").isNull()).alias("continued"),
        F.bool_or(F.col("time_s").isNotNull()).alias("quoted"),
    )


def answer_balances(
    requests: DataFrame, ledger: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Add the vehicle's balance as of the end of each request's second, defaulting to 0.

    This as-of join avoids joining requests directly to charges. Both are aggregated to one row per
    vehicle and second, which bounds the running sum's partition size, and the requests are then
    joined to the balances on that key.
    """
    join_keys = ["vid", "time_s"]
    charges = ledger.filter(F.col("charge") != 0).select(*join_keys, "charge")
    request_markers = requests.select(*join_keys, F.lit(0).alias("charge"))
    cumulative_window = (
        Window.partitionBy("vid")
        .orderBy("time_s")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = (
        charges.unionByName(request_markers)
        .groupBy(*join_keys)
        .agg(
            F.sum("charge").alias("charge"),
            F.bool_or(F.col("charge") == 0).alias("is_asked"),
        )
        .withColumn("balance", F.sum("charge").over(cumulative_window))
        .filter("is_asked")
        .select(*join_keys, "balance")
    )
    return salted_join(
        requests, balances, join_keys, is_hot=hot.is_hot_vehicle()
    ).fillna({"balance": 0})
