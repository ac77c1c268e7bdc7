"""Merge a completed run into the persistent tables: accounts, daily totals and published tolls.

Each table is initialized at version 0, and each merge writes a later version. A merge reads the
snapshot before its own version and is applied at most once, so retries are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import billing, feed, history, tolls
from milepost.rules import STANDARD, Rules
from milepost.schema import HISTORY_KEY, RUN_DAY, SEGMENT_WINDOW
from milepost.sources.versions import KeyedTable

INITIAL_VERSION = 0


class Accounts(KeyedTable):
    """Each vehicle's balance and pending quote. ``origin`` records the source of the last write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_schema = (
            "vid long, balance long, last_seg int, quoted_toll long, origin string"
        )
        super().__init__(spark, path, table_schema, ["vid"])

    def open(self, saved_accounts: DataFrame) -> None:
        """Initialize the table with the accounts saved by a previous system."""
        self.upsert(
            saved_accounts.withColumn("origin", F.lit("saved")), INITIAL_VERSION
        )

    def bill(self, records: DataFrame, run_no: int, rules: Rules = STANDARD) -> None:
        """Bill a run and upsert the account of every vehicle priced in it."""
        if self.has(run_no):
            return
        priced_vehicles = (
            tolls.filter_priceable(feed.positions(records), rules)
            .select("vid")
            .distinct()
        )
        existing_accounts = self.read(before=run_no).join(
            priced_vehicles, "vid", "left_semi"
        )
        ledger = billing.ledger(
            records, rules, accounts=existing_accounts, money_only=True
        )
        origin = F.when(F.col("continued"), "continued").otherwise("new")
        self.upsert(
            billing.closing_accounts(ledger).withColumn("origin", origin), run_no
        )


class DailyTotals(KeyedTable):
    """Tolls by vehicle, day and expressway. ``origin`` records the end-of-day merge action."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_schema = "vid long, day_no int, xway long, total_toll long, origin string"
        super().__init__(spark, path, table_schema, HISTORY_KEY)

    def open(self, toll_history: DataFrame) -> None:
        """Initialize the table with daily totals from the toll history."""
        totals = history.daily_totals(toll_history)
        self.upsert(totals.withColumn("origin", F.lit("kept")), INITIAL_VERSION)

    def close_day(self, charges: DataFrame, version: int = INITIAL_VERSION + 1) -> None:
        """Upsert the run's charges over the day's provisional totals; other days are unchanged."""
        totals = (
            charges.filter(F.col("charge") > 0)
            .groupBy("vid", F.col("quote_xway").alias("xway"))
            .agg(F.sum("charge").alias("total_toll"))
        )
        provisional = self.read(before=version).filter(F.col("day_no") == RUN_DAY)
        origin = F.when(F.col("day_no").isNull(), "inserted").otherwise("replaced")
        changes = totals.join(provisional.select(*HISTORY_KEY), ["vid", "xway"], "left")
        self.upsert(
            changes.withColumn("origin", origin).fillna({"day_no": RUN_DAY}), version
        )


class PublishedTolls(KeyedTable):
    """Segment tolls. ``live_nov`` and ``live_toll`` preserve the originally published values."""

    _VALUES = ("nov", "lav", "in_zone", "toll")

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_schema = (
            "window_end int, xway long, dir int, seg int, nov long, lav double, in_zone boolean,"
            " toll long, live_nov long, live_toll long"
        )
        super().__init__(spark, path, table_schema, SEGMENT_WINDOW)

    def open(self, records: DataFrame, rules: Rules = STANDARD) -> None:
        """Initialize the table with tolls from on-time records only, matching the live run."""
        live_tolls = tolls.segment_tolls(
            feed.positions(feed.filter_on_time(records)), rules
        )
        live_columns = {"live_nov": F.col("nov"), "live_toll": F.col("toll")}
        self.upsert(live_tolls.withColumns(live_columns), INITIAL_VERSION)

    def restate(
        self,
        records: DataFrame,
        version: int = INITIAL_VERSION + 1,
        rules: Rules = STANDARD,
    ) -> None:
        """Recompute tolls from all ``records``, including late arrivals, and upsert changed rows.

        One late report can move a stopped vehicle to another expressway and so cancel a waiver on
        a distant segment. Changed rows are therefore found by diffing the results rather than by
        tracing each report.
        """
        published = self.read(before=version).select(
            *SEGMENT_WINDOW,
            F.struct(*self._VALUES).alias("published"),
            "live_nov",
            "live_toll"
        )
        changes = (
            tolls.segment_tolls(feed.positions(records), rules)
            .join(published, list(SEGMENT_WINDOW), "left")
            .filter(~F.struct(*self._VALUES).eqNullSafe(F.col("published")))
        )
        self.upsert(changes, version)
