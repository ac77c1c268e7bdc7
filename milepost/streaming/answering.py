"""Streaming jobs that answer vehicles. Each takes an inbox stream and returns its running query.

Answers are appended to the sink's output path, with one partition per micro-batch. Each answer
is written exactly once, even across restarts, and is never modified.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost import schema
from milepost.functions import tariff
from milepost.jobs import answering
from milepost.operators import accidents, answers, billing, feed, history, joins, tolls
from milepost.rules import STANDARD, Rules
from milepost.sources import storage
from milepost.sources.versions import KeyedTable, NumberedFolders
from milepost.streaming.outlet import StreamSink
from milepost.streaming.settling import FinalizedBatch, for_each_finalized_batch


class AccountStateStore(KeyedTable):
    """Each vehicle's segment, open quote and balance, versioned by micro-batch, with no TTL."""

    def __init__(self, spark: SparkSession, outlet: StreamSink) -> None:
        path = f"{outlet.state_path}/accounts"
        super().__init__(
            spark, path, schema.ACCOUNT_SCHEMA, ["vid"], keep_history=False
        )

    def open(self, initial_accounts: DataFrame) -> None:
        """Seed the state before the job's first run, so these accounts do not start at 0."""
        self.upsert(initial_accounts, version=-1)

    def before(self, batch: FinalizedBatch) -> DataFrame:
        """Return the pre-batch account state for the vehicles in the batch."""
        return self.read(
            before=batch.number, only=joins.KeyFilter(batch.records, ["vid"])
        )

    @contextmanager
    def opening(self, batch: FinalizedBatch) -> Iterator[DataFrame]:
        """Like :meth:`before`, but cache a large batch's vehicle IDs to avoid rescanning it."""
        if batch.n_rows <= joins.MAX_BROADCAST_ROWS:
            yield self.before(batch)
            return
        with storage.cached(batch.records.select("vid").distinct()) as vehicle_ids:
            yield self.before(batch._replace(records=vehicle_ids))

    def post(self, ledger: DataFrame, batch: FinalizedBatch) -> None:
        """Upsert the accounts changed by the batch's ledger."""
        self.upsert(billing.closing_accounts(ledger).filter("quoted"), batch.number)


def start_alerts(
    stream: DataFrame, outlet: StreamSink, rules: Rules = STANDARD
) -> StreamingQuery:
    """Alert vehicles near accidents, including those that reported before detection."""
    output = NumberedFolders(stream.sparkSession, outlet.output_path)

    def process_batch(batch: FinalizedBatch) -> None:
        with storage.cached(batch.zones) as zones:
            output.append(
                accidents.build_alerts(batch.positions, zones, rules, batch.hot),
                batch.number,
            )

    return for_each_finalized_batch(
        stream, outlet, process_batch, rules, needs_prices=False
    )


def start_pricing(
    stream: DataFrame, outlet: StreamSink, rules: Rules = STANDARD
) -> StreamingQuery:
    """Enrich each position report with its segment's toll and average velocity."""
    output = NumberedFolders(stream.sparkSession, outlet.output_path)

    def process_batch(batch: FinalizedBatch) -> None:
        prices = tolls.price_segments(batch.minutes, batch.zones, rules)
        priced_reports = tolls.price_positions(
            batch.positions, prices, rules, batch.hot, batch.n_rows
        )
        output.append(priced_reports.select(*tolls.PRICED_REPORT_COLUMNS), batch.number)

    return for_each_finalized_batch(stream, outlet, process_batch, rules)


def start_notifications(
    stream: DataFrame, outlet: StreamSink, rules: Rules = STANDARD
) -> StreamingQuery:
    """Emit toll notifications with the charge due and the resulting balance."""

    def build_notifications(_: FinalizedBatch, ledger: DataFrame) -> DataFrame:
        quotes = billing.filter_quotes(ledger).select(
            *tolls.PRICED_REPORT_COLUMNS, "charge", "balance"
        )
        return quotes.fillna({"charge": 0})

    return _start_billing(stream, outlet, rules, build_notifications)


def start_balances(
    stream: DataFrame, outlet: StreamSink, rules: Rules = STANDARD
) -> StreamingQuery:
    """Answer each balance request once all charges up to its event time are known."""

    def build_answers(batch: FinalizedBatch, ledger: DataFrame) -> DataFrame:
        return billing.answer_balances(
            feed.balance_requests(batch.records), ledger, batch.hot
        )

    return _start_billing(
        stream, outlet, rules, build_answers, (schema.BALANCE_REQUEST,), money_only=True
    )


def _start_billing(
    stream: DataFrame,
    outlet: StreamSink,
    rules: Rules,
    build_output: Callable[[FinalizedBatch, DataFrame], DataFrame],
    request_types: tuple[int, ...] = (),
    money_only: bool = False,
) -> StreamingQuery:
    output = NumberedFolders(stream.sparkSession, outlet.output_path)
    account_store = AccountStateStore(stream.sparkSession, outlet)

    def prices_context(batch: FinalizedBatch) -> AbstractContextManager[DataFrame]:
        # Only congested minutes incur tolls. Once Spark has size statistics for this small subset,
        # it can broadcast it to avoid a shuffle in the join with the reports.
        minutes = (
            batch.minutes.filter(tariff.is_congested(rules))
            if money_only
            else batch.minutes
        )
        return answering.segment_tolls_context(
            minutes, batch.zones, rules, batch.hot, cache=money_only
        )

    def process_batch(batch: FinalizedBatch) -> None:
        with (
            account_store.opening(batch) as opening_accounts,
            prices_context(batch) as prices,
        ):
            ledger = billing.ledger(
                batch.records,
                rules,
                segment_tolls=prices,
                accounts=opening_accounts,
                hot=batch.hot,
                money_only=money_only,
                n_rows=batch.n_rows,
            )
            quote_columns = (
                ("vid", "time_s", "seg", "toll")
                if money_only
                else tolls.PRICED_REPORT_COLUMNS
            )
            ledger_columns = (*quote_columns, "charge", *billing.RUNNING_COLUMNS)
            with storage.cached(ledger.select(*ledger_columns)) as cached_ledger:
                output.append(build_output(batch, cached_ledger), batch.number)
                account_store.post(cached_ledger, batch)

    return for_each_finalized_batch(
        stream, outlet, process_batch, rules, request_types=request_types
    )


def start_expenditures(
    stream: DataFrame, daily_totals: DataFrame, outlet: StreamSink
) -> StreamingQuery:
    """Answer expenditure requests as they arrive, however late, from stored ``daily_totals``."""
    output = NumberedFolders(stream.sparkSession, outlet.output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with storage.cached(batch_df) as requests:
            return output.append(
                history.answer_expenditures(requests, daily_totals), batch_id
            )

    return outlet.for_each_batch(feed.expenditure_requests(stream), process_batch)


def start_answers(
    stream: DataFrame,
    daily_totals: DataFrame,
    outlet: StreamSink,
    rules: Rules = STANDARD,
    *,
    publish: Callable[[DataFrame, int], object] | None = None,
    rejects_path: str | None = None,
) -> StreamingQuery:
    """Start the full streaming job, which produces all four answer types.

    Expenditure requests are answered on arrival, and other records when their windows close.
    Each answer includes its ``emit`` time and ``read_s``, the latest arrival time in seconds that
    the job had read when it wrote the answer.

    ``publish`` receives each micro-batch's answers and ID. The default appends to a Parquet table.
    ``rejects_path`` is the location of a table for all rejected rows.
    """
    spark = stream.sparkSession
    publish = publish or NumberedFolders(spark, outlet.output_path).append
    account_store = AccountStateStore(spark, outlet)
    started_at = get_first_start_time(spark, outlet)

    def emit_answers(answers_df: DataFrame, batch: FinalizedBatch) -> None:
        read_s = F.lit(batch.read_s).cast("int")
        publish(
            answers.with_emit_time(answers_df, started_at).withColumn("read_s", read_s),
            batch.number,
        )

    def process_batch(batch: FinalizedBatch) -> None:
        if batch.zones is None:
            requests = feed.expenditure_requests(batch.records)
            expenditures = history.answer_expenditures(requests, daily_totals)
            emit_answers(answers.union_answers(expenditures=expenditures), batch)
            return
        with (
            account_store.opening(batch) as opening_accounts,
            answering.answer(
                batch.records,
                daily_totals,
                rules,
                minutes=batch.minutes,
                zones=batch.zones,
                accounts=opening_accounts,
                hot=batch.hot,
                n_rows=batch.n_rows,
            ) as result,
        ):
            emit_answers(result.answers, batch)
            account_store.post(result.ledger, batch)

    request_types = (schema.BALANCE_REQUEST, schema.EXPENDITURE_REQUEST)
    return for_each_finalized_batch(
        stream,
        outlet,
        process_batch,
        rules,
        request_types=request_types,
        rejects_path=rejects_path,
    )


def get_first_start_time(spark: SparkSession, outlet: StreamSink) -> float:
    """Return the Unix time of the job's first start, the origin for emit times across restarts."""
    return storage.get_or_create_marker_time(spark, f"{outlet.state_path}/_STARTED")
