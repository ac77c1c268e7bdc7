"""End-to-end job: compute tolls, alerts, balances and expenditures from reports and history."""

import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schema
from milepost.jobs import loading
from milepost.operators import (
    accidents,
    answers,
    billing,
    feed,
    history,
    segments,
    tolls,
)
from milepost.operators.skew import HotKeys
from milepost.rules import STANDARD, Rules
from milepost.sources import storage, text

_LEDGER_ANSWER_COLUMNS = ("vid", "time_s", "seg", "lav", "toll", "charge")
_REQUEST_FIELDS = ("rec_type", "vid", "time_s", "qid", "xway", "day_no")


class AnswerResult(NamedTuple):
    """The answers for a batch of records and the underlying billing ledger."""

    answers: DataFrame
    ledger: DataFrame


@contextmanager
def answer(
    records: DataFrame,
    daily_totals: DataFrame,
    rules: Rules = STANDARD,
    *,
    minutes: DataFrame | None = None,
    zones: DataFrame | None = None,
    accounts: DataFrame | None = None,
    hot: HotKeys | None = None,
    n_rows: int | None = None,
) -> Iterator[AnswerResult]:
    """Yield the answers for ``records``, caching shared DataFrames until the context exits.

    Args:
        records: The position reports and requests to answer.
        daily_totals: The toll history by vehicle, day and expressway.
        rules: The tariff and accident rules.
        minutes: Segment statistics used to price tolls. Computed from ``records`` by default.
        zones: Accident zones. Computed from ``records`` by default.
        accounts: Opening account state; if given, closing accounts can be derived from the ledger.
            By default every vehicle starts with a zero balance.
        hot: Skewed keys to distribute across tasks. By default a lightweight job detects them in
            ``records``.
        n_rows: Approximate record count, used to size the billing shuffles.
    """
    positions = feed.positions(records)
    hot = HotKeys.of(records) if hot is None else hot
    minutes = (
        segments.compute_segment_stats(positions, hot) if minutes is None else minutes
    )
    zones = accidents.accident_zones(positions, rules) if zones is None else zones
    ledger_columns = _LEDGER_ANSWER_COLUMNS + (
        () if accounts is None else billing.RUNNING_COLUMNS
    )
    is_request = F.col("rec_type").isin(
        schema.BALANCE_REQUEST, schema.EXPENDITURE_REQUEST
    )
    with (
        storage.cached(records.filter(is_request).select(*_REQUEST_FIELDS)) as requests,
        storage.cached(zones) as zones,
        segment_tolls_context(minutes, zones, rules, hot) as prices,
    ):
        ledger_entries = billing.ledger(
            records,
            rules,
            segment_tolls=prices,
            accounts=accounts,
            hot=hot,
            n_rows=n_rows,
        )
        with storage.cached(ledger_entries.select(*ledger_columns)) as ledger:
            all_answers = answers.union_answers(
                billing.filter_quotes(ledger),
                accidents.build_alerts(positions, zones, rules, hot),
                billing.answer_balances(feed.balance_requests(requests), ledger, hot),
                history.answer_expenditures(
                    feed.expenditure_requests(requests), daily_totals
                ),
            )
            yield AnswerResult(all_answers, ledger)


def segment_tolls_context(
    minutes: DataFrame,
    zones: DataFrame,
    rules: Rules,
    hot: HotKeys,
    cache: bool = False,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the segment tolls for a ledger.

    The tolls are cached if ``cache`` is set or if hot vehicle ids make the ledger read them twice.
    """
    prices = tolls.price_segments(minutes, zones, rules)
    return storage.cached(prices) if cache or hot.vehicles else nullcontext(prices)


def write_answer_table(
    records: DataFrame,
    toll_history: DataFrame,
    output_path: str,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Overwrite ``output_path`` with all answers and their emit times, and return the table."""
    started_at = time.time()
    with answer(records, history.daily_totals(toll_history), rules) as result:
        return storage.save(
            answers.with_emit_time(result.answers, started_at), output_path
        )


def replay_files(
    spark: SparkSession,
    reports_path: str,
    history_path: str,
    output_path: str,
    *,
    rejects_path: str | None = None,
    rules: Rules = STANDARD,
    single_file: bool = False,
    print_answers: bool = False,
) -> None:
    """Replay recorded text files, overwriting ``output_path`` with one text line per answer.

    Args:
        spark: The Spark session.
        reports_path: A report file or a directory of them.
        history_path: A toll-history file or a directory of them.
        output_path: The output directory for the answers.
        rejects_path: The directory for the ``reports`` table (malformed report lines) and the
            ``history`` table (rejected history files). Defaults to a sibling of ``output_path``.
        rules: The tariff and accident rules.
        single_file: Write a single file instead of one per task.
        print_answers: Also print the lines to standard output.
    """
    started_at = time.time()
    rejects_path = rejects_path or storage.sibling_path(output_path, "rejects")
    with (
        loading.accepted_tolls(
            spark, history_path, f"{rejects_path}/history"
        ) as toll_history,
        loading.parsed_files(
            spark, reports_path, schema.RECORD_SCHEMA, schema.ANSWERED_FIELDS
        ) as parsed,
    ):
        records, malformed = parsed
        storage.save(malformed.drop("path_id"), f"{rejects_path}/reports")
        with answer(records, history.daily_totals(toll_history), rules) as result:
            lines = answers.to_lines(answers.with_emit_time(result.answers, started_at))
            text.write_lines(lines, output_path, single_file)
    if print_answers:
        text.print_lines(spark, output_path)


def read_answer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the answers from a text directory written by the replay or streaming job."""
    return answers.from_lines(text.read_lines(spark, path))
