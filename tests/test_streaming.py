"""Tests for streaming job output and timing across micro-batch boundaries and failures."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from milepost import Rules, schema
from milepost.jobs.answering import answer
from milepost.operators import feed, trips
from milepost.plans import live
from milepost.sources.versions import KeyedTable
from milepost.streaming import answering, upkeep
from milepost.streaming.inbox import LineInbox, RecordInbox
from milepost.streaming.outlet import StreamSink, await_queries
from milepost.streaming.replay import replay
from milepost.streaming.settling import for_each_finalized_batch
from tests.support import (
    to_dataframe,
    line_of,
    position,
    record,
    stopped_reports,
    values,
    write_tables,
)

# One slow vehicle is enough for a toll of 2.
ZERO_NOV_LIMIT_RULES = Rules(nov_limit=0)
PRIOR_MINUTE_RULES = Rules(nov_limit=0, prior_minute=True)
DAILY_TOTALS_SCHEMA = "vid long, day_no int, xway long, total_toll long"
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture
def inbox(spark, tmp_path):
    return RecordInbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def outlet(tmp_path):
    return StreamSink(
        str(tmp_path / "output"), str(tmp_path / "state"), state_partitions=2
    )


def fail_next_upsert(monkeypatch, after_writing):
    """Make the next upsert into any table fail, either before or after it commits."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, version):
        monkeypatch.setattr(KeyedTable, "upsert", original_upsert)
        if after_writing:
            original_upsert(table, changes, version)
        raise OSError("made-up outage")

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


def test_window_is_emitted_once_when_allowed_lateness_expires(spark, inbox, outlet):
    batches = []

    def capture_batch(batch):
        batches.append(
            (
                values(batch.records, "time_s"),
                values(batch.minutes, "window_end", "lav"),
            )
        )

    def process_rows(*rows):
        batches.clear()
        inbox.deliver(to_dataframe(spark, rows))
        await_queries(for_each_finalized_batch(inbox.stream(), outlet, capture_batch))
        return batches

    assert process_rows(position(1, 0, 5, 10), position(2, 89, 9)) == [([0], [])]
    assert process_rows(position(1, 59, 5, 20, delay=30)) == []
    assert process_rows(position(3, 0, 5, delay=90)) == [([59], [(60, 15.0)])]
    assert process_rows(position(1, 270, 5, 60)) == [([89], [(120, 50.0)])]
    # This report is within the allowed lateness, but its window has already been finalized.
    behind_watermark = position(4, 200, 5)
    assert process_rows(position(2, 330, 9), behind_watermark) == [
        ([270], [(300, 30.0)])
    ]
    side_output_df = spark.read.parquet(f"{outlet.output_path}-overtaken")
    assert values(side_output_df, "vid", "fault") == [(4, "overtaken")]


def test_expenditures_are_answered_on_arrival_exactly_once(
    spark, inbox, outlet, monkeypatch
):
    totals = to_dataframe(spark, [(1, 2, 0, 12)], DAILY_TOTALS_SCHEMA)

    def process_rows(*rows):
        inbox.deliver(to_dataframe(spark, rows))
        await_queries(answering.start_answers(inbox.stream(), totals, outlet))
        return values(
            spark.read.parquet(outlet.output_path), "answer_type", "amount", "read_s"
        )

    def make_request(time_s, delay):
        return record(schema.EXPENDITURE_REQUEST, 1, time_s, delay, xway=0, day_no=2)

    assert process_rows(
        position(1, 30, 5), make_request(31, 0), make_request(1, 31)
    ) == [(3, 12, 32)]
    assert process_rows(make_request(5, 30)) == [(3, 12, 32), (3, 12, 35)]
    fail_next_upsert(monkeypatch, after_writing=False)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        process_rows(make_request(90, 0))
    inbox.close()
    assert process_rows() == [(0, 0, 90), (3, 12, 32), (3, 12, 35), (3, 12, 90)]


def test_answers_are_emitted_by_the_input_batch_that_finalizes_them(spark, tmp_path):
    rows = [
        position(1, 810, 5),
        position(1, 899, 6),
        *(record(schema.EXPENDITURE_REQUEST, 1, 890, delay) for delay in (9, 10)),
        position(1, 2730, 7),
    ]
    answers_df = live.stream_answers_on_arrival(
        spark, write_tables(tmp_path, {"car_reports": rows})
    )
    assert values(answers_df, "answer_type", "time_s", "delivery_no") == [
        (0, 810, 0),
        (0, 899, 3),
        (0, 2730, 3),
        (3, 890, 0),
        (3, 890, 1),
    ]


@pytest.mark.parametrize(
    ("rules", "step_s"), [(ZERO_NOV_LIMIT_RULES, 30), (PRIOR_MINUTE_RULES, 210)]
)
def test_long_stream_matches_batch_with_bounded_state_directories(
    spark, inbox, outlet, tmp_path, configure, rules, step_s
):
    configure(SMALL_BATCH_SETTINGS)
    rng = random.Random(5)
    rows = [
        *stopped_reports(1, 3, range(100, 400, 30)),
        *stopped_reports(2, 3, range(170, 520, 30)),
    ]
    rows += [position(9, time_s, time_s // 90 % 5) for time_s in range(0, 960, 30)]
    for time_s in range(0, 960, 6):
        vid = rng.randrange(3, 8)
        delay = rng.choice([0, 1, 30])
        rows.append(
            position(vid, time_s, rng.randrange(5), rng.randrange(70), delay=delay)
        )
        rows.append(
            record(schema.BALANCE_REQUEST, vid, time_s, rng.choice([0, 30, 31, 40]))
        )
    records = to_dataframe(spark, rows).coalesce(1)
    totals = to_dataframe(spark, [], DAILY_TOTALS_SCHEMA)

    def start_job():
        return answering.start_answers(inbox.stream(), totals, outlet, rules)

    replay(records, inbox, start_job, range(step_s, 960, step_s))
    with answer(feed.filter_on_time(records), totals, rules) as expected:
        actual_df = spark.read.parquet(outlet.output_path)
        assert values(actual_df, *schema.ANSWER_COLUMNS) == values(expected.answers)
    assert len(list(tmp_path.glob("output/batch=*"))) >= 900 // step_s
    assert len(list(tmp_path.glob("state/journal/*"))) <= 8
    assert len(list(tmp_path.glob("state/sums/*"))) <= 11


def test_state_partitions_default_to_shuffle_partitions(
    spark, inbox, outlet, configure
):
    configure({"spark.sql.shuffle.partitions": "5"})
    inbox.deliver(to_dataframe(spark, [position(1, 0, 5)]))
    query = upkeep.start_tracking(
        inbox.stream(), replace(outlet, state_partitions=None)
    )
    await_queries(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5


@pytest.mark.parametrize("after_writing", [False, True])
def test_balances_recover_from_mid_batch_failure(
    spark, inbox, outlet, monkeypatch, after_writing
):
    def run_job():
        await_queries(
            answering.start_balances(inbox.stream(), outlet, ZERO_NOV_LIMIT_RULES)
        )

    def make_request(time_s):
        return record(schema.BALANCE_REQUEST, 1, time_s)

    inbox.deliver(
        to_dataframe(
            spark, [position(1, 30, 1, 10), position(1, 90, 2, 10), make_request(160)]
        )
    )
    run_job()
    # This charge arrives after the balance request whose answer must include it.
    late_charge = position(1, 160, 3, 10, delay=30)
    inbox.deliver(
        to_dataframe(
            spark,
            [late_charge, position(1, 9030, 4), make_request(9030), make_request(9030)],
        )
    )
    inbox.close()
    fail_next_upsert(monkeypatch, after_writing)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_job()
    run_job()
    answers_df = spark.read.parquet(outlet.output_path)
    assert values(answers_df, "time_s", "balance") == [(160, 4), (9030, 6), (9030, 6)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_batch_retry_does_not_double_count_vehicles(
    spark, inbox, outlet, monkeypatch, after_writing
):
    def process_rows(*rows):
        inbox.deliver(to_dataframe(spark, rows))
        await_queries(upkeep.start_counting(inbox.stream(), outlet))

    process_rows(position(1, 0, 5))
    fail_next_upsert(monkeypatch, after_writing)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        process_rows(
            *[
                position(vid, 0, 5, delay=delay)
                for vid in (1, 2)
                for delay in (950, 900)
            ]
        )
    process_rows(position(2, 30, 5, delay=5000))
    counts = upkeep.vehicle_counts_table(spark, outlet.output_path).read()
    assert values(counts, "nov", "settled_s") == [(2, 900)]


def test_cleaning_deduplicates_across_restarts_and_rejects_early_and_late_records(
    spark, inbox, outlet, tmp_path
):
    side_sink = StreamSink(str(tmp_path / "side"), str(tmp_path / "side-state"))
    duplicates = [
        position(1, 29, 5, lane=None, delay=delay) for delay in (-1, 0, 0, 30, 31)
    ]
    records = to_dataframe(spark, [*duplicates, position(2, 58, 5)])
    replay(
        records,
        inbox,
        lambda: upkeep.start_cleaning(inbox.stream(), outlet, side_sink),
        [58],
    )
    assert values(spark.read.parquet(outlet.output_path), "vid") == [1, 2]
    assert values(spark.read.parquet(side_sink.output_path), "arrival_s") == [28, 60]


def test_job_with_trigger_interval_keeps_running(spark, inbox, outlet):
    interval_sink = replace(outlet, interval_s=0.1)
    inbox.deliver(to_dataframe(spark, [position(1, 60, 6, lane=4)]))
    query = upkeep.start_tracking(inbox.stream(), interval_sink)
    try:
        query.processAllAvailable()
        inbox.deliver(
            to_dataframe(spark, [position(1, 30, 5, delay=500), position(2, 530, 9)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    latest_positions = upkeep.vehicle_positions_table(spark, outlet.output_path).read()
    assert values(latest_positions, "vid", "seg", "on_road") == [
        (1, 6, False),
        (2, 9, True),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("run_start", "expected"),
    [
        (1_700_000_000, [(None, 99, "bad_number"), (40, 99, None)]),
        (None, [(40, None, "no_stamp"), (40, 55, None)]),
    ],
)
def test_arrival_time_uses_file_mtime_or_line_timestamp_not_event_time(
    spark, outlet, tmp_path, run_start, expected
):
    line = line_of(position(1, 40, 5))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/hub.dat").write_text(f"{line}\n55\t{line}\n")
    os.utime(tmp_path / "lines/hub.dat", (1_700_000_099, 1_700_000_099))
    await_queries(
        outlet.append(LineInbox(spark, str(tmp_path / "lines"), run_start).stream())
    )
    ingested_df = spark.read.parquet(outlet.output_path)
    assert values(ingested_df, "time_s", "arrival_s", "fault") == expected


def test_response_times_cover_all_answers_and_exceed_wait_time(spark, tmp_path):
    rows = [
        position(1, 30, 5),
        position(1, 30, 5, delay=1),
        position(2, 31, 5),
        position(3, 31, 5, lane=None),
        position(4, 990, 5, delay=-958),
        record(schema.BALANCE_REQUEST, None, 32),
        record(schema.EXPENDITURE_REQUEST, 1, 33, delay=2),
        position(5, 900, 5),
    ]
    latencies = live.stream_response_times(
        spark, write_tables(tmp_path, {"car_reports": rows})
    )
    assert values(
        latencies, "answer_type", "n_answers", "mean_hold_s", "mean_queue_s"
    ) == [
        (0, 2, 59.5, 810),
        (2, 1, 58, 810),
        (3, 1, 0, 2),
    ]
    for row in latencies.collect():
        assert row.mean_work_s > 0
        assert (
            row.mean_hold_s + row.mean_queue_s
            < row.p50_lag_s
            <= row.p99_lag_s
            <= row.max_lag_s
        )
