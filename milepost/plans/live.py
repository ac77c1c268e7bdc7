"""Streaming jobs, run by replaying the recorded feed in arrival order.

Each job is stopped and restarted from its checkpoint during the replay, and returns its output.
Unless a query says otherwise, only on-time records are included.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from milepost.jobs.answering import read_answer_lines
from milepost.operators import history, trips
from milepost.rules import Rules
from milepost.schema import ANSWER_COLUMNS
from milepost.sources import storage, tables, text
from milepost.streaming import answering, files, latency, upkeep, windows
from milepost.streaming.inbox import LineInbox, RecordInbox
from milepost.streaming.outlet import StreamSink
from milepost.streaming.replay import periodic_cutoffs, replay

# The hubs deliver one file every 15 minutes.
DELIVERY_INTERVAL_S = 900

LiveJob = Callable[[DataFrame, StreamSink], StreamingQuery | list[StreamingQuery]]


def stream_number_of_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vehicle counts, emitting each when its one-minute window closes."""
    return _run_streaming_operator(spark, data_dir, windows.number_of_vehicles)


def stream_latest_average_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream five-minute average velocities, emitted every minute."""
    return _run_streaming_operator(spark, data_dir, windows.latest_average_velocity)


def stream_accident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accident zones, emitted every 30 seconds."""
    return _run_streaming_operator(spark, data_dir, windows.accident_zones)


def stream_segment_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream segment tolls, emitting each when its one-minute window closes."""
    return _run_streaming_operator(spark, data_dir, windows.segment_tolls)


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips, emitting each after two minutes without a report from its vehicle."""
    return _run_streaming_operator(spark, data_dir, trips.trips)


def stream_accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for reports near an accident, emitted as their windows close."""
    return _run_append_job(spark, data_dir, answering.start_alerts)


def stream_prior_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every report, enriched with the previous minute's toll and velocity."""

    def start_query(stream: DataFrame, sink: StreamSink) -> StreamingQuery:
        return answering.start_pricing(stream, sink, Rules(prior_minute=True))

    return _run_append_job(spark, data_dir, start_query)


def stream_toll_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream toll notifications, with the charge each triggers and the resulting balance."""
    return _run_append_job(spark, data_dir, answering.start_notifications)


def stream_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream answers to balance requests, using account state updated by the same feed."""
    return _run_append_job(spark, data_dir, answering.start_balances)


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming billing on top of the saved accounts and return the final account state."""
    with storage.workspace(spark, "live") as work_dir:
        inbox = RecordInbox(spark, f"{work_dir}/inbox")
        sink = StreamSink(f"{work_dir}/notifications", f"{work_dir}/state")
        accounts = answering.AccountStateStore(spark, sink)
        accounts.open(tables.vehicle_accounts(spark, data_dir))
        records = tables.car_reports(spark, data_dir)
        replay(
            records, inbox, lambda: answering.start_notifications(inbox.stream(), sink)
        )
        return storage.materialize(accounts.read(), "accounts")


def stream_daily_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every expenditure request on arrival, whether or not it is on time."""
    daily_totals = _stage_daily_totals(spark, data_dir)

    def start_query(stream: DataFrame, sink: StreamSink) -> StreamingQuery:
        return answering.start_expenditures(stream, daily_totals, sink)

    return _run_append_job(spark, data_dir, start_query)


def stream_all_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job on typed records and return all four answer types in one table."""
    daily_totals = _stage_daily_totals(spark, data_dir)

    def start_query(stream: DataFrame, sink: StreamSink) -> StreamingQuery:
        return answering.start_answers(stream, daily_totals, sink)

    return _run_append_job(spark, data_dir, start_query).select(*ANSWER_COLUMNS)


def stream_answers_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job on the archived text files and read back its answer lines."""
    output_path = storage.scratch_path(spark, "live-answers")
    with (
        storage.workspace(spark, "live") as work_dir,
        text.unpacked(tables.history_lines(spark, data_dir)) as history_path,
    ):
        inbox = LineInbox(spark, f"{work_dir}/inbox")

        def start_query() -> StreamingQuery:
            return files.start_answering_files(
                spark,
                inbox.path,
                history_path,
                output_path,
                state_path=f"{work_dir}/state",
                stamped=True,
            )

        replay(tables.report_lines(spark, data_dir), inbox, start_query)
    return read_answer_lines(spark, output_path).drop("emit")


def stream_answers_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on 15-minute deliveries, tagging each answer with its emitting delivery.

    Expenditure answers are emitted in the same delivery as their requests; other answers are
    emitted when their windows close.
    """
    answers, _ = _run_answers_by_delivery(spark, data_dir)
    delivery_no = F.floor(F.col("read_s") / DELIVERY_INTERVAL_S).cast("int")
    return answers.select(*ANSWER_COLUMNS, delivery_no.alias("delivery_no"))


def stream_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency per answer type when the full feed arrives in 15-minute deliveries.

    Wait time comes from feed timestamps and processing time from the wall clock, so the result
    matches a real-time run without idling between deliveries.
    """
    return latency.summarize_response_times(
        latency.with_lag_columns(*_run_answers_by_delivery(spark, data_dir))
    )


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, routing rows that arrive too late or too early to a side output."""

    def start_queries(stream: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
        side_sink = StreamSink(
            f"{sink.output_path}-untimely", f"{sink.state_path}-untimely"
        )
        return upkeep.start_cleaning(stream, sink, side_sink)

    return _run_append_job(spark, data_dir, start_queries)


def stream_late_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of vehicle counts updated by every report, however late it arrives."""
    return upkeep.vehicle_counts_table(
        spark, _replay_job(spark, data_dir, upkeep.start_counting)
    ).read()


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each vehicle's last known position, taking late reports into account."""
    return upkeep.vehicle_positions_table(
        spark, _replay_job(spark, data_dir, upkeep.start_tracking)
    ).read()


def _replay_job(spark: SparkSession, data_dir: str, job: LiveJob) -> str:
    """Replay the recorded feed through a job, and return the job's output path."""
    output_path = storage.scratch_path(spark, "live-output")
    with storage.workspace(spark, "live") as work_dir:
        inbox = RecordInbox(spark, f"{work_dir}/inbox")
        sink = StreamSink(output_path, f"{work_dir}/state")
        replay(
            tables.car_reports(spark, data_dir),
            inbox,
            lambda: job(inbox.stream(), sink),
        )
    return output_path


def _run_answers_by_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[StreamingQueryProgress]]:
    """Run the full job, restarting it per delivery, and return its output and progress reports."""
    records = tables.car_reports(spark, data_dir)
    daily_totals = _stage_daily_totals(spark, data_dir)
    output_path = storage.scratch_path(spark, "live-output")
    queries = []
    with storage.workspace(spark, "live") as work_dir:
        inbox = RecordInbox(spark, f"{work_dir}/inbox")
        sink = StreamSink(output_path, f"{work_dir}/state")

        def start_query() -> StreamingQuery:
            queries.append(answering.start_answers(inbox.stream(), daily_totals, sink))
            return queries[-1]

        replay(
            records, inbox, start_query, periodic_cutoffs(records, DELIVERY_INTERVAL_S)
        )
    progress = [report for query in queries for report in query.recentProgress]
    return spark.read.parquet(output_path), progress


def _run_append_job(spark: SparkSession, data_dir: str, job: LiveJob) -> DataFrame:
    return spark.read.parquet(_replay_job(spark, data_dir, job)).drop("batch")


def _run_streaming_operator(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def start_query(stream: DataFrame, sink: StreamSink) -> StreamingQuery:
        return sink.append(operator(windows.live_positions(stream)))

    return _run_append_job(spark, data_dir, start_query)


def _stage_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = history.daily_totals(tables.toll_history(spark, data_dir))
    return storage.materialize(
        history.cluster_by_day_and_vehicle(totals), "daily-totals"
    )
