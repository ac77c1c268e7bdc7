"""End-to-end streaming job that reads reports from text files and writes answers as text lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs import loading
from milepost.operators import answers
from milepost.rules import STANDARD, Rules
from milepost.sources import storage, text
from milepost.sources.versions import NumberedFolders
from milepost.streaming.answering import get_first_start_time, start_answers
from milepost.streaming.inbox import LineInbox
from milepost.streaming.outlet import StreamSink


def start_answering_files(
    spark: SparkSession,
    reports_path: str,
    history_path: str,
    output_path: str,
    *,
    state_path: str | None = None,
    rejects_path: str | None = None,
    interval_s: float | None = None,
    partitions: int | None = None,
    run_start: int | None = None,
    stamped: bool = False,
    rules: Rules = STANDARD,
    print_answers: bool = False,
) -> StreamingQuery:
    """Start the full job on a directory of incoming report files, writing answers as text lines.

    Every line is either processed or quarantined with its rejection reason and source file name.

    Args:
        spark: The Spark session.
        reports_path: Input directory to monitor; see :class:`LineInbox`.
        history_path: Toll-history files. They are validated and loaded on the first start only,
            so restarts use the same history.
        output_path: Output directory for the answers.
        state_path: Checkpoint and state directory. Defaults to a sibling of the output directory.
        rejects_path: Directory for the ``reports`` and ``history`` tables, which list rejected
            report lines and history files. Defaults to a sibling of the output directory.
        interval_s: Trigger interval in seconds. If None, process the available data and stop.
        partitions: Number of shuffle partitions. Defaults to the session setting.
        run_start: Unix time of the run's second 0, the origin for arrival times of plain files.
            Defaults to the time the job first started.
        stamped: Whether lines are prefixed with their arrival second. If so, ignore file times.
        rules: The tariff and accident rules.
        print_answers: Whether to also print the answer lines to standard output.
    """
    if stamped and run_start is not None:
        raise ValueError(
            "Lines are timed either by their stamps or from the start of the run."
        )
    state_path = state_path or storage.sibling_path(output_path, "state")
    rejects_path = rejects_path or storage.sibling_path(output_path, "rejects")
    sink = StreamSink(output_path, f"{state_path}/answers", interval_s, partitions)
    started_at = get_first_start_time(spark, sink)
    if not stamped and run_start is None:
        run_start = math.floor(started_at)

    totals_path = f"{state_path}/daily-totals"
    if storage.is_complete(spark, totals_path):
        daily_totals = spark.read.parquet(totals_path)
    else:
        history_rejects_path = f"{rejects_path}/history"
        daily_totals = loading.load_history(
            spark, history_path, totals_path, history_rejects_path
        )

    output = NumberedFolders(spark, output_path, file_format="text")

    def publish(answers_df: DataFrame, batch_id: int) -> None:
        if output.append(answers.to_lines(answers_df), batch_id) and print_answers:
            text.print_lines(spark, output.folder(batch_id))

    lines = LineInbox(spark, reports_path, run_start).stream()
    return start_answers(
        lines,
        daily_totals,
        sink,
        rules,
        publish=publish,
        rejects_path=f"{rejects_path}/reports",
    )
