"""End-to-end batch queries that produce all four answer types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import answering
from milepost.operators import answers, feed, history
from milepost.sources import storage, tables, text


def all_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return toll notifications, accident alerts, balances and expenditures."""
    records = tables.car_reports(spark, data_dir)
    toll_history = tables.toll_history(spark, data_dir)
    output_dir = storage.scratch_path(spark, "answers")
    return answering.write_answer_table(records, toll_history, output_dir).drop("emit")


def answers_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived report and history files, write the answers as text and read them back."""
    output_dir = storage.scratch_path(spark, "answer-files")
    with (
        text.unpacked(tables.report_lines(spark, data_dir)) as report_files,
        text.unpacked(tables.history_lines(spark, data_dir)) as history_files,
    ):
        answering.replay_files(spark, report_files, history_files, output_dir)
    return answering.read_answer_lines(spark, output_dir).drop("emit")


def answer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stored feed's answers as text lines that are comparable across runs.

    The emit time is nondeterministic, so it is replaced with each record's event time.
    """
    daily_totals = history.daily_totals(tables.toll_history(spark, data_dir))
    output_dir = storage.scratch_path(spark, "answer-lines")
    with answering.answer(tables.car_reports(spark, data_dir), daily_totals) as result:
        normalized_answers = result.answers.withColumn("emit", F.col("time_s"))
        text.write_lines(answers.to_lines(normalized_answers), output_dir)
    return text.read_lines(spark, output_dir).select("line_text")


def live_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live answers that would be incorrect or missing because of late or early records."""
    records = tables.car_reports(spark, data_dir)
    toll_history = tables.toll_history(spark, data_dir)
    output_dir = storage.scratch_path(spark, "timely-answers")
    on_time_answers = answering.write_answer_table(
        feed.filter_on_time(records), toll_history, output_dir
    )
    return answers.reconcile(on_time_answers, all_answers(spark, data_dir))
