"""Union the four answer types into one table and convert it to and from text lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schema

# Field order of the comma-separated line for each answer type.
LINE_LAYOUTS = {
    schema.TOLL_NOTIFICATION: ("answer_type", "vid", "time_s", "emit", "lav", "amount"),
    schema.ACCIDENT_ALERT: ("answer_type", "time_s", "emit", "seg"),
    schema.BALANCE_ANSWER: (
        "answer_type",
        "time_s",
        "emit",
        "result_time",
        "qid",
        "amount",
    ),
    schema.EXPENDITURE_ANSWER: ("answer_type", "time_s", "emit", "qid", "amount"),
}
UNUSED_FIELD = -1

_FIELD_TYPES = {
    "answer_type": "int",
    "time_s": "int",
    "vid": "long",
    "seg": "int",
    "qid": "long",
    "lav": "double",
    "amount": "long",
    "emit": "long",
}


def union_answers(
    notifications: DataFrame | None = None,
    alerts: DataFrame | None = None,
    balances: DataFrame | None = None,
    expenditures: DataFrame | None = None,
) -> DataFrame:
    """Union the answers, tagged with their ``answer_type``. Missing columns are null."""
    inputs_by_type = {
        schema.TOLL_NOTIFICATION: (
            notifications,
            ["seg", "lav", F.col("toll").alias("amount")],
        ),
        schema.ACCIDENT_ALERT: (alerts, ["seg"]),
        schema.BALANCE_ANSWER: (balances, ["qid", F.col("balance").alias("amount")]),
        schema.EXPENDITURE_ANSWER: (
            expenditures,
            ["qid", F.col("expenditure").alias("amount")],
        ),
    }
    tagged = [
        df.select(F.lit(answer_type).alias("answer_type"), "time_s", "vid", *columns)
        for answer_type, (df, columns) in inputs_by_type.items()
        if df is not None
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    missing_columns = [
        name for name in schema.ANSWER_COLUMNS if name not in unioned.columns
    ]
    null_columns = {
        name: F.lit(None).cast(_FIELD_TYPES[name]) for name in missing_columns
    }
    return unioned.withColumns(null_columns).select(*schema.ANSWER_COLUMNS)


def with_emit_time(answers: DataFrame, started_at: float) -> DataFrame:
    """Add ``emit``: whole wall-clock seconds from the Unix time ``started_at`` to the write."""
    elapsed = F.current_timestamp().cast("double") - started_at
    return answers.withColumn("emit", F.floor(elapsed))


def reconcile(delivered: DataFrame, expected: DataFrame) -> DataFrame:
    """Count confirmed, wrong and missing answers by type, comparing ``delivered`` to ``expected``.

    Identical answers are matched one to one. An answer with an incorrect value counts as wrong,
    and the corresponding expected answer counts as missing.
    """
    delivered = delivered.select(
        *schema.ANSWER_COLUMNS, F.lit(True).alias("is_delivered")
    )
    expected = expected.select(
        *schema.ANSWER_COLUMNS, F.lit(False).alias("is_delivered")
    )
    n_confirmed = F.sum(F.least("n_delivered", "n_correct"))
    return (
        delivered.unionByName(expected)
        .groupBy(*schema.ANSWER_COLUMNS)
        .agg(
            F.count_if("is_delivered").alias("n_delivered"),
            F.count_if(~F.col("is_delivered")).alias("n_correct"),
        )
        .groupBy("answer_type")
        .agg(
            n_confirmed.alias("n_confirmed"),
            (F.sum("n_delivered") - n_confirmed).alias("n_wrong"),
            (F.sum("n_correct") - n_confirmed).alias("n_missing"),
        )
    )


def to_lines(answers: DataFrame) -> DataFrame:
    """Serialize answers that have an ``emit`` time to ``line_text``. Nulls become empty fields."""
    line = F.coalesce(
        *[
            F.when(F.col("answer_type") == answer_type, _format_line(layout))
            for answer_type, layout in LINE_LAYOUTS.items()
        ]
    )
    return answers.withColumn("result_time", F.lit(UNUSED_FIELD)).select(
        line.alias("line_text")
    )


def from_lines(lines: DataFrame) -> DataFrame:
    """Parse answer lines into typed columns. Fields missing from a line are null."""
    fields = lines.select(F.split("line_text", ",").alias("fields"))
    return fields.select(
        *[
            _parse_field(name).cast(data_type).alias(name)
            for name, data_type in _FIELD_TYPES.items()
        ]
    )


def _format_line(layout: tuple[str, ...]) -> Column:
    return F.concat_ws(
        ",", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in layout]
    )


def _parse_field(name: str) -> Column:
    fields = F.col("fields")
    candidates = [
        F.when(fields[0] == str(answer_type), fields[layout.index(name)])
        for answer_type, layout in LINE_LAYOUTS.items()
        if name in layout
    ]
    return F.nullif(F.coalesce(*candidates), F.lit(""))
