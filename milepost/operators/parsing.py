"""Strict parsing of lines of comma-separated integers, for batch and streaming input.

Spark's CSV reader accepts quotes, blank lines and non-ASCII digits. This input determines prices,
so a line is malformed unless every field is an optional sign followed by ASCII digits.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANK = "blank"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"
FAULTS = (BLANK, WRONG_WIDTH, BAD_NUMBER)

_INTEGER_PATTERN = "[+-]?+[0-9]++"
_SAFE_INTEGER_PATTERNS = {"int": "[+-]?+[0-9]{1,9}+", "bigint": "[+-]?+[0-9]{1,18}+"}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into the fields of ``schema`` and add ``fault``, null for valid lines."""
    text = F.col("line_text")
    all_integers = _matches_field_patterns([_INTEGER_PATTERN] * len(schema))
    fields = [
        F.col("parts")[index].try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    is_malformed = reduce(or_, [F.col(name).isNull() for name in schema.names])
    fault = (
        F.when(F.trim(text) == "", BLANK)
        .when(F.regexp_count(text, F.lit(",")) != len(schema) - 1, WRONG_WIDTH)
        .otherwise(BAD_NUMBER)
    )
    return (
        lines.withColumn("parts", F.when(all_integers, F.split(text, ",")))
        # The generator blocks predicate pushdown. Without it, filters would repeat the regex match
        # and split for each field that they reference.
        .select(*lines.columns, F.inline(F.array(F.struct(*fields)))).withColumn(
            "fault", F.when(is_malformed, fault)
        )
    )


def parse_valid_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``file_name`` and parsed fields of each valid line."""
    parsed = parse_lines(lines, schema)
    return parsed.filter(F.col("fault").isNull()).select("file_name", *schema.names)


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the file name, raw text and fault type of each malformed line.

    Lines of integers too short to overflow are always valid, so nearly all lines skip parsing.
    """
    is_safe = _matches_field_patterns(
        [_SAFE_INTEGER_PATTERNS[f.dataType.simpleString()] for f in schema]
    )
    parsed = parse_lines(lines.filter(~is_safe), schema)
    return parsed.filter(F.col("fault").isNotNull()).select(
        "file_name", "line_text", "fault"
    )


def summarize_malformed_files(malformed: DataFrame) -> DataFrame:
    """Summarize :func:`find_malformed_lines` per file: counts by fault type and one example."""
    return malformed.groupBy("file_name").agg(
        *_fault_counts(), F.max("line_text").alias("example")
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return each report file's line counts by fault type and the time range of its valid lines."""
    is_valid = F.col("fault").isNull()
    time_s = F.when(is_valid, F.col("time_s"))
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *_fault_counts(),
        F.count_if(is_valid).alias("n_accepted"),
        F.min(time_s).alias("first_time_s"),
        F.max(time_s).alias("last_time_s"),
    )


def _fault_counts() -> list[Column]:
    return [F.count_if(F.col("fault") == fault).alias(f"n_{fault}") for fault in FAULTS]


def _matches_field_patterns(field_patterns: list[str]) -> Column:
    return F.col("line_text").rlike(r"\A" + ",".join(field_patterns) + r"\z")
