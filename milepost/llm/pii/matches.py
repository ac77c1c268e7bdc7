"""Regex matching with character offsets, which Spark's built-in functions do not provide."""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.arrays import bind_once, prefix_scan

CONTEXT_CHARS = 32


def _split_on_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches (``values``) and the text around them (``gaps``).

    The text is split only if there is a match.
    """

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def find_matches(text: Column, patterns: list[str]) -> Column:
    """Return all matches of ``patterns`` as ``pattern, start, end, value, before, after`` structs.

    ``pattern`` is the index into ``patterns``. Offsets are zero-based code point positions with an
    exclusive end. They are cumulative sums of gap and match lengths, and the context is sliced from
    the gaps, which avoids rescanning the text from the start for every match.
    """

    def locate_matches(split_result: Column, pattern_index: Column) -> Column:
        values = split_result["values"]
        gaps = split_result["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            preceding_text = F.concat_ws(
                "", F.get(gaps, i - 1), F.get(values, i - 1), gaps[i]
            )
            return F.struct(
                pattern_index.alias("pattern"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(preceding_text, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.when(
            F.size(values) > 0,
            F.transform(prefix_scan(segment_lengths, add), build_match),
        )

    split_results = F.array(*(_split_on_matches(text, pattern) for pattern in patterns))
    return F.flatten(F.array_compact(F.transform(split_results, locate_matches)))
