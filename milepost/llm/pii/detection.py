"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import bind_once, prefix_scan
from milepost.llm.corpus import unique_column_name, whole_text
from milepost.llm.pii.candidates import KINDS, PREFILTER_PATTERN, generate_candidates
from milepost.llm.pii.model import SpanModel, built_in_model
from milepost.llm.pii.rules import find_rule_spans


def find(
    docs: DataFrame, model: SpanModel | None = None, output_col: str = "spans"
) -> DataFrame:
    """Detect PII spans in each row's full text and store them in ``output_col``.

    A span has ``start, end`` (zero-based code point offsets, end exclusive), ``kind``, ``by_rule``
    and ``probability``. Spans are sorted by start, then in ``KINDS`` order. All rule-based spans
    are included with probability 1. A candidate is included if it meets its kind's threshold and
    is not nested in another span; among candidates with identical offsets, the most probable is
    kept. Spans may partially overlap.

    A null or empty text has no spans. Rows are processed independently, so ids may be null or
    duplicated, empty input gives empty output, and there is no shuffle. Other columns pass through.
    ``model`` defaults to the built-in model.
    """
    model = model or built_in_model(docs.sparkSession)
    matches_col = unique_column_name(docs, "found")

    def match_patterns(text: Column) -> Column:
        matches = F.struct(
            find_rule_spans(text).alias("base"),
            generate_candidates(text).alias("candidates"),
        )
        return F.when(text.rlike(PREFILTER_PATTERN), F.array(matches))

    # Use a generator (explode) so the matches are evaluated once, however they are used downstream.
    with_matches = docs.withColumn(
        matches_col, F.explode_outer(bind_once(whole_text(), match_patterns))
    )
    probabilities = F.expr(
        f"transform({matches_col}.candidates.features, f -> {model.probability})"
    )
    thresholds = F.lit([model.thresholds[kind] for kind in KINDS])
    scored_spans = F.zip_with(
        f"{matches_col}.candidates",
        probabilities,
        lambda span, p: _to_sortable_span(span, False, p),
    )
    model_spans = F.filter(
        scored_spans, lambda span: -span["doubt"] >= thresholds[span["kind"]]
    )
    rule_spans = F.transform(
        f"{matches_col}.base", lambda span: _to_sortable_span(span, True, F.lit(1.0))
    )

    spans = F.when(
        F.isnotnull(matches_col),
        bind_once(F.sort_array(F.concat(rule_spans, model_spans)), _drop_nested_spans),
    )
    spans_generator = F.explode_outer(F.array(F.coalesce(spans, F.array())))
    return with_matches.withColumn(output_col, spans_generator).drop(matches_col)


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span detected by ``find`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. All rows and other columns are
    preserved. Texts without spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    spans = F.col(spans_col)
    redacted = bind_once(
        F.split(whole_text(), ""), lambda characters: _redact_spans(characters, spans)
    )
    text = F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    return find(docs, model, spans_col).withColumn("text", text).drop(spans_col)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.concat_ws(
        ",",
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
    )


def _to_sortable_span(span: Column, by_rule: bool, probability: Column) -> Column:
    """Build a span struct that sorts before spans nested in it and lower-confidence duplicates."""
    return F.struct(
        span["start"].alias("start"),
        (-span["end"]).alias("shortness"),
        F.lit(not by_rule).alias("by_model"),
        (-probability).alias("doubt"),
        span["kind"].alias("kind"),
        span["end"].alias("end"),
    )


def _drop_nested_spans(ranked: Column) -> Column:
    """Drop candidates contained in an earlier span and convert the rest to the output schema."""

    def filter_nested(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                ~span["by_model"]
                | (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1))
            )

        return F.filter(ranked, should_keep)

    def to_sort_key(span: Column) -> Column:
        sort_fields = ("start", "kind", "end", "by_model", "doubt")
        return F.struct(*(span[name].alias(name) for name in sort_fields))

    def to_output_span(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            (~span["by_model"]).alias("by_rule"),
            (-span["doubt"]).alias("probability"),
        )

    filtered_spans = bind_once(prefix_scan(ranked["end"], F.greatest), filter_nested)
    return F.transform(
        F.sort_array(F.transform(filtered_spans, to_sort_key)), to_output_span
    )


def _redact_spans(characters: Column, spans: Column) -> Column:
    def substring(start: Column, end: Column) -> Column:
        return F.concat_ws("", F.slice(characters, start + 1, end - start))

    def build_redacted_text(running_max_end: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.ifnull(F.get(running_max_end, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            start = span["start"]
            return F.when(
                start >= previous_end,
                F.concat(substring(previous_end, start), placeholder),
            )

        suffix = substring(F.element_at(running_max_end, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return bind_once(prefix_scan(spans["end"], F.greatest), build_redacted_text)
