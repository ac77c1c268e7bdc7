"""Quality filtering: fixed thresholds, then robust outlier detection per language and source.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import mcd
from milepost.llm.arrays import bind_once, total
from milepost.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, row_key, whole_text
from milepost.llm.joins import broadcast_or_salted_join, salted_join, anti_join
from milepost.sources import storage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

MIN_STRATUM_DOCS = 50
CONFIDENCE = 0.999999

# Each feature's SQL expression and standard deviation floor. Differences of that size are noise,
# even when all inliers have the same value. The smoothing constants shrink the ratios of very short
# texts toward those of plain prose, so that one unusual word does not create an outlier.
FEATURES = {
    "word_length": ("ln((word_chars + 250) / (n_words + 50))", 0.06),
    "symbols": ("ln(1 + n_symbols / (n_words + 10))", 0.02),
    "non_letters": ("ln(1 + n_non_letters / (word_chars + 250))", 0.04),
    "line_breaks": ("ln(1 + n_lines / (n_words + 10))", 0.05),
    "duplicate_lines": ("ln(1 + n_dup_lines / (n_lines + 2))", 0.06),
    "repeats": ("ln(1 + n_repeat_words / n_words)", 0.06),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
)


def assess_quality(
    docs: DataFrame,
    confidence: float = CONFIDENCE,
    min_stratum_docs: int = MIN_STRATUM_DOCS,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and
    empty texts) or more than ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. It then
    has a null distance and is excluded from fitting. Other documents are kept unless the squared
    Mahalanobis distance of their ``FEATURES`` from their stratum's robust estimate exceeds the
    chi-squared quantile at ``confidence``.

    Documents are stratified by language and source, with null treated as its own value. A stratum
    with fewer than ``min_stratum_docs`` documents falls back to the language, and then to the whole
    corpus. Duplicate rows are each counted and get the same result. Empty input gives empty output.
    Long texts are not truncated, and other columns are ignored.
    """
    return _compute_quality_flags(docs, confidence, min_stratum_docs).select(
        "id.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_rejected(
    docs: DataFrame,
    confidence: float = CONFIDENCE,
    min_stratum_docs: int = MIN_STRATUM_DOCS,
) -> DataFrame:
    """Return the rows ``assess_quality`` keeps, with all columns. Handles null and duplicate ids."""
    rejected = (
        _compute_quality_flags(docs, confidence, min_stratum_docs)
        .filter("NOT kept")
        .select("id")
    )
    return anti_join(
        docs, _row_key(), storage.materialize(rejected.distinct(), "rejected")
    )


def text_counts(text: Column) -> Column:
    """Compute a struct of the ``COUNT_COLUMNS`` for a non-null text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_non_letters`` counts characters other than letters, combining marks and whitespace.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        non_letters = parts["signs"]
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(non_letters, F.lit(f"[{SYMBOLS}]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            F.size(lines),
            F.length(non_letters),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    def split_text(text: Column) -> Column:
        return F.struct(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ).alias("lines"),
            F.regexp_replace(text, rf"[\p{{L}}{WHITESPACE_CHARS}\p{{M}}]+", "").alias(
                "signs"
            ),
        )

    return bind_once(bind_once(text, split_text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-gram hashes narrow the search to a few candidates, which are then compared as text.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(F.slice(words, i + 1, REPEAT_WINDOW))
    )

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def count_covered_words(repeat_starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                repeat_starts,
                lambda start, i: F.least(start - F.get(repeat_starts, i - 1), width),
            )
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        candidate_starts = _find_duplicates_by_key(
            starts, lambda start: ngram_hashes[start]
        )
        repeat_starts = F.sort_array(
            _find_duplicates_by_key(candidate_starts, get_ngram)
        )
        all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return F.when(all_distinct, 0).otherwise(
            bind_once(repeat_starts, count_covered_words)
        )

    return bind_once(hashes, count_from_hashes)


def _find_duplicates_by_key(items: Column, key_func) -> Column:
    """Return the items whose key is not unique, by sorting and comparing adjacent keys."""
    keyed = F.transform(
        items, lambda item: F.struct(key_func(item).alias("key"), item.alias("item"))
    )

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["key"] == prev_entry["key"]) | (
                entry["key"] == next_entry["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["item"]

    return bind_once(F.sort_array(keyed), select_duplicates)


def _row_key() -> Column:
    return row_key("text", "lang", "source")


def _stratum_key(*columns: str) -> Column:
    """Build the stratum key for the whole corpus, a language, or a language and source."""
    values = F.array(*(F.col(name).cast("string") for name in columns))
    return F.to_json(values.cast("array<string>"))


def _compute_quality_flags(
    docs: DataFrame, confidence: float, min_stratum_docs: int
) -> DataFrame:
    counts = docs.select(
        _row_key().alias("id"),
        _stratum_key("lang", "source").alias("group"),
        _stratum_key("lang").alias("language"),
        F.inline(F.array(text_counts(whole_text()))),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    vector = F.when(
        ~base_failed, F.array(*(F.expr(formula) for formula, _ in FEATURES.values()))
    )
    metrics = storage.materialize(
        counts.withColumns({"base_failed": base_failed, "vector": vector}),
        "quality-counts",
    )
    passed = metrics.filter("NOT base_failed")

    strata = storage.materialize(_assign_strata(passed, min_stratum_docs), "strata")
    n_groups = strata.count()
    stratified = broadcast_or_salted_join(
        passed, strata, "group", F.col("id"), n_groups
    )
    points = stratified.select(F.explode("shapes").alias("stratum"), "id", "vector")
    estimates = mcd.fit_mcd(points, [min_stddev for _, min_stddev in FEATURES.values()])

    max_distance = math.sqrt(mcd.chi_squared_quantile(confidence, len(FEATURES)))
    distances = mcd.with_mahalanobis_distance(
        stratified, estimates, n_groups, len(FEATURES)
    ).select(*metrics.columns, F.round(F.sqrt("distance2"), 6).alias("distance"))
    return distances.unionByName(
        metrics.filter("base_failed"), allowMissingColumns=True
    ).withColumn("kept", F.ifnull(F.col("distance") <= max_distance, F.lit(False)))


def _assign_strata(passed: DataFrame, min_docs: int) -> DataFrame:
    """Map each ``group`` to its scoring ``stratum`` and the strata it is used to fit (``shapes``)."""
    group_counts = storage.materialize(
        passed.groupBy("group", "language").count(), "groups"
    )
    language_stats = group_counts.groupBy("language").agg(
        (F.sum("count") >= min_docs).alias("is_large"),
        (F.min("count") < min_docs).alias("has_small_group"),
    )
    needs_corpus_fallback = not language_stats.filter("NOT is_large").isEmpty()
    training_strata = F.array_compact(
        F.array(
            F.when(F.col("count") >= min_docs, F.col("group")),
            F.when(F.col("is_large") & F.col("has_small_group"), F.col("language")),
            F.when(F.lit(needs_corpus_fallback), _stratum_key()),
        )
    )
    return salted_join(group_counts, language_stats, "language", F.col("group")).select(
        "group", training_strata[0].alias("stratum"), training_strata.alias("shapes")
    )
