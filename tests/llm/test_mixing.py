"""Test that resampling is Poisson-distributed, matches the target weights, and is deterministic."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from milepost.llm import joins, mixing
from tests.llm.corpora import edge_case_rows, make_corpus, make_document, generate_text
from tests.support import to_dataframe, values

RATE_SCHEMA = "source string, rate double"


def poisson_quantile(probability, mean):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        if cdf >= probability:
            return k


def test_poisson_quantile_matches_reference_including_large_means(spark):
    means = (0.0, 1e-9, 0.5, 1.0, 7.3, 2000.0)
    cases = sorted(
        (u, mean) for u in (1e-12, 0.1, 0.3678, 0.3679, 0.9, 1 - 1e-8) for mean in means
    )
    df = to_dataframe(spark, cases, "u double, mean double")
    result = df.withColumn("k", mixing.poisson_quantile(F.col("u"), F.col("mean")))
    assert values(result) == [(u, mean, poisson_quantile(u, mean)) for u, mean in cases]


def test_sampling_rates_match_hand_computed_values(spark):
    null_source_rows = [
        make_document(2, "x" * 8, source=None),
        make_document(3, None, source=None),
    ]
    docs = make_corpus(spark, [make_document(1, "x" * 89), *null_source_rows])
    assert values(
        mixing.compute_sampling_rates(docs), "source", "size", "weight", "rate"
    ) == [
        (None, 10, pytest.approx(0.25), pytest.approx(2.5)),
        ("web", 90, pytest.approx(0.75), pytest.approx(75 / 90)),
    ]
    custom_rates = mixing.compute_sampling_rates(docs, {None: 3, "absent": 1}, epochs=2)
    assert values(custom_rates, "source", "rate") == [(None, 20), ("web", 0)]
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_sampling_rates(docs, {"web": -1})


def test_resampled_corpus_matches_target_weights_and_is_shuffled(spark):
    rows = [
        make_document(n, "text", source="web" if n < 9000 else "books")
        for n in range(10_000)
    ]
    docs = make_corpus(spark, rows)
    mixed = mixing.resample_and_shuffle(
        docs, mixing.compute_sampling_rates(docs, {"web": 0.7, "books": 0.3})
    )
    assert mixed.columns == docs.columns
    ids = [row.doc_id for row in mixed.select("doc_id").collect()]

    assert len(ids) == pytest.approx(10_000, rel=0.04)
    for chunk in (ids[:2000], ids[-2000:]):
        assert sum(doc_id >= 9000 for doc_id in chunk) / 2000 == pytest.approx(
            0.3, abs=0.04
        )
    copy_histogram = Counter(
        Counter(doc_id for doc_id in ids if doc_id < 9000).values()
    )
    for k in (1, 2, 3):
        expected = 9000 * math.exp(-7 / 9) * (7 / 9) ** k / math.factorial(k)
        assert abs(copy_histogram[k] - expected) < 4 * math.sqrt(expected)


def test_resampling_edge_cases_is_independent_of_query_plan(spark, monkeypatch):
    rows = [
        *edge_case_rows(),
        make_document(1, generate_text(1, 100_000)),
        make_document(2, "gone", source="other"),
    ]
    docs = make_corpus(spark, rows)
    rates = to_dataframe(spark, [("web", 9.0), (None, 200.0)], RATE_SCHEMA)
    columns = ("doc_id", "n_chars", "copy_no", "n_copies", "shuffle_key", "rate")
    baseline = values(mixing.resample_and_shuffle(docs, rates, numbered=True), *columns)

    n_copies = {row[:2]: row[3] for row in baseline}
    assert Counter(row[:3] for row in baseline) == Counter(
        (row[0], row[4], n)
        for row in rows[:-1]
        for n in range(n_copies[row[0], row[4]])
    )
    assert (
        n_copies[None, None] > 2 * mixing.COPIES_PER_TASK_ROW
        and baseline[0][-1] == "extra"
    )
    assert (
        values(
            mixing.resample_and_shuffle(docs, rates, seed=1, numbered=True), *columns
        )
        != baseline
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        values(
            mixing.resample_and_shuffle(docs.repartition(5), rates, numbered=True),
            *columns,
        )
        == baseline
    )
