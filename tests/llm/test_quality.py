"""Tests for text statistics, robust covariance (MCD) estimation and quality filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from milepost.llm import joins, mcd, quality, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_document,
    make_numbered_documents,
    generate_text,
)
from tests.support import to_dataframe, values


def with_symbols(text):
    """Simulate low-quality text by inserting a table cell separator between words."""
    return " | ".join(text.split())


def distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_counts_and_base_rules_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  \n\t#|", k=rng.randrange(400))) for _ in range(60)
    ]
    phrase = distinct_words(5, "p")
    boundary_texts = [
        distinct_words(9),
        distinct_words(10),
        f"{phrase} {distinct_words(40)} {phrase}",
        f"{phrase} {distinct_words(39)} {phrase}",
    ]
    texts = [
        *boundary_texts,
        *random_texts,
        "x " * 6,
        "x " * 50_000,
        generate_text(1, 60_000),
        "a\n \na\r\n \na",
    ]
    rows = [*make_numbered_documents(texts), *edge_case_rows()]

    actual = values(quality.assess_quality(make_corpus(spark, rows)))
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *brute_force.text_counts(text)) for doc_id, text, *_ in rows
    )
    assert [row[-3] for row in actual if row[0] in range(4)] == [
        True,
        False,
        False,
        True,
    ]
    assert {row[-2:] for row in actual if row[-3]} == {(False, None)}


def test_verdicts_match_quality_labels(spark, recorded_dir):
    labels_df = spark.read.parquet(f"{recorded_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, recorded_dir).join(
        labels_df, "doc_id"
    )
    outcomes = Counter(values(verdicts_df.filter("NOT base_failed"), "quality", "kept"))
    assert set(outcomes) == {(0, False), (1, True)}


def test_filters_per_source_and_falls_back_to_broader_stratum_for_small_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = [
        *(make_document(n, generate_text(n, 200)) for n in range(60)),
        *(
            make_document(100 + n, with_symbols(generate_text(n, 200)), source=None)
            for n in range(20)
        ),
        make_document(0, with_symbols(generate_text("junk", 200))),
        make_document(
            None, with_symbols(generate_text("unnamed junk", 200)), "de", "rare"
        ),
        make_document(None, generate_text("unnamed", 200), "de", "rare"),
        make_document(200, generate_text("plain among tables", 200), source=None),
        make_document(201, generate_text("small source", 200), source="rare"),
        make_document(201, generate_text("small source", 200), source="rare"),
        make_document(202, None),
    ]
    docs_df = make_corpus(spark, rows)
    filtered_df = quality.drop_rejected(docs_df, min_stratum_docs=20)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [
        None,
        *range(60),
        *range(100, 120),
        201,
        201,
    ]


def test_mcd_is_robust_when_one_third_of_points_are_correlation_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([5, -3], covariance, 2000)
    outliers = rng.normal([7, -5], 0.5, (1000, 2))
    rows = [("all", n, point.tolist()) for n, point in enumerate([*inliers, *outliers])]
    points_df = to_dataframe(
        spark, rows, "stratum string, id long, vector array<double>"
    )

    estimates_df = mcd.fit_mcd(points_df, [0.01, 0.01])
    estimate = estimates_df.first()
    estimated_covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert estimate.center == pytest.approx([5, -3], abs=0.1)
    assert estimated_covariance == pytest.approx(covariance, abs=0.15)
    assert estimate.log_det == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])
    outlier_ids = values(
        mcd.with_mahalanobis_distance(points_df, estimates_df, 1, 2).filter(
            "distance2 > 20"
        ),
        "id",
    )
    assert min(outlier_ids) >= 2000 and len(outlier_ids) > 990


def test_chi_squared_quantiles_match_reference_values():
    actual = [
        mcd.chi_squared_quantile(*case) for case in [(0.5, 1), (0.975, 2), (0.999, 6)]
    ]
    assert actual == pytest.approx([0.455, 7.378, 22.458], abs=1e-3)
