"""Tests that scores match the reference context tree and unigram implementations."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from milepost.llm import queries, scoring
from milepost.llm.corpus import read_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_numbered_documents,
    generate_text,
)
from tests.support import values

BASE_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.mark.parametrize(("depth", "max_broadcast"), [(4, 10**6), (2, 20)])
def test_both_models_match_brute_force_on_edge_cases(spark, depth, max_broadcast):
    rows = [
        *make_numbered_documents(
            [
                generate_text(1, 40),
                generate_text(2, 30, "de"),
                "x" * 90,
                generate_text(3, 90),
            ]
        ),
        *edge_case_rows(),
    ]
    texts = [text for _, text, *_ in rows]
    training_texts = [
        text for doc_id, text, *_ in rows if doc_id is None or doc_id >= 2
    ]
    expected = [
        (row[0], *base_values, score)
        for row, base_values, score in zip(
            rows,
            brute_force.unigram_scores(training_texts, texts),
            brute_force.context_tree_scores(training_texts, texts, depth),
        )
    ]
    expected.sort(key=lambda row: (row[0] is not None, row[0], row[1]))

    scored_df = scoring.score(
        make_corpus(spark, rows), F.col("doc_id") < 2, depth, max_broadcast
    )
    actual = values(scored_df, "doc_id", *BASE_SCORE_COLUMNS, "score")
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_query_holds_out_one_fold_and_achieves_expected_bits_per_byte(
    spark, recorded_dir
):
    texts = dict(values(read_documents(spark, recorded_dir), "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    expected = brute_force.unigram_scores(training_texts, texts.values())

    actual = sorted(queries.context_tree_scores(spark, recorded_dir).collect())
    assert [row[:2] for row in actual] == list(held_out.items())
    assert [row[2:6] for row in actual] == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]
    bits_per_byte = sorted(row.bits_per_byte for row in actual if row.held_out)
    assert 1.5 < bits_per_byte[len(bits_per_byte) // 2] < 2.6


def test_untrained_model_scores_very_long_text_at_eight_bits_per_byte(spark):
    text = " ".join(generate_text(4, 500_000).split())
    row = scoring.score(
        make_corpus(spark, make_numbered_documents([text])), F.lit(True), depth=1
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        500_001,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(-(len(text) + 1) * math.log10(256))
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_corpus_produces_no_scores(spark):
    assert scoring.score(make_corpus(spark, []), depth=1).collect() == []
