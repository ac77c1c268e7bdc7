"""Test out-of-place distances against brute force, and language detection on held-out texts."""

import zlib
from collections import Counter

import pytest

from milepost.llm import language, queries
from milepost.llm.corpus import read_documents
from tests.llm.corpora import (
    SYLLABLES,
    edge_case_rows,
    make_corpus,
    make_document,
    generate_text,
)
from tests.support import values


def profile(texts, size):
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        padded = f" {' '.join(words)} " if words else ""
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def nearest_language(text, profiles, size):
    doc_profile = profile([text], size)
    if not doc_profile:
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else size
                for g, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (size * len(doc_profile)))


def test_predictions_match_brute_force_on_edge_cases_and_ties(spark):
    size = 60
    rows = [
        make_document(n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    rows += [
        make_document(5, rows[2][1], "tied"),
        make_document(6, generate_text(6, 100_000, "de"), None),
    ]
    rows += edge_case_rows()
    expected_profiles = {
        lang: profile([row[1] for row in rows if row[2] == lang], size)
        for lang in (*SYLLABLES, "tied")
    }

    docs = make_corpus(spark, rows)
    predictions = language.detect_language(
        docs, language.fit_profiles(docs, size), size
    ).collect()
    assert Counter(row[:5] for row in predictions) == Counter(rows)
    for row in predictions:
        assert (row.lang_pred, row.score) == nearest_language(
            row.text, expected_profiles, size
        )
    assert [(row.lang_pred, row.margin) for row in predictions if row.doc_id == 5] == [
        ("fr", 0)
    ]


def test_language_is_undetermined_without_profiles(spark):
    empty_docs = make_corpus(spark, [])
    profiles = language.fit_profiles(empty_docs)
    assert language.detect_language(empty_docs, profiles).isEmpty()
    predictions = language.detect_language(
        make_corpus(spark, [make_document(1, "words")]), profiles
    )
    assert values(predictions, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_on_recorded_corpus(spark, recorded_dir):
    labels = dict(values(read_documents(spark, recorded_dir), "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.99
