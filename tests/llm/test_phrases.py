"""Test that phrase signatures estimate the Jaccard index of Lempel-Ziv dictionaries."""

from collections import Counter

import pytest
import xxhash

from milepost.llm import phrases
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import to_dataframe, values


def dictionary(text):
    """Build the LZ78 dictionary by slicing, extending each phrase while it is already present."""
    seen, start, text = set(), 0, text or ""
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def test_lz78_parse_matches_hand_computed_phrases():
    assert phrases.parse_lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}


def test_signatures_are_smallest_phrase_hashes_of_full_text(spark):
    def expected_signature(text):
        hashes = {
            xxhash.xxh32_intdigest(phrase.encode()) >> 1 for phrase in dictionary(text)
        }
        return "".join(
            f"{value:08x}" for value in sorted(hashes)[: phrases.SIGNATURE_SIZE]
        )

    rows = [
        *make_numbered_documents([generate_text(1, 150_000), "a" * 100_000]),
        *edge_case_rows(),
    ]
    result = phrases.compute_fingerprints(make_corpus(spark, rows))
    assert "Exchange" not in get_executed_plan(result)
    assert Counter(
        values(result.select("doc_id", phrases.signature_to_hex(result.signature)))
    ) == Counter((doc_id, expected_signature(text)) for doc_id, text, *_ in rows)
    assert phrases.compute_fingerprints(make_corpus(spark, [])).isEmpty()


def test_jaccard_estimate_is_exact_for_small_sets_and_close_for_large_sets(spark):
    text = generate_text(2, 3000)
    small_pairs = [(None, ""), ("", "abc"), ("abc", "abd")]
    other_texts = [
        text,
        text[:-4000] + generate_text(3, 600),
        generate_text(4, 3000),
        generate_text(5, 3000, "fr"),
    ]
    pairs = [*small_pairs, *((text, other) for other in other_texts)]
    df = to_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    signatures = df.withColumns({side: phrases.signature(side) for side in "ab"})
    scored = signatures.withColumn(
        "near", phrases.estimate_jaccard(signatures.a, signatures.b)
    )
    estimates = [similarity for _, similarity in values(scored, "n", "near")]

    assert estimates[:4] == [1, 0, 0.5, 1]
    assert estimates[3] > estimates[4] > estimates[5] > estimates[6]
    text_phrases = dictionary(text)
    exact = [
        len(text_phrases & dictionary(other)) / len(text_phrases | dictionary(other))
        for other in other_texts
    ]
    assert estimates[3:] == pytest.approx(exact, abs=0.12)
