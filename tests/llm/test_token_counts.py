"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import base64
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from milepost.llm import token_counts
from milepost.llm.corpus import get_tokenizer_path
from milepost.llm.token_trees import TokenTree
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import to_dataframe, values

PLAIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EDITED_DOCUMENT_SCHEMA = f"doc_id long, text string, edits {token_counts.EDITS_SCHEMA}"


@pytest.fixture(scope="module")
def count():
    lines = get_tokenizer_path(token_counts.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoding = tiktoken.Encoding(
        "", pat_str=PLAIN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(reference_encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 4, 32])
def test_token_count_is_exact_after_random_edits(count, leaf_chars):
    rng = random.Random(leaf_chars)
    fragments = [*"  \n\xa0\x1c'é🙂.", "  ", "\r\n", "'s", "ll", "the", "42"]

    def generate_random_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    for _ in range(40):
        text = generate_random_text(120)
        tree = TokenTree(text, count, leaf_chars)
        for _ in range(40):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 2, 9, 500]), len(text))
            replacement = generate_random_text(rng.choice([1, 3, 60]))
            text = text[:start] + replacement + text[end:]
            tree.replace(start, end, replacement)
            assert (tree.text, tree.chars[1], tree.n_tokens) == (
                text,
                len(text),
                count(text),
            )


def test_counts_match_reference_on_edge_case_and_very_long_texts(spark, count):
    rows = [
        *make_numbered_documents(
            [generate_text(1, 200_000), "a" * 100_000, "\n" * 200 + "x"]
        ),
        *edge_case_rows(),
    ]
    counts_df = token_counts.count_tokens(make_corpus(spark, rows))
    assert "Exchange" not in get_executed_plan(counts_df)
    assert Counter(
        values(counts_df, "doc_id", "n_tokens", "reencoded_chars")
    ) == Counter((doc_id, count(text), 0) for doc_id, text, *_ in rows)
    assert token_counts.count_tokens(make_corpus(spark, [])).isEmpty()


def test_long_whitespace_run_does_not_overflow_regex_engine(spark):
    docs_df = make_corpus(spark, make_numbered_documents([" " * 1_200_000 + "a"]))
    assert values(token_counts.count_tokens(docs_df), "n_tokens") == [1_200_000]


def test_reuses_saved_tree_and_reencodes_only_edited_leaves(spark, count, tmp_path):
    text = generate_text(2, 20_000)
    token_counts.count_tokens(
        make_corpus(spark, make_numbered_documents([text]))
    ).write.parquet(str(tmp_path / "t"))
    edits = F.expr("array(struct(50000, 50010, 'new words'), struct(0, 0, 'Title '))")
    saved_df = spark.read.parquet(str(tmp_path / "t"))
    row = token_counts.count_tokens(saved_df, edits, F.col("tree")).first()
    assert row.text == f"Title {text[:50_000]}new words{text[50_010:]}"
    assert (row.n_tokens_before, row.n_tokens) == (count(text), count(row.text))
    assert row.reencoded_chars < 5 * token_counts.LEAF_CHARS
    assert TokenTree(row.text, count, 128, *row.tree).encoded_chars == 0


def test_handles_null_and_out_of_range_edits(spark):
    cases = [
        (None, None, ""),
        (None, [(5, 9, "x")], "x"),
        ("one two", [None, (None, 2, "x")], "one two"),
        (
            "one two",
            [(3, None, ","), (-4, 1, None), (5, 2, "!"), (6, 99, "")],
            "ne, t!",
        ),
    ]
    docs_df = to_dataframe(
        spark,
        [(n, text, edits) for n, (text, edits, _) in enumerate(cases)],
        EDITED_DOCUMENT_SCHEMA,
    )
    edited_df = token_counts.count_tokens(docs_df, F.col("edits"))
    assert values(edited_df, "doc_id", "text") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]
