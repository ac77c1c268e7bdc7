"""Score documents with a byte-level context-tree model and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import context_tree
from milepost.llm.batches import to_list_array, flatten_to_bytes, concat_ranges
from milepost.llm.corpus import whole_text
from milepost.llm.tallies import (
    MAX_FREQUENT_TOKENS,
    Tokenizer,
    TokenValueAggregator,
    partial_counts,
)
from milepost.sources import storage

DEPTH = 4
# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
END_BYTE = 0xFF


def score(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = DEPTH,
    max_broadcast_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Score every row using models trained on the rows where ``held_out`` is not true.

    Both models lowercase A-Z, split the text into words and append an end-of-sequence (EOS) token.
    The output columns are:

    - ``doc_id`` and ``held_out``.
    - ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and ``base_score``: the
      log10 probability under a unigram model with add-0.5 smoothing.
    - ``score``: the log10 probability of the space-joined words and EOS under context-tree
      weighting over up to ``depth`` preceding bytes, along with ``n_bytes`` and ``bits_per_byte``.

    A null or blank text is scored as EOS alone. Duplicate rows are retained in both training and
    output, and ids may be null. With no training rows, every byte costs eight bits. Empty input
    gives empty output. Long texts are not truncated, and other columns are ignored.
    ``max_broadcast_tokens`` affects only the query plan.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"The depth must be 0 to {context_tree.MAX_DEPTH} bytes.")
    is_held_out = F.lit(held_out).cast("boolean").eqNullSafe(True)
    docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), whole_text().alias("text")
    )
    word_tokenizer = Tokenizer(_tokenize_words_with_eos, "string")
    byte_tokenizer = Tokenizer(lambda texts: _extract_byte_ngrams(texts, depth), "long")

    unigram_model, train_tokens = _fit_unigram_model(
        storage.materialize(_count_tokens(docs, word_tokenizer), "word-counts")
    )
    with storage.workspace(docs.sparkSession, "context-tree") as work_dir:
        ngram_counts = storage.save(
            _count_tokens(docs, byte_tokenizer), f"{work_dir}/grams"
        )
        byte_model = storage.materialize(
            context_tree.byte_probabilities(ngram_counts, depth, work_dir), "byte-model"
        )

    word_aggregator = TokenValueAggregator(
        unigram_model, word_tokenizer, max_broadcast_tokens
    )
    byte_aggregator = TokenValueAggregator(
        byte_model, byte_tokenizer, max_broadcast_tokens
    )
    partial_scores = docs.select(
        "doc_id",
        "held_out",
        word_aggregator.scan(F.col("text")).alias("words"),
        byte_aggregator.scan(F.col("text")).alias("bytes"),
    )
    partial_scores = storage.materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    def combine_sums(scan_col: str, value_col: str) -> Column:
        return F.col(f"{scan_col}.{value_col}") + F.ifnull(value_col, F.lit(0))

    log10_p = combine_sums("bytes", "log10_p")
    n_bytes = F.col("bytes.n_tokens")
    return (
        partial_scores.join(
            word_aggregator.rare_sums(partial_scores, "row", "words"), "row", "left"
        )
        .join(byte_aggregator.rare_sums(partial_scores, "row", "bytes"), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "words.n_tokens",
            combine_sums("words", "known").cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            combine_sums("words", "base").alias("base_score"),
            log10_p.alias("score"),
            n_bytes.alias("n_bytes"),
            (-log10_p * math.log2(10) / n_bytes).alias("bits_per_byte"),
        )
    )


def _count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each token across all texts (``occurrences``) and in the training set (``trained``)."""
    return (
        partial_counts(docs, F.col("held_out"), F.col("text"), tokenizer)
        .groupBy("token")
        .agg(
            F.sum("n").alias("occurrences"),
            F.sum(F.when(F.col("label"), 0).otherwise(F.col("n"))).alias("trained"),
        )
    )


def _fit_unigram_model(counts: DataFrame) -> tuple[DataFrame, int]:
    train_count = F.col("trained")
    totals = counts.agg(
        F.ifnull(F.sum(train_count), F.lit(0)), F.count_if(train_count > 0)
    )
    n_tokens, vocab_size = totals.first()
    model = counts.select(
        "token",
        "occurrences",
        (train_count > 0).cast("double").alias("known"),
        F.log10((train_count + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))).alias(
            "base"
        ),
    )
    return model, n_tokens


def _tokenize_words_with_eos(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the EOS token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte, including EOS, into an int64 with its ``depth`` preceding bytes in the higher bits."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    data, offsets = flatten_to_bytes(pc.binary_join(words, pa.scalar(" ", texts.type)))
    data = np.insert(data, np.repeat(offsets, depth + 1), END_BYTE)

    ngrams = data[: len(data) - depth].astype(np.int64)
    for position in range(1, depth + 1):
        ngrams <<= 8
        ngrams |= data[position : len(data) - depth + position]
    starts = offsets[:-1] + np.arange(len(texts)) * (depth + 1) + 1
    ngram_indices = concat_ranges(starts, np.diff(offsets) + 1)
    return to_list_array(ngrams.take(ngram_indices), offsets + np.arange(len(offsets)))
