"""Count tokens across a corpus and sum per-token values from a lookup table of any size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import to_list_array, split_text_batches

MAX_FREQUENT_TOKENS = 250_000
MAX_FREQUENT_TOKEN_BYTES = 64

_BINS_PER_LOG_UNIT = 16


class Tokenizer(NamedTuple):
    """A function that splits an Arrow array of texts into token lists, and the tokens' SQL type."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: str


def partial_counts(
    docs: DataFrame, label: Column, text: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Return partial counts ``label, token, n``, where ``n`` sums to the total per label and token.

    Counts are pre-aggregated within each batch of texts so that frequent tokens do not cause skew.
    Labels must not be null.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_value in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label_value))
                for chunk in split_text_batches(texts):
                    tokens, counts = (
                        tokenizer.split(texts[chunk]).flatten().value_counts().flatten()
                    )
                    columns = [pa.repeat(label_value, len(tokens)), tokens, counts]
                    yield pa.record_batch(columns, ["label", "token", "n"])

    labelled = docs.select(label.alias("label"), text.alias("text"))
    schema = f"label {labelled.dtypes[0][1]}, token {tokenizer.token_type}, n long"
    return labelled.mapInArrow(count_tokens, schema)


class TokenValueAggregator:
    """Sum the value columns of a materialized lookup table over the tokens of each text.

    The table must have a row for every ``token`` in the texts, with its ``occurrences``. The most
    frequent tokens, capped in number and byte length, are broadcast and summed during the scan. The
    rest are joined afterwards; they are rarer than the broadcast tokens, so the join has no hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        tokenizer: Tokenizer,
        max_frequent: int = MAX_FREQUENT_TOKENS,
    ):
        self.tokenizer = tokenizer
        self.values = [
            name for name in table.columns if name not in ("token", "occurrences")
        ]
        is_frequent = _is_frequent(table, max_frequent)
        self.rare = table.filter(~is_frequent).drop("occurrences")
        frequent = (
            table.filter(is_frequent).drop("occurrences").toArrow().combine_chunks()
        )
        self.frequent = table.sparkSession.sparkContext.broadcast(frequent)

    def scan(self, text: Column) -> Column:
        """Return a struct of ``n_tokens``, each value's sum over frequent tokens, and ``rare`` tokens."""
        tokenize = self.tokenizer.split
        value_cols = self.values
        frequent = self.frequent
        sum_fields = "".join(f"{name} double, " for name in value_cols)

        @F.arrow_udf(
            f"n_tokens long, {sum_fields}rare array<{self.tokenizer.token_type}>"
        )
        def sum_frequent(texts: pa.Array) -> pa.Array:
            parts = [
                _sum_frequent_values(tokenize(texts[chunk]), frequent.value, value_cols)
                for chunk in split_text_batches(texts)
            ]
            return pa.concat_arrays(parts)

        return sum_frequent(text)

    def rare_sums(self, scanned: DataFrame, key_col: str, scan_col: str) -> DataFrame:
        """Sum the values of the rare tokens in ``scan_col`` by ``key_col``, omitting keys with none."""
        tokens = scanned.select(key_col, F.explode(f"{scan_col}.rare").alias("token"))
        sums = [F.sum(name).alias(name) for name in self.values]
        return tokens.join(self.rare, "token").groupBy(key_col).agg(*sums)


def _is_frequent(table: DataFrame, max_frequent: int) -> Column:
    """Build a predicate that matches at most ``max_frequent`` rows, using a histogram of counts."""
    count_bin = F.floor(F.log("occurrences") * _BINS_PER_LOG_UNIT)
    within_size_limit = (
        F.octet_length(F.col("token").cast("string")) <= MAX_FREQUENT_TOKEN_BYTES
    )
    n_tokens = 0
    for bin_index, count in sorted(
        table.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_tokens += count
        if n_tokens > max_frequent:
            return within_size_limit & (count_bin > bin_index)
    return within_size_limit


def _sum_frequent_values(
    token_lists: pa.ListArray, frequent: pa.Table, value_cols: list[str]
) -> pa.StructArray:
    tokens = token_lists.flatten()
    lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    lookup_indices = pc.index_in(tokens, frequent["token"]).fill_null(-1).to_numpy()
    doc_indices = np.repeat(np.arange(len(token_lists)), lengths)
    sums = [
        np.bincount(
            doc_indices,
            np.append(frequent[name].to_numpy(), 0.0).take(lookup_indices),
            len(token_lists),
        )
        for name in value_cols
    ]
    rare_indices = np.flatnonzero(lookup_indices < 0)
    rare_tokens = to_list_array(
        tokens.take(rare_indices),
        np.searchsorted(doc_indices[rare_indices], np.arange(len(token_lists) + 1)),
    )
    return pa.StructArray.from_arrays(
        [lengths, *sums, rare_tokens], ["n_tokens", *value_cols, "rare"]
    )
