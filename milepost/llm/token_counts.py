"""Exact, incremental token counts for edited documents without full re-encoding."""

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import split_text_batches
from milepost.llm.corpus import get_tokenizer_path, whole_text
from milepost.llm.token_trees import TokenTree

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128

# Byte-level BPE pre-tokenizer pattern. Consuming whitespace in blocks of 64 does not change the
# matches; it prevents a stack overflow in the regex engine on very long whitespace runs.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{64}(?=\s\s))*+\s+(?!\S)|\s+"
)
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

_TREE_SUMS_TYPE = pa.list_(pa.int32())
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "reencoded_chars": pa.int64(),
        "tree": pa.struct({"chars": _TREE_SUMS_TYPE, "tokens": _TREE_SUMS_TYPE}),
    }
)


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    ranks_path: str | Path | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply each row's edits to its text, and count the byte-level BPE tokens before and after.

    Each output row has ``doc_id``, the edited ``text``, ``n_tokens``, ``n_tokens_before``,
    ``reencoded_chars`` (code points re-encoded because of the edits) and ``tree``. Save the result
    and pass its ``tree`` column with the next edits to re-encode only the affected regions. If a
    row's tree is missing or does not match the text length, it is built from scratch first.

    ``edits`` is an array of ``start, end, replacement`` in code points, end exclusive. Edits apply
    in order, each to the result of the previous one. Bounds are clamped to the text. A null end
    inserts, a null replacement deletes, and an edit that is null or has no start is a no-op.
    Null text is treated as empty, and special tokens as ordinary text. Rows are processed
    independently, so ids may be null or duplicated, empty input gives empty output, and there is
    no shuffle. Long texts are not truncated, and other columns are ignored.

    ``ranks_path`` is read only on the driver, and defaults to ``RANKS_FILE`` under TOKENIZER_DIR.
    A saved tree is valid only for the text and ranks it was built with.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character.")
    lines = Path(ranks_path or get_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding(
            "counting",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        ).encode_ordinary
        for batch in batches:
            for row_slice in split_text_batches(batch["text"]):
                rows = [
                    _apply_row_edits(row, encode, leaf_chars)
                    for row in batch[row_slice].to_pylist()
                ]
                result_batch = pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
                yield result_batch.add_column(0, "doc_id", batch["doc_id"][row_slice])

    inputs = docs.select(
        "doc_id",
        whole_text().alias("text"),
        F.lit(edits).cast(EDITS_SCHEMA).alias("edits"),
        F.lit(tree).cast(TREE_SCHEMA).alias("tree"),
    )
    return inputs.mapInArrow(
        count_partition_tokens,
        f"doc_id {inputs.dtypes[0][1]}, text string, n_tokens long, n_tokens_before long, "
        f"reencoded_chars long, tree {TREE_SCHEMA}",
    )


def _apply_row_edits(row: dict, encode, leaf_chars: int) -> dict:
    tree = TokenTree(
        row["text"], lambda leaf: len(encode(leaf)), leaf_chars, **(row["tree"] or {})
    )
    n_tokens_before = tree.n_tokens
    encoded_chars_before = tree.encoded_chars
    for edit in row["edits"] or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(tree.text))
            end = min(max(edit["end"] or 0, start), len(tree.text))
            tree.replace(start, end, edit["replacement"] or "")
    return {
        "text": tree.text,
        "n_tokens": tree.n_tokens,
        "n_tokens_before": n_tokens_before,
        "reencoded_chars": tree.encoded_chars - encoded_chars_before,
        "tree": {"chars": tree.chars, "tokens": tree.tokens},
    }
