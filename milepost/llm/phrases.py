"""Lempel-Ziv phrase fingerprints for a text similarity that approximates compression distance.

Texts that compress well together parse into many of the same phrases. The Jaccard index of their
phrase sets measures this overlap (Raff and Nicholas, "Lempel-Ziv Jaccard Distance", 2017) and can
be estimated from the smallest hashes of each set (a bottom-k MinHash sketch).
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import bind_once
from milepost.llm.batches import to_list_array, sizes_to_offsets
from milepost.llm.corpus import whole_text

SIGNATURE_SIZE = 128


def compute_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id`` and the ``signature`` of each row's full text, without a shuffle.

    Null ids and duplicate rows are preserved, a null or empty text has an empty signature, and
    empty input gives empty output. Other columns are ignored.
    """
    return docs.select("doc_id", signature("text", size).alias("signature"))


def signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest distinct 31-bit hashes of a text's phrases, in ascending order.

    A text with fewer phrases keeps them all. A null or empty text has an empty signature.
    """
    return compute_signatures(text, size=size)[0]


def compute_signatures(*texts: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with one ``signature`` per text. Duplicates in a batch are parsed once."""

    @F.arrow_udf("array<array<int>>")
    def smallest_phrase_hashes(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        dictionary_signatures = [
            _signature(text.as_py(), size) for text in encoded.dictionary
        ]
        signatures = pa.array(dictionary_signatures, pa.list_(pa.int32())).take(
            encoded.indices
        )
        return to_list_array(
            signatures, sizes_to_offsets(rows.value_lengths().to_numpy())
        )

    return smallest_phrase_hashes(F.array(*map(whole_text, texts)))


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard index (0 to 1) of two signatures computed with this ``size``.

    The estimate is the fraction of the union's smallest hashes present in both signatures. Two
    empty signatures have similarity 1.
    """

    def overlap_fraction(union_sketch: Column) -> Column:
        intersection = F.array_intersect(F.array_intersect(left, right), union_sketch)
        return F.when(F.size(union_sketch) == 0, 1.0).otherwise(
            F.size(intersection) / F.size(union_sketch)
        )

    return bind_once(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size), overlap_fraction
    )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per hash."""
    return F.lower(
        F.concat_ws("", F.transform(signature, lambda h: F.lpad(F.hex(h), 8, "0")))
    )


def parse_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest prefix not yet in it."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _signature(text: str, size: int) -> np.ndarray:
    hashes = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, parse_lz78_phrases(text))),
            np.int64,
        )
        >> 1
    )
    hashes.sort()
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].astype(np.int32)
