"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams. Each text is assigned the language whose profile has the
smallest out-of-place distance to its own (Cavnar and Trenkle, "N-Gram-Based Text Categorization",
1994).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from milepost.llm.corpus import unique_column_name, whole_text
from milepost.llm.tallies import Tokenizer, partial_counts
from milepost.sources import storage

PROFILE_SIZE = 1000
MAX_PROFILE_ROWS = 5_000_000
UNDETERMINED = "und"

_RANKING_BUCKETS = 256
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


class _ProfileIndex(NamedTuple):
    """Inverted n-gram index: ``languages[language[i]]`` has ``grams[i]`` at ``rank[i]``."""

    languages: list[str]
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray


def fit_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Materialise each language's ``profile_size`` most frequent n-grams as ``lang, gram, rank``.

    Texts are lowercased and reduced to letter sequences delimited by single spaces. A ``gram``
    packs one to three code points. Ranks start at 0, with ties broken by shorter gram and then by
    code point. Duplicate rows are counted; rows with no language or no letters are ignored.
    """
    labelled = docs.filter(F.isnotnull("lang"))
    label = F.col("lang").cast("string")
    counts = partial_counts(
        labelled, label, whole_text(), Tokenizer(_extract_ngram_lists, "long")
    )
    top_grams = (
        counts.toDF("lang", "gram", "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # Rank within hash buckets first, so that no single task receives all of a language's n-grams.
    for partition_cols in (
        ["lang", F.pmod(F.hash("gram"), _RANKING_BUCKETS)],
        ["lang"],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("n"), "gram")
        )
        top_grams = top_grams.withColumn("place", row_number).filter(
            F.col("place") <= profile_size
        )
    profiles = top_grams.select("lang", "gram", (F.col("place") - 1).alias("rank"))
    return storage.materialize(profiles, "language-profiles")


def detect_language(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Set ``lang_pred``, ``score`` and ``margin`` on each row, based only on its full text.

    Each of a text's ``profile_size`` most frequent n-grams costs its rank difference, or
    ``profile_size`` if it is missing from the language's profile. ``score`` is 1 - cost / maximum
    cost, and ``margin`` is the lead over the second-best language. Ties go to the language that
    sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    there are no profiles. Rows are scored independently without a shuffle, so duplicates and
    missing ids are allowed. Empty input gives empty output, and other columns pass through.

    The profiles are counted and broadcast; over ``MAX_PROFILE_ROWS`` rows raises ``ValueError``.
    """
    if profiles.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"Over {MAX_PROFILE_ROWS} profile rows: are these labels languages?"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_profile_index(profiles.toArrow()))
    )
    fields = {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}

    @F.arrow_udf("lang_pred string, score double, margin double")
    def predict_language(texts: pa.Array) -> pa.Array:
        index = _ProfileIndex(*broadcast_index.value)
        predictions = [
            _find_nearest_language(text.as_py(), index, profile_size) for text in texts
        ]
        return pa.array(predictions, pa.struct(fields))

    prediction_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(prediction_col, predict_language(whole_text()))
        .withColumns({name: F.col(prediction_col)[name] for name in fields})
        .drop(prediction_col)
    )


def _build_profile_index(profiles: pa.Table) -> _ProfileIndex:
    profiles = profiles.sort_by("gram")
    languages, language_idx = np.unique(
        profiles["lang"].to_numpy(), return_inverse=True
    )
    grams = profiles["gram"].to_numpy()
    rank = profiles["rank"].to_numpy()
    return _ProfileIndex(languages.tolist(), grams, language_idx, rank)


def _find_nearest_language(
    text: str, index: _ProfileIndex, profile_size: int
) -> tuple[str, float, float]:
    grams, counts = np.unique(_extract_ngrams(text), return_counts=True)
    if not len(grams) or not index.languages:
        return UNDETERMINED, 0.0, 0.0
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    grams = grams[rank < profile_size]
    rank = rank[rank < profile_size]

    starts = np.searchsorted(index.grams, grams, "left")
    n_matches = np.searchsorted(index.grams, grams, "right") - starts
    match_idx = concat_ranges(starts, n_matches)
    rank_distance = np.minimum(
        np.abs(index.rank[match_idx] - np.repeat(rank, n_matches)), profile_size
    )
    similarity = np.bincount(
        index.language[match_idx],
        profile_size - rank_distance,
        len(index.languages) + 1,
    )
    second_score, best_score = np.sort(similarity)[-2:] / (profile_size * len(grams))
    return index.languages[similarity.argmax()], best_score, best_score - second_score


def _extract_ngrams(text: str) -> np.ndarray:
    """Return letter unigrams and character bigrams and trigrams, packed into integers."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    codes = np.where(is_letter, characters.view("<u4"), _SPACE)[keep_mask].astype(
        np.int64
    )
    bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
    return np.concatenate([codes[codes != _SPACE], bigrams, trigrams])


def _extract_ngram_lists(texts: pa.Array) -> pa.ListArray:
    grams = [_extract_ngrams(text) for text in texts.to_pylist()]
    return to_list_array(np.concatenate(grams), sizes_to_offsets(list(map(len, grams))))
