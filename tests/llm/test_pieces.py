"""Test that sampled segmentations are distinct, round-trip, and follow the model's distribution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from milepost.llm import gumbel, pieces
from milepost.llm.corpus import get_tokenizer_path
from milepost.llm.lattice import Lattice, Vocabulary
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_document,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import to_dataframe, values


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(pieces.MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(pieces.MODEL_FILE))
    )


def all_segmentations(model, vocabulary, text, alpha):
    """Return the probability of every segmentation of a text, by exhaustive enumeration."""

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if not model.is_unknown(piece_id := model.piece_to_id(suffix[:length])):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[length:])
                )

    paths = iter_segmentations(model.normalize(text))
    weights = {
        path: math.exp(alpha * vocabulary.log_weights[list(path)].sum())
        for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def paths_of(sample):
    return [
        tuple(path.tolist()) for path in np.split(sample.pieces, sample.offsets[1:-1])
    ]


def test_samples_of_edge_case_and_long_texts_are_distinct_and_round_trip(spark, model):
    long_texts = [generate_text(1, 220_000, "fr"), "a" * 200_000, " " * 5000]
    rows = [*make_numbered_documents(long_texts), *edge_case_rows()]
    encoded = pieces.sample_encodings(make_corpus(spark, rows), n_samples=3)
    assert "Exchange" not in get_executed_plan(encoded)

    samples = defaultdict(list)
    for row in pieces.decode(encoded).toArrow().to_pylist():
        assert row["round_trips"] and row["n_pieces"] == len(row["piece_ids"])
        assert (model.decode(row["piece_ids"]) or "") == row["text"]
        assert -math.inf < row["log_inclusion"] <= 0
        samples[row["doc_id"], row["text"]].append(
            (row["sample_no"], tuple(row["piece_ids"]))
        )

    row_counts = Counter((doc_id, text or "") for doc_id, text, *_ in rows)
    assert samples.keys() == row_counts.keys()
    for (doc_id, text), doc_samples in samples.items():
        n_distinct = 3 if text else 1
        assert (
            len({path for _, path in doc_samples})
            == len(set(doc_samples))
            <= n_distinct
        )
        assert len(doc_samples) == len(set(doc_samples)) * row_counts[doc_id, text]
        assert len(set(doc_samples)) == n_distinct or text.isspace()


def test_requesting_more_samples_than_exist_returns_all_segmentations(
    spark, model, vocabulary
):
    expected = all_segmentations(model, vocabulary, "the  cat", 0.5)
    docs = make_corpus(spark, [make_document(1, "the  cat")])
    result = pieces.sample_encodings(docs, n_samples=len(expected) + 5).collect()
    assert len(result) == len(expected) > 50
    assert {tuple(r.piece_ids): math.exp(r.log_prob) for r in result} == pytest.approx(
        expected
    )
    assert [r.log_inclusion for r in result] == [0] * len(result)
    scores = [r.perturbed_log_prob for r in result]
    assert scores == sorted(scores, reverse=True)


def test_sampling_is_without_replacement_and_inclusion_weights_are_unbiased(
    model, vocabulary
):
    n, text, alpha = 60_000, "to be", 0.1
    exact = all_segmentations(model, vocabulary, text, alpha)
    lattice = Lattice.of(vocabulary, pa.array([text] * n), alpha)
    first, second = gumbel.search(lattice, np.arange(n), 2)

    pair_counts = Counter(zip(paths_of(first), paths_of(second)))
    for a in exact:
        for b in exact:
            expected = 0 if a == b else n * exact[a] * exact[b] / (1 - exact[a])
            assert abs(pair_counts[a, b] - expected) <= 4.5 * math.sqrt(expected)

    estimated = Counter()
    for sample in (first, second):
        weights = np.exp(
            sample.log_prob - gumbel.log_inclusion(sample.log_prob, second.runner_up)
        )
        for path, weight in zip(paths_of(sample), weights):
            estimated[path] += weight / n
    for path, probability in exact.items():
        assert abs(estimated[path] - probability) < 4 * math.sqrt(probability / n)


def test_later_samples_can_diverge_from_first_at_any_position(model, vocabulary):
    n, text = 6000, " ".join("abcdefghijklmnopqrst")
    # Each word has two segmentations, and nearly every first sample uses the shorter throughout.
    odds = []
    for word in text.split():
        low_prob, high_prob = sorted(
            all_segmentations(model, vocabulary, word, 0.8).values()
        )
        odds.append(low_prob / high_prob)
    p_second = np.array(odds) / sum(odds)
    p_third = p_second * ((p_second / (1 - p_second)).sum() - p_second / (1 - p_second))

    _, *later_samples = gumbel.search(
        Lattice.of(vocabulary, pa.array([text] * n), 0.8), np.arange(n), 3
    )
    for sample, expected in zip(later_samples, (p_second, p_third), strict=True):
        space_id = model.piece_to_id("▁")
        split_positions = [
            path.index(space_id) for path in paths_of(sample) if space_id in path
        ]
        observed = np.bincount(split_positions, minlength=len(p_second))
        assert (abs(observed - n * expected) < 4 * np.sqrt(n * expected)).all()


@pytest.mark.parametrize(
    ("long_unit_bytes", "few_units"), [(0, 10**6), (3, 10), (10**6, 0)]
)
def test_long_and_short_unit_code_paths_agree(
    vocabulary, monkeypatch, long_unit_bytes, few_units
):
    texts = pa.array(
        [generate_text(1, 400, "fr"), "", "ab" * 1200, " " * 300, "é漢🙂" * 5]
    )

    def draw_samples():
        samples = list(
            gumbel.search(Lattice.of(vocabulary, texts, 0.5), np.arange(len(texts)), 3)
        )
        return list(map(paths_of, samples)), np.concatenate(
            [s.log_prob for s in samples]
        )

    paths, log_probs = draw_samples()
    monkeypatch.setattr("milepost.llm.lattice._LONG_UNIT_BYTES", long_unit_bytes)
    monkeypatch.setattr(gumbel, "_FEW_UNITS", few_units)
    assert draw_samples() == (paths, pytest.approx(log_probs))


def test_samples_depend_on_row_key_and_not_on_batching(spark, configure):
    docs = make_corpus(
        spark,
        make_numbered_documents(
            [generate_text(1, 100)] * 3 + [generate_text(n, 30 * n) for n in range(9)]
        ),
    )
    baseline = values(pieces.sample_encodings(docs.coalesce(1)))
    assert len({tuple(row[2]) for row in baseline[:6]}) == 6
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert values(pieces.sample_encodings(docs)) == baseline
    assert values(pieces.sample_encodings(docs, seed=1)) != baseline


def test_decode_handles_sentencepiece_output_and_invalid_ids(spark, model):
    lead_byte_id = model.piece_to_id("<0xE2>")
    # The last list is deliberately malformed.
    id_lists = [
        model.encode(" Größe 🙂", add_bos=True),
        None,
        [],
        [-1, None, 10**6, lead_byte_id],
    ]
    decoded = pieces.decode(
        to_dataframe(spark, enumerate(id_lists), "n int, piece_ids array<int>")
    )
    assert values(decoded, "n", "text") == [
        (0, " Größe 🙂"),
        (1, None),
        (2, ""),
        (3, "�"),
    ]
