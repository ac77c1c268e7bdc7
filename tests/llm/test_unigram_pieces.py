"""Tests that unigram model scores weight the lattice, using SentencePiece as the reference."""

import math
import struct

import pytest
import sentencepiece

from milepost.llm import pieces
from milepost.llm.lattice import Vocabulary
from tests.llm.corpora import make_corpus, make_document

# Synthetic pieces and their log probabilities.
SCORES = {
    "▁": -2.5,
    "a": -2.25,
    "b": -3.5,
    "ab": -3.25,
    "ba": -4.5,
    "▁a": -2.75,
    "▁ab": -4.25,
}
# Piece type codes in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def encode_protobuf(fields):
    """Encode (field number, value) pairs. Supports small integers, floats and short byte strings."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, bytes):
            wire_type = 2
            payload = bytes([len(value)]) + value
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            wire_type, payload = 0, bytes([value])
        high, low = divmod(field_number << 3 | wire_type, 128)
        encoded += bytes([low | 128, high] if high else [low]) + payload
    return encoded


def write_model(path, keeps_spaces=True):
    """Write a model file with byte fallback and the pieces in ``SCORES``, and return its path."""
    piece_specs = [
        ("<unk>", 0.0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)),
        *((piece, score, NORMAL) for piece, score in SCORES.items()),
    ]
    entries = [
        encode_protobuf([(1, text.encode()), (2, score), (3, piece_type)])
        for text, score, piece_type in piece_specs
    ]
    trainer_spec = encode_protobuf([(35, True)])
    normalizer_spec = encode_protobuf([(4, not keeps_spaces)])
    settings = [(2, trainer_spec), (3, normalizer_spec)]
    path.write_bytes(encode_protobuf([*((1, entry) for entry in entries), *settings]))
    return path


def test_sampled_segmentations_and_probabilities_match_sentencepiece(spark, tmp_path):
    path = write_model(tmp_path / "unigram.model")
    text = "abab aba é"
    alpha = 0.7
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    segmentations = [tuple(ids) for ids in model.nbest_encode_as_ids(text, 500)]
    weights = {
        ids: math.exp(alpha * sum(map(model.get_score, ids))) for ids in segmentations
    }
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    assert 20 < len(expected) < 100

    docs_df = make_corpus(spark, [make_document(1, text)])
    samples = pieces.sample_encodings(
        docs_df, path, n_samples=100, alpha=alpha
    ).collect()
    assert {tuple(r.piece_ids): math.exp(r.log_prob) for r in samples} == pytest.approx(
        expected
    )
    assert all(row.round_trips for row in samples)


def test_rejects_model_with_lossy_normalisation(tmp_path):
    with pytest.raises(ValueError, match="must not normalise"):
        Vocabulary.load(write_model(tmp_path / "lossy.model", keeps_spaces=False))
