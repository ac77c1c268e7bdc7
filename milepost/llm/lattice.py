"""The lattice of all segmentations of texts into the pieces of a SentencePiece model."""

from collections import defaultdict
from itertools import pairwise
from math import exp, log1p
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from milepost.llm.batches import to_binary_array, flatten_to_bytes, slice_by_size

# This sentinel byte never occurs in valid UTF-8, so no piece can match across it.
_STOP = 0xFF
# Blocks of this size fit in the CPU cache while they are built.
_NODE_BATCH_SIZE = 50_000
# A block has too few units longer than this to benefit from a vectorised backward pass.
_LONG_UNIT_BYTES = 2048
_PROBE_TEXT = " Aﬁ  b\t"


class Vocabulary(NamedTuple):
    """A model's pieces stored as arrays. ``spellings`` uses plain spaces for the space symbol.

    Pieces are indexed in a double-array trie: from node n, byte b transitions to slot
    ``base[n] + b`` if that slot's ``parent`` is n. ``piece`` holds the piece ending there, if any.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_pieces: np.ndarray
    adjacent: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a lossless model: one with byte fallback and no normalisation but a leading space.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so BPE pieces are weighted by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", "▁"
        )
        if not (preserves_text and all(map(model.is_byte, byte_pieces))):
            raise ValueError(
                f"{path} needs byte fallback and must not normalise its input."
            )

        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(i).replace("▁", " ").encode(): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        id_to_piece = {i: piece_bytes for piece_bytes, i in piece_to_id.items()}
        id_to_piece |= {i: bytes([byte]) for byte, i in enumerate(byte_pieces)}

        scores = np.array([model.get_score(i) for i in piece_to_id.values()])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(piece_to_id) + 1)
            scores = np.log(zipf / zipf.sum())
        log_weights = np.full(len(ids), scores.min())
        log_weights[list(piece_to_id.values())] = scores

        adjacent = np.zeros((256, 256), bool)
        adjacent[:, 0x80:0xC0] = True
        for left, right in {
            pair for text in piece_to_id for pair in zip(text, text[1:])
        }:
            adjacent[left, right] = True
        return cls(
            pa.array([id_to_piece.get(i, b"") for i in ids], pa.large_binary()),
            log_weights,
            np.array(byte_pieces, np.int32),
            adjacent.ravel(),
            *_build_trie(piece_to_id),
        )

    def spell(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, stripping the leading space from each."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.spellings))
        data, piece_starts = flatten_to_bytes(
            self.spellings.take(pa.array(ids, mask=is_unknown))
        )
        bounds = piece_ids.offsets.to_numpy()
        offsets = piece_starts[bounds - bounds[0]]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        spaces = text_starts[data[text_starts] == ord(" ")]
        return to_binary_array(
            np.delete(data, spaces), offsets - np.searchsorted(spaces, offsets)
        )


class Lattice(NamedTuple):
    """All segmentations of a batch of texts, with exact transition probabilities.

    The texts are concatenated, each with a leading space, and delimited by ``offsets``. They are
    split into units at byte boundaries that no piece can span, and identical units share nodes.
    ``unit_starts`` and ``unit_nodes`` hold each unit's start position and first node; consecutive
    bytes of a unit map to consecutive nodes.

    A node's edges form a linked list from ``longest[node]`` through ``shorter[edge]`` to -1. Each
    edge has a ``piece``, a ``length`` in bytes and a ``log_probability`` conditional on its node.
    The latter is quantised to a multiple of 2**-28, so sums do not depend on the rest of the batch.
    """

    offsets: np.ndarray
    unit_starts: np.ndarray
    unit_nodes: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_probability: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> "Lattice":
        """Build a lattice whose path weights are products of piece weights, raised to ``alpha``."""
        data, offsets = flatten_to_bytes(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, text_starts, ord(" "))
        offsets = offsets + np.searchsorted(text_starts, offsets)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        units = to_binary_array(data, unit_offsets).dictionary_encode()
        distinct, bounds = flatten_to_bytes(units.dictionary)
        distinct = np.insert(distinct, bounds[1:], _STOP)
        bounds = bounds + np.arange(len(bounds))

        blocks, n_edges = [], 0
        for chunk in list(slice_by_size(np.diff(bounds), _NODE_BATCH_SIZE)) or [
            slice(0, 0)
        ]:
            block = distinct[bounds[chunk.start] : bounds[chunk.stop]]
            longest, shorter, source, piece, length = _build_edges(
                vocabulary, block, n_edges
            )
            log_probs = _edge_log_probabilities(
                block, source, length, alpha * vocabulary.log_weights[piece]
            )
            blocks.append((longest, shorter, piece, length, log_probs))
            n_edges += len(piece)
        unit_nodes = bounds[units.indices.to_numpy()]
        return cls(
            offsets, unit_offsets[:-1], unit_nodes, *map(np.concatenate, zip(*blocks))
        )

    def part(self, text_slice: slice) -> "Lattice":
        """Return the lattice for a slice of the texts, sharing all nodes and edges."""
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        unit_slice = slice(*np.searchsorted(self.unit_starts, offsets[[0, -1]]))
        return self._replace(
            offsets=offsets - offsets[0],
            unit_starts=self.unit_starts[unit_slice] - offsets[0],
            unit_nodes=self.unit_nodes[unit_slice],
        )

    def node_at(self, positions: np.ndarray) -> np.ndarray:
        """Map byte positions in the texts to lattice nodes."""
        unit = np.searchsorted(self.unit_starts, positions, "right") - 1
        return self.unit_nodes[unit] + positions - self.unit_starts[unit]


def _build_edges(
    vocabulary: Vocabulary, units: np.ndarray, edge_offset: int
) -> tuple[np.ndarray, ...]:
    """Build edge lists for all piece matches; return ``longest, shorter, source, piece, length``."""
    is_continuation_byte = units & 0xC0 == 0x80
    has_piece = units == _STOP
    matches = []
    starts = np.flatnonzero(~is_continuation_byte & ~has_piece)
    state, length = np.zeros(len(starts), np.intp), 0
    while len(starts):
        slots = vocabulary.base.take(state) + units[length:].take(starts)
        active = np.flatnonzero(vocabulary.parent.take(slots) == state)
        starts = starts.take(active)
        state = slots.take(active)
        length = length + 1
        pieces = vocabulary.piece.take(state)
        match_idx = np.flatnonzero(pieces >= 0)
        matches.append((starts.take(match_idx), pieces.take(match_idx), length))
        has_piece[matches[-1][0]] = True

    # Use byte fallback at positions where no piece starts.
    unmatched = np.flatnonzero(~has_piece)
    matches.append((unmatched, vocabulary.byte_pieces[units[unmatched]], 1))

    longest = np.full(len(units), -1, np.int32)
    shorter = []
    for nodes, _, _ in matches:
        shorter.append(longest.take(nodes))
        longest[nodes] = np.arange(
            edge_offset, edge_offset + len(nodes), dtype=np.int32
        )
        edge_offset += len(nodes)
    sources, pieces, lengths = zip(*matches)
    lengths = np.repeat(np.array(lengths, np.int16), list(map(len, sources)))
    return longest, *map(np.concatenate, (shorter, sources, pieces)), lengths


def _edge_log_probabilities(
    units: np.ndarray, source: np.ndarray, length: np.ndarray, log_weight: np.ndarray
) -> np.ndarray:
    """Compute each edge's log probability given its source node, using the backward algorithm."""
    ends = np.flatnonzero(units == _STOP)
    bytes_to_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(units))
    distance = bytes_to_end.astype(
        np.min_scalar_type(bytes_to_end.max(initial=0))
    ).take(source)
    order = np.argsort(distance, kind="stable")
    target = source + length

    log_beta, max_score, sum_exp = np.zeros((3, len(units)))
    max_score[:] = -np.inf
    bounds = np.cumsum(np.bincount(distance, minlength=1)[: _LONG_UNIT_BYTES + 1])
    for start, end in pairwise(bounds):
        edges = order[start:end]
        nodes = source.take(edges)
        scores = log_weight.take(edges) + log_beta.take(target.take(edges))
        np.maximum.at(max_score, nodes, scores)
        shift = max_score.take(nodes)
        np.add.at(sum_exp, nodes, np.exp(scores - shift))
        log_beta[nodes] = shift + np.log(sum_exp.take(nodes))
    remaining = order[bounds[-1] :]
    _backward_pass_sequential(
        log_beta,
        source.take(remaining),
        target.take(remaining),
        log_weight.take(remaining),
    )

    log_probability = log_weight + log_beta.take(target) - log_beta.take(source)
    return np.floor(log_probability * 2**28) / 2**28


def _backward_pass_sequential(
    log_beta: np.ndarray, source: np.ndarray, target: np.ndarray, log_weight: np.ndarray
) -> None:
    """Fill in ``log_beta`` for the source nodes. Edges must be in reverse topological order."""
    log_beta[source] = -np.inf
    log_sums = memoryview(log_beta)
    for node, next_node, weight in zip(*map(memoryview, (source, target, log_weight))):
        high = weight + log_sums[next_node]
        low = log_sums[node]
        if low > high:
            high, low = low, high
        log_sums[node] = high + log1p(exp(low - high))


def _build_trie(
    piece_to_id: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children = defaultdict(set)
    for piece_bytes in piece_to_id:
        for length, byte in enumerate(piece_bytes):
            children[piece_bytes[:length]].add(byte)

    slots, bases, size = {b"": 0}, {}, 256
    for prefix, next_bytes in children.items():
        bases[prefix] = size - min(next_bytes)
        size = bases[prefix] + max(next_bytes) + 1
        slots.update(
            {prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes}
        )

    base = np.zeros(size + 256, np.intp)
    parent, piece = np.full((2, size + 256), -1, np.int32)
    for prefix, slot in slots.items():
        base[slot], piece[slot] = bases.get(prefix, 0), piece_to_id.get(prefix, -1)
        parent[slot] = slots[prefix[:-1]] if prefix else -1
    return base, parent, piece
