"""Sample lattice paths without replacement using A* search on Gumbel-perturbed scores.

Adding independent Gumbel noise to every path's log probability and taking the top k gives a sample
without replacement. The noise is drawn lazily from the top down (Maddison et al., "A* Sampling",
2014; Kool et al., "Stochastic Beams and Where to Find Them", 2019). A search node is a path prefix,
and its priority is the maximum perturbed score in its subtree, which makes the heuristic exact.

When a node is expanded, one child inherits its priority and is therefore expanded next. Each node
popped from the frontier can thus be extended directly to a complete path. All skipped children are
pushed onto the frontier as a single remainder node, which is only split when it is popped. These
steps are vectorised across all texts in the lattice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from milepost.llm.batches import sizes_to_offsets, concat_ranges
from milepost.llm.lattice import Lattice

_FORK_BATCH_SIZE = 8
_FEW_UNITS = 256

# A node shares a prefix with an earlier sample up to `position`, then branches off along `edge`. A
# remainder node has edge -1 and represents all branches at or after that position.
_NODE_DTYPE = np.dtype(
    [
        ("text", np.intp),
        ("priority", float),
        ("log_prefix", float),
        ("sample", np.intp),
        ("position", np.intp),
        ("edge", np.intp),
    ]
)


class Sample(NamedTuple):
    """One sampled path for each of ``texts``; ``offsets`` delimit the paths in ``pieces``.

    ``runner_up`` is the perturbed score of the next path, or negative infinity if there is none.
    """

    texts: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray
    perturbed: np.ndarray
    runner_up: np.ndarray


def search(lattice: Lattice, seeds: np.ndarray, n_samples: int) -> Iterator[Sample]:
    """Yield up to ``n_samples`` distinct paths per text, in descending order of perturbed score.

    A text's paths depend only on its own seed.
    """
    sampled = _SampledPaths(lattice, seeds.view(np.uint64), n_samples)
    nodes = np.zeros(len(seeds), _NODE_DTYPE)
    nodes["text"], nodes["edge"] = np.arange(len(seeds)), -1
    nodes["priority"], nodes["position"] = (
        _gumbel(_splitmix64(sampled.seeds)),
        lattice.offsets[:-1],
    )
    frontier = nodes[:0]

    for sample_idx in range(n_samples):
        if sample_idx:
            best_idx = _argmax_by_group(frontier["text"], frontier["priority"])
            nodes, siblings = sampled.narrow(frontier[best_idx])
            frontier = np.concatenate([np.delete(frontier, best_idx), *siblings])
        if not len(nodes):
            return
        text_ids = nodes["text"]
        pieces, offsets, remainders = sampled.complete(nodes, sample_idx)
        frontier = np.concatenate([frontier, remainders])

        next_best = np.full(len(seeds), -np.inf)
        np.maximum.at(next_best, frontier["text"], frontier["priority"])
        log_prob = sampled.log_probs[sample_idx, text_ids]
        yield Sample(
            text_ids, pieces, offsets, log_prob, nodes["priority"], next_best[text_ids]
        )


def log_inclusion(log_prob: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a path's perturbed score exceeds ``threshold``."""
    gap = log_prob - threshold
    return np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.clip(gap, -30, 30)))))


class _SampledPaths:
    """The paths sampled so far. Frontier nodes are defined relative to these paths."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, n_samples: int):
        self.lattice, self.seeds = lattice, seeds
        self.log_probs = np.zeros((n_samples, len(seeds)))
        # The edge each sample takes at each position, or -1 inside a piece.
        self.edges = np.full((n_samples, lattice.offsets[-1]), -1, np.int32)
        # Flat (row-major) indices into `edges` at which a path had alternative edges.
        self.forks = np.empty(0, np.intp)

    def complete(
        self, nodes: np.ndarray, sample_idx: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend nodes to complete paths and return their pieces, offsets and remainder nodes."""
        lattice = self.lattice
        text_ids = nodes["text"]
        path = self.edges[sample_idx]
        starts = lattice.offsets[text_ids]
        ends = lattice.offsets[text_ids + 1]
        prefix_lengths = nodes["position"] - starts
        prefix_idx = concat_ranges(starts, prefix_lengths)
        path[prefix_idx] = self.edges[
            np.repeat(nodes["sample"], prefix_lengths), prefix_idx
        ]

        remainders = nodes.copy()
        has_edge = nodes["edge"] >= 0
        path[nodes["position"][has_edge]] = nodes["edge"][has_edge]
        remainders["position"][has_edge] += lattice.length[nodes["edge"][has_edge]]
        remainders["sample"], remainders["edge"] = sample_idx, -1
        _descend(lattice, path, remainders["position"], ends, self._keys(remainders))

        positions = np.flatnonzero(path >= 0)
        edges = path.take(positions).astype(np.intp)
        edge_log_probs = lattice.log_probability.take(edges)
        offsets = np.append(np.searchsorted(positions, starts), len(positions))
        self.log_probs[sample_idx, text_ids] = np.diff(
            np.concatenate([[0], np.cumsum(edge_log_probs)])[offsets]
        )
        self.forks = np.append(
            self.forks, positions.compress(edge_log_probs < 0) + sample_idx * len(path)
        )

        remainders, _, scores = self._perturbed(remainders)
        remainders["priority"] = -np.logaddexp(-remainders["priority"], -scores)
        return lattice.piece.take(edges), offsets, remainders

    def narrow(self, nodes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Split each remainder down to its best single-edge node; return the nodes and siblings."""
        siblings = []
        while len(remainder_idx := np.flatnonzero(nodes["edge"] < 0)):
            children, parents = self._children(nodes[remainder_idx])
            children, has_paths, scores = self._perturbed(children)
            best_idx = _argmax_by_group(parents[has_paths], scores)
            # Shift the noise so that each parent's best child has exactly the parent's priority.
            with np.errstate(divide="ignore"):
                log_gap = (
                    np.log(-np.expm1(scores - scores[best_idx][parents[has_paths]]))
                    - scores
                )
            children["priority"] = -np.logaddexp(-children["priority"], log_gap)
            nodes[remainder_idx] = children[best_idx]
            siblings.append(np.delete(children, best_idx))
        return nodes, siblings

    def _children(self, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each remainder into the alternatives at its next few forks and a new remainder."""
        lattice = self.lattice
        row_starts = remainders["sample"] * self.edges.shape[1]
        starts = np.searchsorted(self.forks, row_starts + remainders["position"])
        ends = np.searchsorted(
            self.forks, row_starts + lattice.offsets[remainders["text"] + 1]
        )
        counts = np.minimum(ends - starts, _FORK_BATCH_SIZE)
        flat_idx = self.forks[concat_ranges(starts, counts)]
        fork_parents = np.repeat(np.arange(len(row_starts)), counts)
        positions = flat_idx - row_starts[fork_parents]
        path_edges = self.edges.take(flat_idx)
        cum_log_probs = np.concatenate(
            [[0], np.cumsum(lattice.log_probability[path_edges])]
        )
        bounds = sizes_to_offsets(counts)

        forks = np.arange(len(flat_idx))
        edges = lattice.longest[lattice.node_at(positions)]
        alternatives = []
        while len(forks):
            alternatives.append(np.array([forks, edges])[:, edges != path_edges[forks]])
            edges = lattice.shorter[edges]
            forks = forks[edges >= 0]
            edges = edges[edges >= 0]
        forks, edges = np.hstack(alternatives)

        parents = np.concatenate([fork_parents[forks], np.arange(len(row_starts))])
        child_cum_log_probs = np.append(
            cum_log_probs[forks] + lattice.log_probability[edges],
            cum_log_probs[bounds[1:]],
        )
        children = remainders.take(parents)
        children["log_prefix"] += child_cum_log_probs - cum_log_probs[bounds[parents]]
        children["position"] = np.concatenate(
            [positions[forks], positions[bounds[1:] - 1] + 1]
        )
        children["edge"][: len(edges)] = edges
        return children, parents

    def _perturbed(
        self, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty nodes, their mask and their Gumbel-perturbed log masses."""
        log_suffix = (
            self.log_probs[nodes["sample"], nodes["text"]] - nodes["log_prefix"]
        )
        mass_fraction = np.where(
            nodes["edge"] < 0, -np.expm1(np.minimum(log_suffix, 0)), 1
        )
        nodes = nodes.compress(mass_fraction > 0)
        has_paths = mass_fraction > 0
        edge_lengths = np.where(
            nodes["edge"] < 0, 0, self.lattice.length[nodes["edge"]]
        )
        position_keys = _splitmix64(
            self._keys(nodes) + nodes["position"].astype(np.uint64)
        )
        noise = _gumbel(_splitmix64(position_keys + edge_lengths.astype(np.uint64)))
        return (
            nodes,
            has_paths,
            nodes["log_prefix"] + np.log(mass_fraction[has_paths]) + noise,
        )

    def _keys(self, nodes: np.ndarray) -> np.ndarray:
        """Return RNG keys such that key + position is a counter independent of the other texts."""
        sample_keys = _splitmix64(
            _splitmix64(self.seeds[nodes["text"]]) + nodes["sample"].astype(np.uint64)
        )
        return sample_keys - self.lattice.offsets[nodes["text"]].view(np.uint64)


def _argmax_by_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score in each group, ordered by group."""
    order = np.lexsort((-scores, groups))
    return order[np.diff(groups[order], prepend=-1) > 0]


def _descend(
    lattice: Lattice,
    path: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Extend ``path`` in place to the end of each text, sampling edges by their probability.

    Units are independent, so they all advance in one vectorised step. The last few may be very
    long; for those, sample an edge at every remaining byte and then follow the sampled edges.
    """
    unfinished = starts < ends
    starts, ends, keys = starts[unfinished], ends[unfinished], keys[unfinished]
    next_units = np.searchsorted(lattice.unit_starts, starts, "right")
    counts = np.searchsorted(lattice.unit_starts, ends) - next_units
    units = concat_ranges(next_units, counts)
    positions = np.concatenate([starts, lattice.unit_starts[units]])
    nodes = np.concatenate([lattice.node_at(starts), lattice.unit_nodes[units]])
    keys = np.concatenate([keys, np.repeat(keys, counts)])

    while len(nodes) > _FEW_UNITS:
        path[positions] = edges = _sample_edges(
            lattice, nodes, keys + positions.view(np.uint64)
        )
        lengths = lattice.length.take(edges)
        positions, nodes = positions + lengths, nodes + lengths
        active = np.flatnonzero(lattice.longest.take(nodes) >= 0)
        positions, nodes, keys = (a.take(active) for a in (positions, nodes, keys))

    unit_bounds = np.append(lattice.unit_starts, lattice.offsets[-1])
    remaining = (
        unit_bounds[np.searchsorted(unit_bounds, positions, "right")] - positions
    )
    positions, nodes, keys = (
        concat_ranges(positions, remaining),
        concat_ranges(nodes, remaining),
        np.repeat(keys, remaining),
    )
    edges = _sample_edges(lattice, nodes, keys + positions.view(np.uint64))
    token_starts = np.fromiter(_iter_token_starts(lattice.length.take(edges)), np.intp)
    path[positions.take(token_starts)] = edges.take(token_starts)


def _sample_edges(
    lattice: Lattice, nodes: np.ndarray, counters: np.ndarray
) -> np.ndarray:
    """Draw one outgoing edge per node using inverse transform sampling."""

    def get_probability(edges: np.ndarray) -> np.ndarray:
        return np.exp(lattice.log_probability.take(edges))

    edges = lattice.longest.take(nodes)
    residual = _uniform(_splitmix64(counters)) - get_probability(edges)
    pending = np.flatnonzero(residual > 0)
    while len(pending):
        shorter = lattice.shorter.take(edges.take(pending))
        pending = pending[shorter >= 0]
        shorter = shorter[shorter >= 0]
        edges[pending] = shorter
        residual[pending] = new_residual = residual.take(pending) - get_probability(
            shorter
        )
        pending = pending[new_residual > 0]
    return edges


def _iter_token_starts(lengths: np.ndarray) -> Iterator[int]:
    """Yield token start positions, beginning at 0 and advancing by the length at each one."""
    position, steps = 0, memoryview(lengths)
    while position < len(steps):
        yield position
        position += steps[position]


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each counter value."""
    state = (counters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    return state ^ state >> np.uint64(31)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2**52


def _gumbel(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(bits)))
