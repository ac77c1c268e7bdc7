"""Query planning for Hamming search using the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign each a threshold, where -1 skips the partition. If
the thresholds sum to ``max_distance - m + 1``, two fingerprints within ``max_distance`` are
within the threshold on at least one partition (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). This holds for any partitioning and threshold allocation, so the plan affects only
the cost of a search, never its result.
"""

from collections.abc import Iterator, Sequence
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100

BitPositions = Sequence[int]


class SearchPlan(NamedTuple):
    """Bit partitions and the statistics used to choose thresholds per fingerprint.

    Histograms cover slices of at most ``HISTOGRAM_BITS`` bits. ``shares[p][s][d, v]`` is the
    fraction of all fingerprints at Hamming distance d from the value v on slice s of
    partition p. The plan's size does not depend on the number of fingerprints.
    """

    max_distance: int
    n_fingerprints: int
    partitions: list[BitPositions]
    shares: list[list[np.ndarray]]

    @classmethod
    def of(
        cls, fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
    ) -> "SearchPlan":
        """Build a plan in two passes over a single-column DataFrame of distinct fingerprints."""
        pair_counts = _sum_over_batches(
            fingerprints, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
        )
        n = int(pair_counts[-1])
        n_partitions = n_partitions or choose_partition_count(n, max_distance)
        partitions = group_correlated_bits(
            pair_counts[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
            n,
            n_partitions,
        )

        slices = [
            bit_slice for bits in partitions for bit_slice in _split_bit_slices(bits)
        ]
        n_bins = len(slices) << HISTOGRAM_BITS
        counts = _sum_over_batches(
            fingerprints, lambda values: _histograms(values, slices), n_bins
        )
        histograms = iter(counts.reshape(len(slices), -1) / max(n, 1))
        shares = [
            [
                _counts_by_distance(next(histograms), len(bit_slice), max_distance)
                for bit_slice in _split_bit_slices(bits)
            ]
            for bits in partitions
        ]
        return cls(max_distance, n, partitions, shares)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds, with shape ``(n_partitions, n_queries)``."""
        costs = [
            self.candidates(partition, fingerprints)
            + PROBE_COST * _hamming_ball_sizes(len(bits), self.max_distance)[:, None]
            for partition, bits in enumerate(self.partitions)
        ]
        return allocate_thresholds(np.array(costs))

    def usual_probes(self) -> float:
        """Return the number of probes per fingerprint when there is no bucket skew."""
        return _even_split_probe_count(len(self.partitions), self.max_distance)

    def candidates(self, partition: int, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts by threshold (rows) and query, assuming independent slices."""
        distance_counts = np.zeros((self.max_distance + 1, len(fingerprints)))
        distance_counts[0] = self.n_fingerprints
        for bit_slice, table in zip(
            _split_bit_slices(self.partitions[partition]), self.shares[partition]
        ):
            fractions = table[:, _gather_bits(fingerprints, bit_slice)]
            distance_counts = np.array(
                [
                    (distance_counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(len(fractions))
                ]
            )
        return distance_counts.cumsum(axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose thresholds by dynamic programming on ``costs[partition, threshold, query]``.

    A threshold t uses t + 1 units, and all ``max_distance + 1`` units must be allocated. The state
    is the minimum cost of allocating each number of units to the partitions processed so far.
    """
    n_partitions, n_units, n_queries = costs.shape
    min_cost = np.full((n_units + 1, n_queries), np.inf)
    min_cost[0] = 0
    best_units = np.zeros((n_partitions, n_units + 1, n_queries), np.int64)
    for partition, cost in enumerate(costs):
        cost_by_units = np.vstack([np.zeros(n_queries), cost])
        for units in range(n_units, 0, -1):
            total_costs = cost_by_units[: units + 1] + min_cost[units::-1]
            best_units[partition, units], min_cost[units] = total_costs.argmin(
                axis=0
            ), total_costs.min(axis=0)

    allocation = np.empty((n_partitions, n_queries), np.int64)
    remaining_units = np.full(n_queries, n_units)
    for partition in reversed(range(n_partitions)):
        allocation[partition] = best_units[
            partition, remaining_units, np.arange(n_queries)
        ]
        remaining_units -= allocation[partition]
    return allocation - 1


def group_correlated_bits(
    pair_counts: np.ndarray, n: int, n_partitions: int
) -> list[BitPositions]:
    """Build evenly sized partitions by greedily adding the bit most correlated with their members.

    This concentrates skew in a few partitions, which queries that hit a hot bucket can skip.
    ``pair_counts[i, j]`` counts fingerprints with both bits set. Constant bits are grouped together.
    """
    bit_means = np.diag(pair_counts) / max(n, 1)
    stddevs = np.sqrt(bit_means * (1 - bit_means))
    covariance = pair_counts / max(n, 1) - np.outer(bit_means, bit_means)
    correlation = np.abs(covariance) / np.maximum(np.outer(stddevs, stddevs), 1e-12)
    correlation[np.outer(stddevs == 0, stddevs == 0)] = 1
    np.fill_diagonal(correlation, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(n_partitions, 0, -1):
        bits = []
        for _ in range(len(unassigned) // remaining):
            scores = (
                correlation[unassigned][:, bits].sum(axis=1)
                if bits
                else correlation[unassigned][:, unassigned].max(1)
            )
            bits.append(unassigned.pop(int(scores.argmax())))
        partitions.append(bits)
    return partitions


def choose_partition_count(n: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions for ``n`` uniformly distributed fingerprints.

    Wider partitions need more probes but yield fewer false positives, so they win as n grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        cost_per_probe = PROBE_COST + n / 2 ** (FINGERPRINT_BITS // n_partitions)
        return (
            PROBE_COST * n_partitions
            + _even_split_probe_count(n_partitions, max_distance) * cost_per_probe
        )

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _even_split_probe_count(n_partitions: int, max_distance: int) -> float:
    probes_by_threshold = _hamming_ball_sizes(
        FINGERPRINT_BITS // n_partitions, max_distance
    )
    units = map(len, np.array_split(np.arange(max_distance + 1), n_partitions))
    return sum(probes_by_threshold[n_units - 1] for n_units in units if n_units)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [comb(width, distance) for distance in range(max_distance + 1)], dtype=float
    )


def _split_bit_slices(bits: BitPositions) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // HISTOGRAM_BITS))


def _gather_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = unpack_bits(fingerprints).astype(float)
    return np.append(bits.T @ bits, len(bits)).astype(np.int64)


def _histograms(fingerprints: np.ndarray, slices: list[BitPositions]) -> np.ndarray:
    bin_indices = [
        _gather_bits(fingerprints, bits) + (i << HISTOGRAM_BITS)
        for i, bits in enumerate(slices)
    ]
    return np.bincount(
        np.concatenate(bin_indices), minlength=len(slices) << HISTOGRAM_BITS
    )


def _counts_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = histogram[: len(values)]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _sum_over_batches(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting count vectors of length ``size``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch.column(0).to_numpy())
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "n"])

    partial_counts = fingerprints.mapInArrow(aggregate_partition, "cell long, n long")
    sparse_totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals
