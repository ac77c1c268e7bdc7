"""An exact self-join of 64-bit fingerprints by Hamming distance: index, probe and verify."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import concat_ranges, slice_by_size
from milepost.llm.components import EDGE_SCHEMA, contract_edges
from milepost.llm.joins import broadcast_or_salted_join
from milepost.llm.pigeonhole import BitPositions, SearchPlan
from milepost.sources import storage

ROWS_PER_TILE = 1024

_ENTRIES_PER_TASK = 10_000_000
_ENTRY_BATCH_SIZE = 200_000
_PAIR_BATCH_SIZE = 500_000
# An odd multiplier that separates the bucket IDs of different bit partitions.
_PARTITION_STRIDE = 0x9E3779B97F4A7C15


def build_similarity_edges(
    fingerprints: DataFrame,
    plan: SearchPlan,
    work_dir: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return ``node, parent`` edges with the connectivity of all pairs within the plan's distance.

    Each fingerprint is indexed in one bucket per bit partition and probes the buckets within its
    own thresholds. Tasks verify the candidates and keep only a spanning forest of the matches, so
    the edge count is linear in the size of a near-duplicate cluster. An intermediate table is
    written to ``work_dir``.
    """
    sc = fingerprints.sparkSession.sparkContext
    broadcast_plan = sc.broadcast(tuple(plan))
    max_distance = plan.max_distance
    # Spark sizes tasks by input bytes, but these tasks expand their input by up to 500x.
    n_tasks = 1 + int(plan.n_fingerprints * plan.usual_probes() / _ENTRIES_PER_TASK)
    n_tasks = max(n_tasks, sc.defaultParallelism)
    entries = fingerprints.repartition(n_tasks, *fingerprints.columns).mapInArrow(
        lambda batches: _generate_entries(batches, SearchPlan(*broadcast_plan.value)),
        "bucket long, probing boolean, fingerprint long",
    )
    return (
        _tile_skewed_buckets(entries, work_dir, rows_per_tile)
        .repartition("tile")
        # Sort on all columns so that a retried task emits the same spanning forest.
        .sortWithinPartitions("tile", "probing", "fingerprint")
        .mapInArrow(
            lambda batches: contract_edges(_verify_candidates(batches, max_distance)),
            EDGE_SCHEMA,
        )
    )


def _generate_entries(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries and probes for each fingerprint."""
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        for partition_idx, threshold in enumerate(plan.thresholds(fingerprints)):
            bits = plan.partitions[partition_idx]
            yield from _entries_at_distance(
                fingerprints, partition_idx, bits, 0, probing=False
            )
            for distance in range(threshold.max(initial=-1) + 1):
                eligible = fingerprints[threshold >= distance]
                yield from _entries_at_distance(
                    eligible, partition_idx, bits, distance, probing=True
                )


def _entries_at_distance(
    fingerprints: np.ndarray,
    partition_idx: int,
    bits: BitPositions,
    distance: int,
    probing: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield an entry per bucket that differs from a fingerprint in ``distance`` of the ``bits``."""
    masks = [1 << bit for bit in bits]
    flip_masks = np.array(
        [sum(subset) for subset in combinations(masks, distance)], np.uint64
    )
    bucket_offset = np.uint64(partition_idx * _PARTITION_STRIDE % 2**64)
    for chunk in slice_by_size(
        np.full(len(fingerprints), len(flip_masks)), _ENTRY_BATCH_SIZE
    ):
        keys = fingerprints[chunk].view(np.uint64) & np.uint64(sum(masks))
        buckets = ((keys[:, None] ^ flip_masks) + bucket_offset).ravel().view(np.int64)
        yield pa.record_batch(
            [
                buckets,
                np.full(len(buckets), probing),
                np.repeat(fingerprints[chunk], len(flip_masks)),
            ],
            ["bucket", "probing", "fingerprint"],
        )


def _tile_skewed_buckets(
    entries: DataFrame, work_dir: str, rows_per_tile: int
) -> DataFrame:
    """Split skewed buckets into a grid of tiles, with each probe/index pair in exactly one tile."""
    probing = F.col("probing")
    grid_sizes = entries.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if(probing) / rows_per_tile), F.lit(1)).alias(
            "across"
        ),
        F.greatest(F.ceil(F.count_if(~probing) / rows_per_tile), F.lit(1)).alias(
            "down"
        ),
    )
    skewed_buckets = storage.save(
        grid_sizes.filter("across > 1 OR down > 1"), f"{work_dir}/crowded-buckets"
    )
    entries = broadcast_or_salted_join(
        entries,
        skewed_buckets,
        "bucket",
        F.col("fingerprint"),
        skewed_buckets.count(),
        "left",
    )

    n_probe_salts = F.ifnull("across", F.lit(1))
    n_index_salts = F.ifnull("down", F.lit(1))
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(probing, n_probe_salts).otherwise(n_index_salts),
    )
    replica_salt = F.explode(
        F.sequence(
            F.lit(0), F.when(probing, n_index_salts).otherwise(n_probe_salts) - 1
        )
    )
    tile = F.when(probing, F.xxhash64("bucket", "own", "other")).otherwise(
        F.xxhash64("bucket", "other", "own")
    )
    return (
        entries.withColumn("own", salt)
        .withColumn("other", replica_salt)
        .select(tile.alias("tile"), "probing", "fingerprint")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs within ``max_distance``.

    Rows must be sorted by tile, with index entries before probes. Every match is found in both
    directions, so only pairs whose probe is the larger fingerprint are kept.
    """
    index_tiles = index_values = np.empty(0, np.int64)
    for batch in batches:
        tiles, probing, values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        carry_over = np.isin(index_tiles, tiles[:1])
        index_tiles = np.concatenate([index_tiles[carry_over], tiles[~probing]])
        index_values = np.concatenate([index_values[carry_over], values[~probing]])

        probes = values[probing]
        starts = np.searchsorted(index_tiles, tiles[probing], "left")
        counts = np.searchsorted(index_tiles, tiles[probing], "right") - starts
        for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
            queries = np.repeat(probes[chunk], counts[chunk])
            candidates = index_values[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            )
            is_match &= candidates < queries
            yield np.array([queries[is_match], candidates[is_match]])
