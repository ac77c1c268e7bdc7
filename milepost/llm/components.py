"""Connected components of a graph with 64-bit node ids, with no limit on component size.

Each task first contracts its own edges locally. The remaining graph is resolved by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014).
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.joins import salted_join
from milepost.sources import storage

EDGE_SCHEMA = "node long, parent long"
MAX_EDGES_IN_MEMORY = 1_000_000


def find_connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots get no row.

    ``edges`` and the result have the columns ``node, parent``. Each iteration is materialized as a
    table in ``work_dir``, and the result is backed by the last one.
    """
    for step in count():
        contracted = edges.distinct().mapInArrow(_contract_batches, EDGE_SCHEMA)
        edges = storage.save(contracted, f"{work_dir}/links-{step}")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(
            storage.save(_large_star(edges), f"{work_dir}/raised-{step}")
        )


def contract_edges(edge_chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edge arrays of shape (2, n) into stars with the same connectivity."""
    buffer, n_buffered = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered > MAX_EDGES_IN_MEMORY:
            buffer = [_local_union_find(np.hstack(buffer))]
            n_buffered = buffer[0].shape[1]
            if n_buffered > MAX_EDGES_IN_MEMORY // 2:
                yield _to_record_batch(buffer.pop())
                n_buffered = 0
    if n_buffered:
        yield _to_record_batch(_local_union_find(np.hstack(buffer)))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(edges), ["node", "parent"])


def _local_union_find(edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: hook larger roots onto smaller ones, then compress paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.array([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("hub", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    violations = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
        .filter("degree > 1 AND least < hub")
    )
    return violations.count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = salted_join(edges, min_parents, "parent", F.col("node"), "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    other_parents = salted_join(edges, min_parents, "node", F.col("parent")).filter(
        "parent != least"
    )
    return (
        other_parents.select("parent", "least")
        .union(min_parents)
        .toDF("node", "parent")
    )
