"""Detect traffic jams as connected components over adjacent segments and minutes.

A cell is one slow segment in one minute, and a jam is a connected component of cells. Each road is
partitioned into time tiles, whose local components (``piece``) are labelled in parallel. Components
that meet at a tile boundary are then merged using only the boundary cells. Neither step grows with
a road's traffic volume, and the number of shuffles does not depend on a jam's extent.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions import tariff
from milepost.functions.packing import INT_RANGE, pack_sort_key
from milepost.rules import HOUR_S, MINUTE_S, STANDARD, Rules
from milepost.schema import ROAD, SEGMENT
from milepost.session import register_pickle_by_value
from milepost.sources import storage

register_pickle_by_value(__name__)


def jam_clusters(
    segment_minutes: DataFrame, rules: Rules = STANDARD, tile_s: int = 6 * HOUR_S
) -> DataFrame:
    """Return the origin, extent and size of each jam in the occupied ``segment_minutes``."""
    cells = segment_minutes.where(tariff.is_slow(rules)).select(
        *SEGMENT,
        "window_end",
        "nov",
        F.floor(F.col("window_end") / tile_s).alias("tile"),
    )
    # Tiles are small but compute-heavy. An explicit partition count prevents AQE coalescing.
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = (
        cells.repartition(n_partitions, *ROAD, "tile")
        .groupBy(*ROAD, "tile")
        .applyInPandas(_label_tile_components, f"{cells.schema.toDDL()}, piece long")
    )
    cells = storage.materialize(labelled, "jam-pieces")
    jam_ids = (
        _cross_tile_edges(cells, tile_s)
        .groupBy(*ROAD)
        .applyInPandas(_assign_jam_ids, "xway long, dir int, piece long, jam long")
    )
    return (
        cells.join(jam_ids, [*ROAD, "piece"], "left")
        .groupBy(*ROAD, F.coalesce("jam", "piece").alias("jam"))
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.min_by("seg", pack_sort_key("window_end", "seg")).alias("origin_seg"),
            F.max("window_end").alias("last_window_end"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            F.count("*").alias("n_cells"),
            F.sum("nov").alias("vehicle_minutes"),
        )
        .drop("jam")
    )


def _cross_tile_edges(cells: DataFrame, tile_s: int) -> DataFrame:
    """Return pairs of components that share a segment across a tile boundary."""
    starts_tile = F.pmod("window_end", F.lit(tile_s)) < MINUTE_S
    shifted_cells = cells.select(
        *SEGMENT,
        (F.col("window_end") + MINUTE_S).alias("window_end"),
        F.col("piece").alias("earlier_piece"),
    )
    edges = cells.where(starts_tile).join(
        shifted_cells.where(starts_tile), [*SEGMENT, "window_end"]
    )
    return edges.select(*ROAD, "piece", "earlier_piece")


def _label_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each cell with the smallest cell id in its connected component within the tile."""
    tile = tile.sort_values(["window_end", "seg"])
    nodes = tile["window_end"].to_numpy(np.int64) * INT_RANGE + tile["seg"].to_numpy(
        np.int64
    )
    sources = np.concatenate([nodes, nodes])
    neighbours = np.concatenate([nodes + 1, nodes + MINUTE_S * INT_RANGE])
    is_edge = np.isin(neighbours, nodes)
    return tile.assign(
        piece=_connected_components(nodes, sources[is_edge], neighbours[is_edge])
    )


def _assign_jam_ids(road: tuple, links: pd.DataFrame) -> pd.DataFrame:
    """Assign each linked component a jam id: the smallest component id connected to it."""
    later = links["piece"].to_numpy()
    earlier = links["earlier_piece"].to_numpy()
    component_ids = np.union1d(later, earlier)
    jam_ids = _connected_components(component_ids, later, earlier)
    return pd.DataFrame(
        {**dict(zip(ROAD, road)), "piece": component_ids, "jam": jam_ids}
    )


def _connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map the sorted ``nodes`` to their component's smallest node, given edges ``src``-``dst``."""
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        edge_roots = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, edge_roots[1], edge_roots[0])
        while (root[root] != root).any():
            root = root[root]
    return nodes[root]
