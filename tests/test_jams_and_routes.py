"""Check tiled and sharded operators against unpartitioned reference implementations."""

import math
import random

import pytest

from milepost.operators import jams, routes
from tests.support import to_dataframe, values

SEGMENT_MINUTE_SCHEMA = (
    "window_end int, xway long, dir int, seg int, nov long, lav double, toll long"
)


def flood_fill(cells):
    """Yield the connected components of ``(window_end, seg)`` cells by breadth-first search."""
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for end, seg in component:
            neighbours = unvisited & {
                (end - 60, seg),
                (end + 60, seg),
                (end, seg - 1),
                (end, seg + 1),
            }
            unvisited -= neighbours
            component += neighbours
        yield component


@pytest.mark.parametrize("tile_s", [60, 200, 86_400])
def test_jam_clusters_match_flood_fill_for_any_tile_length(spark, tile_s):
    rng = random.Random(3)
    grid = [(end, seg) for end in range(-600, 2400, 60) for seg in range(-2, 30)]
    # At this density, jam clusters cross tile boundaries repeatedly in both directions.
    slow_cells = {cell for cell in grid if rng.random() < 0.58}
    rows = [
        (end, 0, 0, seg, 2, 39.9 if (end, seg) in slow_cells else 40.0, 0)
        for end, seg in grid
    ]

    result = jams.jam_clusters(
        to_dataframe(spark, rows, SEGMENT_MINUTE_SCHEMA), tile_s=tile_s
    )
    assert values(
        result, "first_window_end", "origin_seg", "last_window_end", "n_cells"
    ) == sorted((*min(jam), max(jam)[0], len(jam)) for jam in flood_fill(slow_cells))


def test_route_replay_matches_sequential_simulation_across_shards_and_periods(spark):
    rng = random.Random(4)
    # Journeys are bucketed into 100-hour periods, so start them on both sides of a boundary.
    boundary_s = 360_000
    conditions = {
        (end, direction, seg): (
            rng.choice([-1.0, 0.5, 7.9, 33.3, 80.0]),
            rng.randrange(9),
        )
        for end in range(boundary_s - 600, boundary_s + 12_000, 60)
        for direction in (0, 1)
        for seg in range(8)
        if rng.random() < 0.7
    }
    request_rows = [
        (
            boundary_s + rng.randrange(-600, 600),
            qid,
            0,
            rng.randrange(9),
            rng.randrange(9),
        )
        for qid in range(120)
    ]

    def simulate_route(start_s, start_seg, end_seg):
        time_s = start_s
        total_toll = 0
        step = 1 if end_seg >= start_seg else -1
        for seg in range(start_seg, end_seg + step, step):
            lav, toll = conditions.get(
                (time_s // 60 * 60 + 60, int(step < 0), seg), (60, 0)
            )
            time_s = time_s + math.ceil(3600 / max(1, math.floor(lav)))
            total_toll = total_toll + toll
        return time_s - start_s, total_toll

    tolls = [
        (end, 0, direction, seg, 1, *price)
        for (end, direction, seg), price in conditions.items()
    ]
    requests = to_dataframe(
        spark, request_rows, "time_s int, qid long, xway long, s_init int, s_end int"
    )
    result = routes.replay_routes(
        requests, to_dataframe(spark, tolls, SEGMENT_MINUTE_SCHEMA), shard_size=7
    )
    assert values(result, "qid", "travel_s", "route_toll") == [
        (qid, *simulate_route(start_s, start_seg, end_seg))
        for start_s, qid, _, start_seg, end_seg in request_rows
    ]
