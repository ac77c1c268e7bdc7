"""Synthetic traffic and toll history with known patterns for the models to learn.

Vehicle platoons reach a bottleneck, where larger platoons slow down more and have accidents.
Each vehicle follows one of three driving styles, and the history has lower volume on weekends.
Duplicate rows and null fields are then injected into the feed.
"""

import random

from tests.rough_data import inject_faults
from tests.support import position

BOTTLENECK_SEG = 6
# Cruising speed by preferred lane.
DRIVING_STYLE_MPH = {1: 50, 2: 65, 3: 80}


def generate_tables(seed=11):
    """Generate the feed and toll history rows, keyed by table name."""
    rng = random.Random(seed)
    reports = []
    for xway in range(2):
        for start_s in range(0, 10_000, 1000):
            reports += _generate_platoon(
                rng, xway, start_s, size=rng.choice([40, 130, 160])
            )
        for start_s in range(0, 10_000, 100):
            reports += _generate_trip(rng, xway, start_s, crawl_mph=None)
    return {
        "car_reports": inject_faults(rng, reports),
        "toll_history": _generate_history(rng),
    }


def _generate_platoon(rng, xway, start_s, size):
    rows = []
    for vehicle_index in range(size):
        crashes = vehicle_index in (100, 101, 102)
        rows += _generate_trip(
            rng,
            xway,
            start_s + 3 * vehicle_index,
            crawl_mph=1600 // size,
            crashes=crashes,
        )
    return rows


def _generate_trip(rng, xway, time_s, crawl_mph, crashes=False):
    vid = rng.getrandbits(48)
    lane = rng.choice(list(DRIVING_STYLE_MPH))
    miles = float(3 if crashes else rng.randrange(2, 6))
    last_seg = rng.randrange(7, 14)
    remaining_stopped_reports = 6 if crashes else 0
    rows = []
    while miles < last_seg:
        speed = DRIVING_STYLE_MPH[lane] + rng.randrange(-5, 6)
        if int(miles) == BOTTLENECK_SEG and crawl_mph:
            speed = 0 if remaining_stopped_reports > 0 else crawl_mph
            remaining_stopped_reports -= 1
        rows.append(position(vid, time_s, int(miles), speed, xway=xway, lane=lane))
        time_s, miles = time_s + 30, miles + speed / 120
    return [*rows, position(vid, time_s, last_seg, xway=xway, lane=4)]


def _generate_history(rng):
    return [
        (rng.choice([None, 1, 2]), day_no, xway, rng.choice([None, -2, 8]))
        for xway, volume in [(0, 200), (1, 30), (None, 5)]
        for day_no in [None, *range(71)]
        for _ in range(
            int(volume * rng.uniform(0.9, 1.1) * (0.3 if (day_no or 0) % 7 < 2 else 1))
        )
    ]
