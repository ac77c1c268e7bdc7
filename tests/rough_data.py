"""Small synthetic input tables that cover edge cases and data quality problems."""

import random

from milepost import schema
from tests.support import line_of, position, record, stopped_reports

CLONED_VID = 2**40
HUGE_XWAY = 2**53 + 1
FIRST_S, LAST_S = -200, 1500

_VALID_LINE = "0,45,7,50,0,1,0,3,15840,-1,-1,-1,-1,-1,-1"

# Deliberately malformed synthetic lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "": "blank",
    "   ": "blank",
    "\t": "wrong_width",
    "%41": "wrong_width",
    "END_OF_FEED": "wrong_width",
    "0,45,7": "wrong_width",
    _VALID_LINE + ",": "wrong_width",
    _VALID_LINE * 2000: "wrong_width",
    f"{_VALID_LINE}\n{_VALID_LINE}": "wrong_width",
    ",".join(schema.RECORD_SCHEMA.names): "bad_number",
    "\ufeff" + _VALID_LINE: "bad_number",
    "45\t" + _VALID_LINE: "bad_number",
    _VALID_LINE + "\r": "bad_number",
    _VALID_LINE + "\n": "bad_number",
    _VALID_LINE.replace(",7,", f",{2**63},"): "bad_number",
    **{
        _VALID_LINE.replace(",50,", f",{speed},"): "bad_number"
        for speed in ("", " 50", '"50"', "50.0", "5e1", "+", "--5", "٥", "−5", 2**31)
    },
}
EDGE_CASE_LINES = [
    _VALID_LINE.replace(",50,", ",+050,"),
    _VALID_LINE.replace(",50,", f",{'0' * 30}50,"),
    _VALID_LINE.replace(",15840,", f",{-(2**31)},"),
    _VALID_LINE.replace(",7,", f",{2**63 - 1},"),
]


def tables(seed=7, flood=0):
    """Generate rows for all five input tables, adding ``flood`` copies of one report to the feed."""
    rng = random.Random(seed)
    reports = inject_faults(
        rng,
        _generate_congestion(rng)
        + _generate_accidents()
        + _generate_cloned_id_reports(rng)
        + _generate_requests(rng),
    )
    history = _generate_history(rng)
    return {
        "car_reports": reports + [position(CLONED_VID, 345, 3, speed=0)] * flood,
        "toll_history": history,
        "vehicle_accounts": [
            (vid, rng.choice([0, 12, 2**33]), rng.randrange(4), rng.choice([0, 8, 50]))
            for vid in [*range(0, 400, 3), CLONED_VID]
        ],
        "report_lines": _build_report_archive(rng, reports),
        "history_lines": _build_history_archive(history),
    }


def _generate_congestion(rng):
    """Generate two slow platoons, one per direction, close to the congestion thresholds."""
    rows = []
    for vid in range(260):
        direction = vid % 2
        time_s, miles = FIRST_S + rng.randrange(90), 0.0
        while time_s < 800:
            speed = rng.choice([0, 5, 20, 30, 40, 45, 50, 60, 70])
            seg = 99 - int(miles) if direction else int(miles)
            lane = rng.choice([0, 1, 1, 2, 2, 3, 3, 4])
            xway = HUGE_XWAY if direction else 0
            rows.append(
                position(vid, time_s, seg, speed, xway=xway, dir=direction, lane=lane)
            )
            step_s = rng.choice([30] * 30 + [0, 1, 31, 60, 120, 121])
            time_s += step_s
            miles += step_s / 200 * rng.uniform(0.8, 1.2)
    return rows


def _generate_accidents():
    """Generate an accident chain along one expressway and overlapping accidents on the other two."""
    rows = []
    for step in range(9):
        times = range(120 * step, 120 * step + 150, 30)
        for vid in (300 + 2 * step, 301 + 2 * step):
            rows += stopped_reports(vid, 60 - 3 * step, times, xway=1, dir=1)
    for vid, seg in [(330, 4), (331, 4), (332, 6), (333, 6)]:
        rows += stopped_reports(vid, seg, range(400, 560, 30))
        rows += stopped_reports(
            vid + 10, 101 - seg, range(10, 200, 30), xway=HUGE_XWAY, dir=1
        )
    return rows


def _generate_cloned_id_reports(rng):
    """Generate conflicting same-second positions for one vehicle ID, some of them out of range."""
    return [
        position(
            CLONED_VID,
            rng.randrange(FIRST_S, LAST_S, 17),
            rng.choice([-1, 0, 1, 2, 2, 3, 98, 255]),
            rng.choice([-1, 0, 30, 255]),
            xway=rng.choice([-1, 0, 0, HUGE_XWAY]),
            dir=rng.choice([0, 0, 1, 2]),
            lane=rng.choice([0, 1, 4, 7]),
        )
        for _ in range(500)
    ]


def _generate_requests(rng):
    return [
        record(
            rng.choice([2, 2, 3, 3, 4, 4, 1, 9]),
            rng.choice([rng.randrange(20), rng.randrange(420), CLONED_VID]),
            rng.randrange(FIRST_S, LAST_S),
            qid=rng.randrange(300),
            xway=rng.choice([0, 1, HUGE_XWAY]),
            day_no=rng.choice([0, 1, 2, 7, 8, 365]),
            s_init=rng.choice([-1, 0, 2, 60, 99]),
            s_end=rng.choice([0, 2, 5, 95, 99, 100]),
        )
        for _ in range(900)
    ]


def inject_faults(rng, rows):
    """Inject duplicates, arrival delays and null fields, and return the rows in arrival order."""
    output_rows = []
    for row in rows + rng.sample(rows, len(rows) // 20):
        delay = rng.choice(
            [0] * 12 + [1, 15, 29] + [30] * 8 + [-1, 31, rng.choice([-900, 900])]
        )
        row = {**row, "arrival_s": row["time_s"] + delay}
        if rng.random() < 0.05:
            row[rng.choice(schema.RECORD_SCHEMA.names[2:])] = None
        output_rows.append(row)
    return sorted(output_rows, key=lambda row: row["arrival_s"])


def _generate_history(rng):
    return [
        (
            rng.choice([None, CLONED_VID, 999, *range(20)]),
            rng.choice([None, -3, 0, 1, 2, 7, 8, 14, 15, 62, 63, 64, 69, 70]),
            rng.choice([None, 0, 0, 1, HUGE_XWAY]),
            rng.choice([None, -40, 0, 5, 5, 7, 2**31 - 1]),
        )
        for _ in range(2000)
    ]


def _build_report_archive(rng, reports):
    file_names = ["a.dat", "A.dat", "a.dat ", "007", "7", "_hub/ü=1%.dat"]
    lines = [(row["arrival_s"], line_of(row)) for row in reports]
    lines += [(50, text) for text in [*MALFORMED_LINES, *EDGE_CASE_LINES]]
    archive = [(rng.choice(file_names), *line) for line in lines]
    archive.append(("marked.dat", 50, "\ufeff" + _VALID_LINE))
    return [(line_id, *line) for line_id, line in enumerate(archive)]


def _build_history_archive(history):
    file_names = ["week.dat", "Week.dat", "1", "01", "upload.dat"]
    complete_lines = [",".join(map(str, row)) for row in history if None not in row]
    archive = [
        (file_names[n % len(file_names)], text) for n, text in enumerate(complete_lines)
    ]
    # Simulate corruption by adding one malformed line to each of three files.
    archive += [("Week.dat", ""), ("01", f"1,1,0,{2**31}"), ("upload.dat", "1,1,0,5 ")]
    return [(line_id, *line) for line_id, line in enumerate(archive)]
