"""CLI tests for the jobs that process plain text files."""

import os
import re

import pytest

from milepost import cli, schema
from milepost.jobs import answering
from milepost.operators import answers, parsing
from milepost.sources import storage, text
from tests.rough_data import MALFORMED_LINES, EDGE_CASE_LINES
from tests.support import (
    to_dataframe,
    line_of,
    position,
    record,
    stopped_reports,
    values,
)

RUN_START = 1_700_000_000
REPORTS = [
    *stopped_reports(1, 10),
    *stopped_reports(2, 10),
    position(3, 45, 20, speed=30),
    position(3, 105, 21, speed=35),
    record(schema.BALANCE_REQUEST, 3, 105, qid=71),
    record(schema.EXPENDITURE_REQUEST, 3, 106, qid=72, xway=0, day_no=2),
]
# E is a placeholder for the emit time. With --nov-limit=0, one slow vehicle yields a toll of 2.
ANSWERS = [
    "0,1,30,E,0.0,8",
    "0,2,30,E,0.0,8",
    "0,3,105,E,35.0,2",
    "0,3,45,E,30.0,2",
    "1,90,E,10",
    "1,90,E,10",
    "2,105,E,-1,71,2",
    "3,106,E,72,12",
]


@pytest.fixture
def run(spark, tmp_path):
    """Write report and history files and return a CLI runner that resolves paths in tmp_path."""
    (tmp_path / "reports").mkdir()
    (tmp_path / "history").mkdir()
    # "broken" is a deliberately malformed line.
    (tmp_path / "reports/first.dat").write_text(
        "\n".join([*map(line_of, REPORTS), "broken"])
    )
    (tmp_path / "history/good.dat").write_bytes(b"3,2,0,5\r\n3,2,0,7\r\n")
    (tmp_path / "history/damaged.dat").write_text("3,2,0,1000\nbroken\n")

    def run_command(*args, **paths):
        cli.main(
            [
                *args,
                *[f"--{option}={tmp_path / path}" for option, path in paths.items()],
            ]
        )

    return run_command


def mask_emit_times(lines):
    pattern = re.compile(r"^(0,\d+,\d+|[123],\d+),\d{1,3},")
    return sorted(pattern.sub(r"\1,E,", line) for line in lines)


def read_output_lines(output_dir):
    return [
        line
        for part in output_dir.rglob("part-*")
        for line in part.read_text().splitlines()
    ]


def read_parquet_table(spark, path):
    return spark.read.parquet(str(path))


def test_replay_writes_prints_and_overwrites_answer_lines(spark, run, tmp_path, capsys):
    paths = {"input": "reports", "history": "history", "output": "out"}
    run("replay", **paths)
    assert capsys.readouterr().out == ""

    run("replay", "--nov-limit=0", "--single-file", "--print", **paths)
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert mask_emit_times(read_output_lines(tmp_path / "out")) == ANSWERS
    assert mask_emit_times(capsys.readouterr().out.splitlines()) == ANSWERS
    for table, file_name in [("reports", "first.dat"), ("history", "damaged.dat")]:
        rejects = read_parquet_table(spark, tmp_path / "out-rejects" / table)
        assert values(rejects) == [(file_name, "broken", "wrong_width")]


def test_live_job_processes_or_rejects_every_unstamped_line(
    spark, run, tmp_path, capsys
):
    def write_input_file(name, arrival_s, *lines):
        if lines:
            (tmp_path / "reports" / name).write_text("\n".join(lines))
        os.utime(
            tmp_path / "reports" / name, (RUN_START + arrival_s, RUN_START + arrival_s)
        )

    def run_catch_up():
        options = (
            f"--run-start={RUN_START}",
            "--partitions=2",
            "--nov-limit=0",
            "--print",
        )
        run(
            "live",
            "--catch-up",
            *options,
            input="reports",
            history="history",
            output="out",
        )
        return mask_emit_times(read_output_lines(tmp_path / "out"))

    def get_lines_between(first_s, last_s):
        return [line_of(row) for row in REPORTS if first_s <= row["time_s"] <= last_s]

    early_line = line_of(position(9, 3630, 5))
    late_line = line_of(position(9, 29, 5))
    travel_time_line = line_of(record(schema.TRAVEL_TIME_REQUEST, 9, 60))
    write_input_file(
        "first.dat", 30, *get_lines_between(0, 30), early_line, "END_OF_FEED"
    )
    write_input_file(
        "second.dat",
        60,
        *get_lines_between(31, 60),
        late_line,
        f"45\t{late_line}",
        travel_time_line,
    )
    assert run_catch_up() == []
    write_input_file("third.dat", 110, *get_lines_between(61, 110))
    assert run_catch_up() == [
        "0,1,30,E,0.0,8",
        "0,2,30,E,0.0,8",
        "0,3,45,E,30.0,2",
        "3,106,E,72,12",
    ]
    write_input_file("end.mark", 111, "END_OF_FEED")
    assert run_catch_up() == ANSWERS
    write_input_file("afterwards.dat", 112, line_of(position(9, 112, 5)))
    assert run_catch_up() == ANSWERS

    assert mask_emit_times(capsys.readouterr().out.splitlines()) == ANSWERS
    rejects = read_parquet_table(spark, tmp_path / "out-rejects/reports")
    assert values(rejects, "file_name", "fault", "line_text") == [
        ("afterwards.dat", "overtaken", line_of(position(9, 112, 5))),
        ("first.dat", "early", early_line),
        ("first.dat", "wrong_width", "END_OF_FEED"),
        ("second.dat", "bad_number", f"45\t{late_line}"),
        ("second.dat", "late", late_line),
        ("second.dat", "not_answered", travel_time_line),
    ]


def test_no_data_loss_when_hubs_arrive_in_separate_batches(spark, run, tmp_path):
    def run_catch_up():
        paths = {"input": "hubs", "history": "history", "output": "out"}
        run("live", "--catch-up", "--stamped", "--nov-limit=0", **paths)
        return mask_emit_times(read_output_lines(tmp_path / "out"))

    (tmp_path / "hubs").mkdir()
    for hub in range(4):
        lines = [f"{row['arrival_s']}\t{line_of(row)}" for row in REPORTS[hub::4]]
        late_line = f"899 hub+{hub}.dat\t{line_of(position(9, 0, 5))}"
        (tmp_path / f"hubs/part-{hub}").write_text("\n".join([*lines, late_line]))
        assert run_catch_up() == (["3,106,E,72,12"] if hub == 3 else [])
    (tmp_path / "hubs/quarter.mark").write_text("900")
    assert run_catch_up() == ANSWERS
    rejects = read_parquet_table(spark, tmp_path / "out-rejects/reports")
    assert values(rejects, "file_name", "fault") == [
        (f"hub {n}.dat", "late") for n in range(4)
    ]


def test_loads_files_with_same_name_from_different_directories(spark, run, tmp_path):
    for directory, n_rows in (("a", 5), ("b", 2)):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "hub.dat").write_text(
            "\n".join(map(line_of, REPORTS[:n_rows]))
        )
        run("load-reports", input=directory, output="table", rejects="quarantine")
    assert read_parquet_table(spark, tmp_path / "table").count() == 7


def test_load_reports_is_incremental_and_idempotent(spark, run, tmp_path):
    (tmp_path / "second.dat").write_text(f"{line_of(REPORTS[0])}\n\n")
    for input_path in ("reports", "second.dat", "reports"):
        run("load-reports", input=input_path, output="table", rejects="quarantine")
    assert read_parquet_table(spark, tmp_path / "table").count() == len(REPORTS) + 1
    assert values(
        read_parquet_table(spark, tmp_path / "quarantine"), "file_name", "line_text"
    ) == [
        ("first.dat", "broken"),
        ("second.dat", ""),
    ]


def test_rejects_entire_history_file_with_malformed_line(spark, run, tmp_path):
    run("load-history", input="history", output="totals", rejects="refused")
    assert values(read_parquet_table(spark, tmp_path / "totals")) == [(3, 2, 0, 2, 12)]


def test_statistics_are_written_as_headerless_csv(run, tmp_path):
    run("statistics", input="reports", output="out")
    expected_counts = ["120,0,0,10,2", "120,0,0,21,1", "60,0,0,10,2", "60,0,0,20,1"]
    assert sorted(read_output_lines(tmp_path / "out/counts")) == expected_counts
    assert "300,0,0,20,30.0" in read_output_lines(tmp_path / "out/velocities")


@pytest.mark.parametrize("target", ["history", "history/good.dat"])
def test_write_lines_refuses_to_overwrite_non_output_paths(
    spark, run, tmp_path, target
):
    with pytest.raises(ValueError, match="something other than"):
        text.write_lines(
            to_dataframe(spark, [("line",)], "line_text string"), str(tmp_path / target)
        )
    assert (tmp_path / "history/good.dat").is_file()


def test_named_query_writes_result_to_parquet(spark, run, rough_dir, tmp_path):
    run("query", "accidents", input=rough_dir, output="out")
    assert min(values(read_parquet_table(spark, tmp_path / "out"), "n_stopped")) == 2


def test_parse_lines_reports_first_matching_fault(spark):
    expected = {**MALFORMED_LINES, **dict.fromkeys(EDGE_CASE_LINES)}
    lines = to_dataframe(spark, [(line,) for line in expected], "line_text string")
    assert (
        dict(
            values(
                parsing.parse_lines(lines, schema.RECORD_SCHEMA), "line_text", "fault"
            )
        )
        == expected
    )


def test_unpacked_files_round_trip(spark):
    rows = [
        (name, line) for name in ("", "1", "01", "a/b=ü") for line in MALFORMED_LINES
    ]
    rows += [(f"alone-{n}", line) for n, line in enumerate(MALFORMED_LINES)]
    archive = to_dataframe(spark, rows, "file_name string, line_text string")
    with text.unpacked(archive) as unpacked_path:
        assert values(text.read_lines(spark, unpacked_path)) == sorted(rows)
    assert not storage.exists(spark, unpacked_path)


def test_stored_answers_have_emit_times_and_round_trip_nulls_through_text(
    spark, tmp_path
):
    request = to_dataframe(spark, [record(schema.BALANCE_REQUEST, None, 9, qid=None)])
    stored_answers = answering.write_answer_table(
        request, to_dataframe(spark, [], schema.HISTORY_SCHEMA), str(tmp_path / "t")
    )
    assert 0 <= stored_answers.first().emit < 600
    assert values(answers.from_lines(answers.to_lines(stored_answers))) == values(
        stored_answers
    )
