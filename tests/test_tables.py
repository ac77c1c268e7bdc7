"""Tests that table merges are idempotent when rerun or retried after a failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milepost import Rules, schema
from milepost.jobs import closing, loading, settlement
from milepost.sources import storage, tables
from milepost.sources.versions import KeyedTable, NumberedFolders
from tests.support import to_dataframe, position, congestion_reports, values

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=2
    )


def test_upserts_match_reference_dict_across_snapshots(spark, table, tmp_path):
    expected_states = [{}]
    for version in range(6):
        changes = {version % 3: f"v{version}", 10 + version: "new"}
        assert table.upsert(
            to_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA), version
        )
        expected_states.append({**expected_states[-1], **changes})
    assert (tmp_path / "snapshots/version=3").is_dir()
    for version, state in enumerate(expected_states):
        assert values(table.read(before=version)) == sorted(state.items())


def test_small_changes_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        max_change_sets=1,
        keep_history=False,
    )
    table.upsert(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value"), 0
    )
    for version in range(1, 8):
        table.upsert(
            to_dataframe(spark, [(version % 3, f"v{version}")], KEY_VALUE_SCHEMA),
            version,
        )
    assert sorted(str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")) == [
        *(f"changes/version={version}" for version in (5, 6, 7)),
        *(f"folded/version={version}" for version in (4, 6)),
        "snapshots/version=0",
    ]
    assert values(table.read().filter("key < 3"), "value") == ["v5", "v6", "v7"]
    assert values(table.read(before=6).filter("key < 3"), "value") == ["v3", "v4", "v5"]
    assert table.read().count() == 20_000


def test_cleanup_deletes_only_folders_written_by_current_process(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path), disposable=True)
    spark.range(1).write.parquet(folders.folder(0))
    for version in range(3):
        folders.append(spark.range(1), version)
    folders.discard_all_but({2})
    assert list(folders.newest_first()) == [2, 0]


def test_upsert_skips_committed_version_and_rejects_older_version(spark, table):
    table.upsert(to_dataframe(spark, [(1, "first")], KEY_VALUE_SCHEMA), 5)
    retry_df = to_dataframe(spark, [(1, "again")], KEY_VALUE_SCHEMA)
    assert not table.upsert(retry_df, 5)
    with pytest.raises(ValueError, match="older"):
        table.upsert(retry_df, 4)
    assert values(table.read()) == [(1, "first")]


def test_uncommitted_write_is_ignored_and_overwritten_on_retry(spark, table, tmp_path):
    table.upsert(to_dataframe(spark, [(1, "first")], KEY_VALUE_SCHEMA), 0)
    writer = to_dataframe(spark, [(2, "half written")], KEY_VALUE_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "changes/version=1")
    )
    assert values(table.read()) == [(1, "first")]
    table.upsert(to_dataframe(spark, [(3, "retried")], KEY_VALUE_SCHEMA), 1)
    assert values(table.read()) == [(1, "first"), (3, "retried")]


def test_billing_is_idempotent_and_carries_state_to_next_run(spark, tmp_path):
    accounts = closing.Accounts(spark, str(tmp_path))
    opening_df = to_dataframe(
        spark, [(1, 100, 4, 8), (2, 5, 4, 8), (3, 5, 4, 8)], schema.ACCOUNT_SCHEMA
    )
    first_run = to_dataframe(
        spark, [position(1, 30, 5, 10), position(2, 30, 4), position(4, 30, 9)]
    )
    for _ in range(2):
        accounts.open(opening_df)
        accounts.bill(first_run, 1, Rules(nov_limit=0))
        assert values(accounts.read()) == [
            (1, 108, 5, 2, "continued"),
            (2, 5, 4, 8, "continued"),
            (3, 5, 4, 8, "saved"),
            (4, 0, 9, 0, "new"),
        ]
    accounts.bill(to_dataframe(spark, [position(1, 30, 6)]), 2)
    assert values(accounts.read(), "balance") == [0, 5, 5, 110]


def test_daily_settlement_holds_charges_for_cloned_ids_and_is_idempotent(
    spark, tmp_path
):
    opening_df = to_dataframe(
        spark, [(1, 100, 4, 8), (2, 50, 4, 8), (3, 7, 0, 2)], schema.ACCOUNT_SCHEMA
    )
    conflicting_report = position(1, 30, 70, delay=5)
    invalid_report = position(1, 150, 7, lane=9)
    rows = [
        *(
            position(1, 30, 5, 10),
            conflicting_report,
            position(1, 90, 6, delay=900),
            invalid_report,
        ),
        *(position(2, 30, 20), position(2, 60, 23)),
        position(4, 0, 40),
    ]
    records = to_dataframe(spark, rows)
    for _ in range(2):
        settled_df = settlement.settle_day(
            records, opening_df, str(tmp_path), Rules(nov_limit=0)
        )
        assert values(settled_df) == [
            (1, 100, 10, False, 110),
            (2, 50, 8, True, 50),
            (3, 7, 0, False, 7),
            (4, 0, 0, False, 0),
        ]
    ledger, quarantine = (
        spark.read.parquet(str(tmp_path / name)) for name in ("ledger", "quarantine")
    )
    assert values(ledger, "vid", "charge", "held") == [
        (1, 2, False),
        (1, 8, False),
        (2, 8, True),
    ]
    assert values(quarantine, "time_s", "reason") == [(150, "out_of_range")]


def test_close_day_writes_only_that_day(spark, tmp_path):
    totals = closing.DailyTotals(spark, str(tmp_path))
    totals.open(
        to_dataframe(
            spark, [(1, 0, 0, 99), (1, 1, 0, 7), (2, 0, 0, 3)], schema.HISTORY_SCHEMA
        )
    )
    charges = [(1, 0, 2), (1, 0, 8), (1, 5, 2), (2, 0, 0)]
    for _ in range(2):
        totals.close_day(
            to_dataframe(spark, charges, "vid long, quote_xway long, charge long")
        )
        assert values(totals.read()) == [
            (1, 0, 0, 10, "replaced"),
            (1, 0, 5, 2, "inserted"),
            (1, 1, 0, 7, "kept"),
            (2, 0, 0, 3, "kept"),
        ]
    assert values(spark.read.parquet(str(tmp_path / "changes")), "day_no") == [0, 0]


def test_restatement_upserts_only_affected_tolls(spark, tmp_path):
    records = to_dataframe(
        spark,
        [*congestion_reports(50, 0, 5), position(1, 0, 5, delay=31), position(2, 0, 6)],
    )
    published_tolls = closing.PublishedTolls(spark, str(tmp_path))
    for _ in range(2):
        published_tolls.open(records)
        published_tolls.restate(records)
        assert values(
            published_tolls.read(), "seg", "live_nov", "live_toll", "nov", "toll"
        ) == [
            (5, 50, 0, 51, 2),
            (6, 1, 0, 1, 0),
        ]
    assert values(spark.read.parquet(str(tmp_path / "changes")), "seg") == [5]


def test_union_of_valid_and_quarantined_records_equals_input(
    spark, rough_dir, tmp_path
):
    records = tables.car_reports(spark, rough_dir)
    quarantined_df = loading.validate_feed(
        records, str(tmp_path / "clean"), str(tmp_path / "failed")
    )
    valid_df = spark.read.parquet(str(tmp_path / "clean"))
    assert quarantined_df.filter(F.col("reason").isNull()).isEmpty()
    assert values(valid_df.unionByName(quarantined_df.drop("reason"))) == values(
        records
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        Path(storage.scratch_path(spark, "work")) for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
