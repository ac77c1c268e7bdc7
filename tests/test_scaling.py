"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from milepost import schema
from milepost.jobs import loading
from milepost.operators import (
    accidents,
    billing,
    feed,
    history,
    joins,
    ordering,
    routes,
)
from milepost.operators.skew import HotKeys, detect_hot_key_condition
from milepost.plans import tolling, traffic
from milepost.sources import tables
from milepost.streaming.answering import AccountStateStore
from milepost.streaming.outlet import StreamSink
from milepost.streaming.settling import FinalizedBatch
from tests.rough_data import CLONED_VID, HUGE_XWAY
from tests.support import to_dataframe, values

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def eight_partitions(configure):
    """Use enough shuffle partitions to distinguish a salted key from a skewed one."""
    configure({"spark.sql.shuffle.partitions": "8"})


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, rough_dir, plan_of, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(traffic.number_of_vehicles(spark, rough_dir))
    assert "EqualTo(rec_type,0)" in plan
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(read_columns) == {"rec_type", *schema.POSITION_COLUMNS}


def test_billing_shuffles_by_vehicle_once_without_udfs(
    spark, rough_dir, plan_of, configure
):
    configure(NO_BROADCAST)
    plan = plan_of(tolling.running_balance(spark, rough_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert len(re.findall(r"Exchange hashpartitioning\(vid#\w+, \d+\)", plan)) == 1


@pytest.mark.parametrize(
    ("query", "n_scans", "n_scans_with_a_hot_id"),
    [
        (tolling.toll_notifications, 3, 2),
        (tolling.account_balance, 5, 4),
        (tolling.pricing_rule_comparison, 2, 4),
    ],
)
def test_prices_are_reused_across_plan_branches(
    spark,
    rough_dir,
    flooded_dir,
    plan_of,
    configure,
    query,
    n_scans,
    n_scans_with_a_hot_id,
):
    configure({**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})
    plans = [plan_of(query(spark, data_dir)) for data_dir in (rough_dir, flooded_dir)]
    assert [plan.count("car_reports.parquet") for plan in plans] == [
        n_scans,
        n_scans_with_a_hot_id,
    ]


def test_text_is_parsed_once_for_valid_and_rejected_records(spark, plan_of, tmp_path):
    (tmp_path / "history.dat").write_text("1,2,3,4\n1,2\n")
    with loading.parsed_files(
        spark, str(tmp_path), schema.HISTORY_SCHEMA
    ) as parsed_dfs:
        assert [df.count() for df in parsed_dfs] == [1, 1]
        assert not any(
            re.search("FileScan text|RLIKE", plan_of(df)) for df in parsed_dfs
        )


def test_streaming_billing_shuffles_only_accounts_in_batch(
    spark, plan_of, configure, tmp_path
):
    configure(NO_BROADCAST)
    store = AccountStateStore(
        spark, StreamSink(str(tmp_path / "output"), str(tmp_path))
    )
    for version, n_rows in enumerate((9000, 6000, 3000)):
        columns = (
            "id AS vid",
            f"{version} AS balance",
            "0 AS last_seg",
            "0 AS quoted_toll",
        )
        store.upsert(spark.range(n_rows).selectExpr(*columns), version)

    opening_df = store.before(
        FinalizedBatch(3, 0, spark.range(0, 12_000, 3000).toDF("vid"))
    )
    assert values(opening_df, "vid", "balance") == [(0, 2), (3000, 1), (6000, 0)]
    nodes = re.findall(
        r"BroadcastHashJoin.*LeftSemi|Exchange hash|FileScan", plan_of(opening_df)
    )
    scan_parents = [nodes[i - 1] for i, node in enumerate(nodes) if node == "FileScan"]
    assert scan_parents and all(node.startswith("Broadcast") for node in scan_parents)


def test_history_lookup_pushes_down_day_and_vehicle_filters(
    spark, rough_dir, plan_of, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    requests_df = to_dataframe(
        spark, [(5, 3, 0, None), (9, 2, 1, None)], schema.HISTORY_SCHEMA
    )
    key_filter = joins.KeyFilter(requests_df, schema.HISTORY_KEY)
    plan = plan_of(key_filter(tables.toll_history(spark, rough_dir)))
    assert "LessThanOrEqual(day_no,3)" in plan and "GreaterThanOrEqual(vid,5)" in plan


def test_hot_segment_filter_supports_many_segments(spark):
    hot_keys = HotKeys(
        segments=[(xway, 1, seg) for xway in range(30) for seg in range(0, 100, 2)]
    )
    segments_df = spark.range(8000).selectExpr(
        "id DIV 200 AS xway", "id % 2 AS dir", "id DIV 2 % 100 AS seg"
    )
    assert segments_df.where(hot_keys.is_hot_segment()).count() == 1500


def test_only_high_volume_keys_are_detected_as_hot(spark, rough_dir, flooded_dir):
    assert HotKeys.of(tables.car_reports(spark, rough_dir)) == ([], [])
    assert HotKeys.of(tables.car_reports(spark, flooded_dir)) == ([CLONED_VID], [])
    skewed_df = spark.range(4_500_000).selectExpr(
        "if(id % 3 = 1, NULL, id) AS vid",
        "-4 AS xway",
        "1 AS dir",
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 49 END AS seg",
    )
    assert HotKeys.of(skewed_df) == ([], [(-4, 1, 50)])


def test_skew_handling_preserves_results(spark, rough_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    records = tables.car_reports(spark, rough_dir)
    accounts = tables.vehicle_accounts(spark, rough_dir)
    positions = feed.positions(records)
    zones = accidents.accident_zones(positions)

    def collect_results(hot_keys):
        ledger = billing.ledger(records, accounts=accounts, hot=hot_keys)
        return values(ledger), values(
            accidents.build_alerts(positions, zones, hot=hot_keys)
        )

    hot_keys = HotKeys(
        [CLONED_VID, *range(200)], [(0, 0, 1), (0, 0, 3), (HUGE_XWAY, 1, 97)]
    )
    assert collect_results(hot_keys) == collect_results(HotKeys())


def test_salting_distributes_identical_rows_without_aqe(spark, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(6400, numPartitions=64).select(F.lit(7).alias("id"))
    joined_df = joins.salted_join(
        skewed_df, spark.range(10), ["id"], "inner", is_hot=F.col("id") == 7
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) <= 6400 / 4


def test_hot_vehicle_id_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    positions = spark.range(20_000).selectExpr(
        "7 AS vid",
        "id DIV 100 AS time_s",
        "0 AS xway",
        "0 AS dir",
        "id % 100 AS seg",
        "1 AS lane",
    )
    lagged_df = ordering.apply_in_travel_order(
        lambda order: order.with_previous(order.share_of(positions), {"before": "seg"}),
        HotKeys([7]),
    )
    partition_sizes = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("before").alias("n")
    )
    assert max(values(partition_sizes, "n")) < 20_000 / 4


def test_join_to_aggregate_uses_aqe_skew_join(spark, plan_of, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 0) AS key"
    )
    lookup_df = spark.range(60_000).groupBy((F.col("id") % 1000).alias("key")).count()
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("limit", "broadcasts"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, plan_of, configure, monkeypatch, limit, broadcasts
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    duplicated_keys = spark.range(95, 105).union(spark.range(95, 105))
    matched_df = joins.KeyFilter(duplicated_keys, ["id"])(spark.range(100))
    assert ("Broadcast" in plan_of(matched_df)) == broadcasts
    assert values(matched_df, "id") == [95, 96, 97, 98, 99]


@pytest.mark.parametrize(("limit", "broadcasts"), [(10, True), (9, False)])
def test_bins_are_broadcast_by_row_count_not_size_estimate(
    spark, plan_of, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    bins = spark.range(1).selectExpr("explode(sequence(95L, 104L)) AS id")
    matched_df = joins.binned_range_join(
        spark.range(100), bins, ["id"], is_hot=F.col("id") == 97
    )
    assert ("Broadcast" in plan_of(matched_df)) == broadcasts
    assert values(matched_df, "id") == [95, 96, 97, 98, 99]


def test_hot_key_condition_matches_across_int_and_long_types(spark):
    int_keys_df = spark.range(300_000).selectExpr(
        "int(if(id % 3 = 0, -7, id)) AS a", "2 AS b"
    )
    is_hot = detect_hot_key_condition(int_keys_df, ["a", "b"])
    long_keys_df = spark.range(-100, 100).selectExpr(
        "id AS a", "explode(array(1L, 2L)) AS b"
    )
    assert values(long_keys_df.where(is_hot)) == [(-7, 2)]
    assert detect_hot_key_condition(long_keys_df, ["a", "b"]) is None


@pytest.fixture
def insistent_requests(spark):
    """Return expenditure requests with 90% on one key, and totals for half the requested keys."""
    shared_columns = ("1 AS day_no", "0L AS xway")
    ids_df = spark.range(200_000, numPartitions=32)
    requests_df = ids_df.selectExpr("if(id % 10 = 0, id, 0) AS vid", *shared_columns)
    return requests_df, spark.range(0, 400_000, 20).selectExpr(
        "id AS vid", *shared_columns, "5L AS total_toll"
    )


def test_requests_for_few_keys_are_answered_without_a_shuffle(
    insistent_requests, plan_of, configure
):
    configure(NO_BROADCAST)
    answers_df = history.answer_expenditures(*insistent_requests)
    assert "Exchange hash" not in plan_of(answers_df)
    assert values(answers_df.groupBy("expenditure").count()) == [
        (0, 10_000),
        (5, 190_000),
    ]


def test_hot_request_key_is_salted_above_broadcast_limit(
    insistent_requests, configure, monkeypatch
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    answers_df = history.answer_expenditures(*insistent_requests)
    assert (
        max(values(answers_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 200_000 / 3
    )
    assert values(answers_df.groupBy("expenditure").count()) == [
        (0, 10_000),
        (5, 190_000),
    ]


def test_hot_route_is_distributed_across_partitions(spark, empty_dir, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    requests_df = spark.range(200_000, numPartitions=32).selectExpr(
        "int(id DIV 199999) AS time_s",
        "id AS qid",
        "0L AS xway",
        "1 AS s_init",
        "3 AS s_end",
    )
    answers_df = routes.replay_routes(
        requests_df, tolling.segment_tolls(spark, empty_dir)
    )
    partition_sizes = answers_df.groupBy(F.spark_partition_id(), "travel_s").count()
    travel_times, counts = zip(*values(partition_sizes, "travel_s", "count"))
    assert set(travel_times) == {180} and sum(counts) == 200_000
    assert max(counts) < 200_000 / 3


def test_ranking_applies_window_group_limit_before_shuffle(spark, rough_dir, plan_of):
    plan = plan_of(history.top_spenders(tables.toll_history(spark, rough_dir)))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
