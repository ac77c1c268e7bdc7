"""Scalability tests: per-task memory and streaming workload stay small as data volume grows."""

import re

import pytest
from pyspark.sql import functions as F

from milepost import Rules, schema
from milepost.jobs.answering import answer
from milepost.operators import billing, history, joins, quality, segments, skew, tolls
from milepost.sources import tables
from milepost.streaming import answering, replay, upkeep
from milepost.streaming.inbox import RecordInbox
from milepost.streaming.outlet import StreamSink, await_queries
from milepost.streaming.settling import FinalizedBatch, for_each_finalized_batch
from tests.rough_data import CLONED_VID
from tests.support import to_dataframe, position, congestion_reports, record, values


@pytest.fixture
def steps_after_scans(capsys):
    """Return a helper that finds which plan nodes (Exchange or Aggregate) first follow the scans."""

    def get_node_types(df):
        capsys.readouterr()
        df.explain()
        nodes = re.findall("Exchange|Aggregate|FileScan", capsys.readouterr().out)
        return {nodes[i - 1] for i, node in enumerate(nodes) if node == "FileScan"} - {
            "FileScan"
        }

    return get_node_types


@pytest.fixture
def inbox(spark, tmp_path):
    return RecordInbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def outlet(tmp_path):
    return StreamSink(
        str(tmp_path / "output"), str(tmp_path / "state"), state_partitions=2
    )


def partition_row_counts(df):
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


@pytest.mark.parametrize(
    "operator",
    [
        quality.deduplicate_positions,
        quality.reporting_gaps,
        segments.segment_statistics,
        segments.vehicle_average_speed,
    ],
)
def test_operators_shuffle_before_aggregating(
    spark, rough_dir, steps_after_scans, operator
):
    positions = tables.positions(spark, rough_dir, "arrival_s")
    assert steps_after_scans(operator(positions)) == {"Exchange"}


def test_repartition_scales_with_row_count_and_balances_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(20_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 7, id) AS vid"
    )
    row_counts = partition_row_counts(
        skew.repartition_by_key(skewed_df, ["vid"], skew.HotKeys([7]))
    )
    assert (len(row_counts), sum(row_counts)) == (20, 20_000)
    assert max(row_counts) < 2500


@pytest.mark.parametrize("vehicles", [[], [CLONED_VID, *range(200)]])
def test_splitting_hot_segments_preserves_statistics(spark, rough_dir, vehicles):
    positions = tables.positions(spark, rough_dir)
    result = segments.segment_statistics(
        positions, skew.HotKeys(vehicles, [(0, 0, 1), (0, 0, 3)])
    )
    assert values(result) == values(
        segments.segment_statistics(positions, skew.NO_HOT_KEYS)
    )


def test_state_retains_only_sums_needed_by_later_windows(spark, inbox, outlet):
    minute_stats = []

    def collect_minute_stats(batch):
        minute_stats.extend(values(batch.minutes, "window_end", "nov", "lav"))

    for times in (range(0, 1201, 60), range(1260, 1501, 60)):
        inbox.deliver(
            to_dataframe(
                spark, [position(1, time_s, 5, time_s // 60) for time_s in times]
            )
        )
        await_queries(
            for_each_finalized_batch(inbox.stream(), outlet, collect_minute_stats)
        )
    stored_sums = spark.read.parquet(f"{outlet.state_path}/sums/batch=0")
    assert values(stored_sums, "time_s") == [900, 960, 1020, 1080, 1140]
    assert minute_stats == [
        (60 * n + 60, 1, (max(0, n - 4) + n) / 2) for n in range(24)
    ]


def test_single_partition_delivery_is_split_into_multiple_files(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr("milepost.streaming.inbox.ROWS_PER_FILE", 10)
    inbox.deliver(
        to_dataframe(spark, [position(vid, 0, 5) for vid in range(30)]).coalesce(1)
    )
    rows_per_file = spark.read.parquet(inbox.path).groupBy(F.input_file_name()).count()
    assert values(rows_per_file, "count") == [10, 10, 10]


def test_requests_are_extracted_from_input_only_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(qid):
        read_count.add(int(qid == 77))
        return qid

    request = record(schema.EXPENDITURE_REQUEST, 1, 31, qid=77, xway=0, day_no=2)
    rows = [
        position(1, 30, 5),
        request,
        {**request, "rec_type": schema.BALANCE_REQUEST},
    ]
    records = to_dataframe(spark, rows).withColumn(
        "day_no", (count_reads("qid") - 75).cast("int")
    )
    totals = to_dataframe(
        spark, [(1, 2, 0, 12)], "vid long, day_no int, xway long, total_toll long"
    )
    with answer(records, totals) as result:
        assert values(result.answers, "answer_type", "amount") == [
            (0, 0),
            (2, 0),
            (3, 12),
        ]
    assert read_count.value == 2


def test_replay_batches_stay_balanced_with_arrival_time_outlier(spark, inbox):
    delivered_counts = []

    def capture_row_count():
        delivered_counts.append(spark.read.parquet(inbox.path).count())
        return []

    rows = [
        *(position(1, time_s, 5) for time_s in range(99)),
        position(2, 0, 5, delay=90_000),
    ]
    replay.replay(to_dataframe(spark, rows), inbox, capture_row_count)
    assert delivered_counts[0] == 50


def test_live_job_uses_small_input_splits(spark, inbox, outlet):
    split_sizes = []

    def capture_split_size(batch_df, _):
        split_sizes.append(
            batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )

    inbox.deliver(to_dataframe(spark, [position(1, 0, 5)]))
    await_queries(outlet.for_each_batch(inbox.stream(), capture_split_size))
    assert split_sizes == ["12m"]


def test_live_balances_join_only_congested_minutes(spark, inbox, outlet, monkeypatch):
    joined_segments = []
    original_price_positions = tolls.price_positions

    def spy_price_positions(positions, prices, *args):
        joined_segments.extend(values(prices, "seg"))
        return original_price_positions(positions, prices, *args)

    monkeypatch.setattr(tolls, "price_positions", spy_price_positions)
    rows = [position(1, 30, 1, 10), position(1, 90, 2, 70), position(1, 150, 3, 70)]
    inbox.deliver(to_dataframe(spark, [*rows, record(schema.BALANCE_REQUEST, 1, 160)]))
    inbox.close()
    await_queries(answering.start_balances(inbox.stream(), outlet, Rules(nov_limit=0)))
    assert values(spark.read.parquet(outlet.output_path), "balance") == [2]
    assert joined_segments == [1]


def count_state_updates(query):
    await_queries(query)
    return sum(
        op.numRowsUpdated
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def test_deduplication_packs_many_records_into_few_state_rows(
    spark, inbox, outlet, tmp_path
):
    side_sink = StreamSink(str(tmp_path / "side"), str(tmp_path / "side-state"))
    for n_vehicles in (2000, 3000):
        rows = [
            *congestion_reports(n_vehicles, 7, 5, lane=None),
            *congestion_reports(n_vehicles, 7, 5, lane=0),
        ]
        inbox.deliver(to_dataframe(spark, rows * 2))
        clean_query, side_query = upkeep.start_cleaning(
            inbox.stream(), outlet, side_sink
        )
        await_queries(side_query)
        assert count_state_updates(clean_query) < 300
    assert values(spark.read.parquet(outlet.output_path), "vid", "lane") == [
        (vid, lane) for vid in range(1000, 4000) for lane in (None, 0)
    ]


@pytest.mark.parametrize("rules", [Rules(), Rules(prior_minute=True)])
def test_live_price_partitions_scale_with_batch_size(
    spark, inbox, outlet, monkeypatch, steps_after_scans, rules
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    captured_dfs = []
    inbox.deliver(to_dataframe(spark, [position(seg, 40, seg) for seg in range(100)]))
    inbox.close()
    await_queries(
        for_each_finalized_batch(
            inbox.stream(),
            outlet,
            lambda batch: captured_dfs.append(batch.minutes),
            rules,
        )
    )
    assert steps_after_scans(captured_dfs[0]) == {"Exchange"}
    row_counts = partition_row_counts(captured_dfs[0])
    assert (len(row_counts), sum(row_counts)) == (10, 100)


def test_live_notifications_shuffle_before_aggregating_price_inputs(
    spark, inbox, outlet, monkeypatch, steps_after_scans
):
    captured_dfs = []
    original_price_segments = tolls.price_segments

    def spy_price_segments(minute_stats, *args):
        captured_dfs.append(minute_stats)
        return original_price_segments(minute_stats, *args)

    monkeypatch.setattr(tolls, "price_segments", spy_price_segments)
    inbox.deliver(to_dataframe(spark, [position(1, 30, 1, 10), position(1, 90, 2, 70)]))
    inbox.close()
    await_queries(
        answering.start_notifications(inbox.stream(), outlet, Rules(nov_limit=0))
    )
    assert values(spark.read.parquet(outlet.output_path), "toll", "balance") == [
        (0, 2),
        (2, 0),
    ]
    assert steps_after_scans(captured_dfs[0]) == {"Exchange"}


def test_late_counts_update_state_once_per_batch(spark, inbox, outlet):
    for vid in (1, 2):
        inbox.deliver(to_dataframe(spark, [position(vid, 0, 5, delay=900 * vid)]))
        assert count_state_updates(upkeep.start_counting(inbox.stream(), outlet)) == 1
    counts = upkeep.vehicle_counts_table(spark, outlet.output_path).read()
    assert values(counts, "nov", "settled_s") == [(2, 1800)]


def test_filter_pushdown_skips_processed_files_but_keeps_late_requests(
    spark, inbox, outlet, configure, monkeypatch, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr("milepost.streaming.inbox.ROWS_PER_FILE", 10)
    batches = []

    def run_batch(*rows):
        inbox.deliver(to_dataframe(spark, rows).coalesce(1))
        await_queries(
            for_each_finalized_batch(
                inbox.stream(), outlet, batches.append, request_types=(3,)
            )
        )
        return batches[-1].records

    run_batch(*(position(1, time_s, 5) for time_s in range(0, 1000, 10)))
    rows_per_file = (
        spark.read.parquet(f"{outlet.state_path}/journal")
        .groupBy(F.input_file_name())
        .count()
    )
    assert values(rows_per_file, "count") == [10] * 10

    records = run_batch(
        position(1, 1050, 5), record(schema.EXPENDITURE_REQUEST, 1, 900)
    )
    records.explain()
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", capsys.readouterr().out)[1]
    assert "GreaterThanOrEqual(time_s,900)" in pushed_filters.split(", ")
    assert values(records, "time_s") == [900, 960, 970, 980, 990]


@pytest.mark.parametrize(("rows", "hashes"), [(9, 9), (1, 9), (1, 1)])
def test_history_lookup_semi_joins_on_key_hash_within_broadcast_limit(
    spark, monkeypatch, capsys, rows, hashes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", hashes)
    request_rows = [(1, 2, 0), (1, 2, 0), (1, None, 0), (2, 1, 0), (3, 2, 0)]
    requests = to_dataframe(spark, request_rows, "vid int, day_no int, xway int")
    totals = spark.range(9).selectExpr(
        "id AS vid", "2 AS day_no", "0L AS xway", "id AS total_toll"
    )
    result = history.answer_expenditures(requests, totals)
    result.explain()
    hash_join_match = re.search(
        r"BroadcastHashJoin \[xxhash64.*LeftSemi", capsys.readouterr().out
    )
    assert bool(hash_join_match) == (hashes == 9)
    assert values(result, "vid", "expenditure") == [
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 3),
    ]


def test_large_batch_is_scanned_once_for_vehicle_ids(spark, outlet, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(row_id):
        read_count.add(1)
        return row_id % 2

    account_store = answering.AccountStateStore(spark, outlet)
    account_store.open(
        to_dataframe(spark, [(1, 10, 0, 0), (2, 20, 0, 0)], schema.ACCOUNT_SCHEMA)
    )
    batch = FinalizedBatch(
        0, 0, spark.range(10).select(count_reads("id").alias("vid")), n_rows=10
    )
    with account_store.opening(batch) as opening_accounts:
        assert values(opening_accounts, "vid", "balance") == [(1, 10)]
    assert read_count.value == 10


@pytest.mark.parametrize("n_vehicles", [100, 200])
def test_live_pricing_join_partitions_scale_with_batch_size(
    spark, inbox, outlet, monkeypatch, n_vehicles
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)
    rows = [
        position(vid, time_s, vid, vid)
        for vid in range(n_vehicles)
        for time_s in (40, 70)
    ]
    inbox.deliver(to_dataframe(spark, rows))
    inbox.close()
    await_queries(
        answering.start_pricing(inbox.stream(), outlet, Rules(prior_minute=True))
    )
    priced_positions = spark.read.parquet(outlet.output_path)
    assert len(priced_positions.inputFiles()) == len(rows) // 40
    assert values(priced_positions, "vid", "time_s", "lav") == [
        row for vid in range(n_vehicles) for row in ((vid, 40, 0), (vid, 70, vid))
    ]


@pytest.mark.parametrize(
    "hot", [skew.NO_HOT_KEYS, skew.HotKeys(segments=[(0, 0, 1), (0, 0, 3)])]
)
def test_price_join_with_row_count_avoids_sort_and_preserves_prices(
    spark, rough_dir, capsys, hot
):
    positions = tables.positions(spark, rough_dir)
    rules = Rules(prior_minute=True)
    prices = tolls.segment_tolls(positions, rules).localCheckpoint()
    result = tolls.price_positions(
        positions, prices, rules, hot, 5 * skew.ROWS_PER_TASK
    )
    result.explain()
    assert not re.search("Sort|Broadcast", capsys.readouterr().out)
    assert values(result) == values(tolls.price_positions(positions, prices, rules))


def test_live_billing_sort_partitions_scale_with_batch_size(
    spark, inbox, outlet, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)
    inbox.deliver(
        to_dataframe(
            spark,
            [
                *congestion_reports(200, 30, 1),
                *congestion_reports(200, 90, 2, speed=70),
            ],
        )
    )
    inbox.close()
    await_queries(
        answering.start_notifications(inbox.stream(), outlet, Rules(nov_limit=199))
    )
    notifications = spark.read.parquet(outlet.output_path)
    assert len(notifications.inputFiles()) == 10
    assert values(notifications.groupBy("toll", "balance").count()) == [
        (0, 2, 200),
        (2, 0, 200),
    ]


@pytest.mark.parametrize(
    "hot", [skew.NO_HOT_KEYS, skew.HotKeys([CLONED_VID], [(0, 0, 1)])]
)
def test_partition_sizing_preserves_ledger_rows(spark, rough_dir, hot):
    records = tables.car_reports(spark, rough_dir)
    accounts = tables.vehicle_accounts(spark, rough_dir)
    result = billing.ledger(
        records, accounts=accounts, hot=hot, n_rows=5 * skew.ROWS_PER_TASK
    )
    assert values(result) == values(billing.ledger(records, accounts=accounts, hot=hot))
