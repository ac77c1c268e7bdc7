"""Tests that SimHash components match an all-pairs comparison, regardless of the search plan."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from milepost.llm import components, hamming, joins, pigeonhole, queries, simhash
from milepost.llm.corpus import read_documents
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, make_corpus, make_document, generate_text
from tests.support import to_dataframe, values

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def flip_random_bits(rng, fingerprint, n_bits):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def skewed_fingerprints():
    """Generate a dense cluster, a chain, pairs at and above the distance limit, and shared high bits."""
    rng = random.Random(1)
    center = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(rng, center, rng.randint(0, 6)) for _ in range(300)
    ]
    fingerprints.append(rng.getrandbits(64))
    fingerprints += (flip_random_bits(rng, fingerprints[-1], 4) for _ in range(20))
    for distance in (4, 5) * 40:
        fingerprints.append(rng.getrandbits(rng.choice([24, 64])))
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], distance))
    rng.shuffle(fingerprints)
    return dict(enumerate(fingerprints))


def test_query_matches_brute_force_on_stored_corpus(spark, recorded_dir):
    texts = dict(values(read_documents(spark, recorded_dir), "doc_id", "text"))
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = brute_force.connected_components(fingerprints, 4)
    components_df = queries.near_duplicate_components(spark, recorded_dir)
    assert values(components_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id]) for doc_id in texts
    ]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_fingerprints_of_edge_case_and_very_long_texts(spark):
    tied_votes_text = "a b c d e"
    rows = [
        *edge_case_rows(),
        make_document(1, tied_votes_text),
        make_document(2, generate_text(2, 70_000)),
    ]
    actual = make_corpus(spark, rows).select("text", simhash.fingerprint()).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, to_signed_int64(brute_force.simhash(text))) for _, text, *_ in rows
    )


@pytest.mark.parametrize(("n_partitions", "max_broadcast"), [(2, 10**6), (3, 0)])
def test_clustering_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, n_partitions, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    fingerprints = skewed_fingerprints()
    fingerprints_df = to_dataframe(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        FINGERPRINT_SCHEMA,
    )
    components_df = simhash.cluster_fingerprints(
        fingerprints_df, 4, n_partitions, tile_rows=16
    )
    assert dict(
        values(components_df, "doc_id", "component_id")
    ) == brute_force.connected_components(fingerprints, 4)


def test_dense_cluster_yields_sparse_edges_when_tiles_span_arrow_batches(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    cluster_rows = [
        (to_signed_int64(1 << a | 1 << b),) for a in range(30) for b in range(a)
    ]
    fingerprints_df = to_dataframe(spark, cluster_rows, "fingerprint long")
    edges = values(
        hamming.build_similarity_edges(
            fingerprints_df, pigeonhole.SearchPlan.of(fingerprints_df, 4), str(tmp_path)
        )
    )
    assert {node for edge in edges for node in edge} == {
        bits for (bits,) in cluster_rows
    }
    assert len(edges) < 8 * len(cluster_rows)


def test_connected_components_merges_chain_across_partitions(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), (101, 100), (100, 101), (7, 7)]
    components_df = components.find_connected_components(
        to_dataframe(spark, edges, components.EDGE_SCHEMA), str(tmp_path)
    )
    assert values(components_df) == [
        *((node, -20) for node in range(-19, 20)),
        (101, 100),
    ]


def test_thresholds_have_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).exponential(size=(3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]

    def compute_cost(allocation, query):
        return sum(
            costs[partition, t, query]
            for partition, t in enumerate(allocation)
            if t >= 0
        )

    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations, key=lambda allocation: compute_cost(allocation, query)
        )


def test_search_plan_groups_correlated_bits_into_skipped_partition(spark):
    rng = random.Random(4)
    correlated_bits = set(range(1, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    rows = [
        (to_signed_int64(rng.getrandbits(64) & ~mask | mask * (n % 2)),)
        for n in range(8000)
    ]
    plan = pigeonhole.SearchPlan.of(to_dataframe(spark, rows, "fingerprint long"), 4)
    assert set(plan.partitions[0]) == correlated_bits
    thresholds = plan.thresholds(np.array(rows).ravel())
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 1).all()


def test_bit_partition_count_decreases_with_corpus_size():
    sizes = (10**5, 10**8, 10**11)
    assert [pigeonhole.choose_partition_count(n, 4) for n in sizes] == [4, 3, 2]


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    text = generate_text(5, 3000)
    duplicates = [
        make_document(3, text),
        make_document(None, text),
        make_document(2, f"{text.upper()} end"),
    ]
    docs_df = make_corpus(spark, [*edge_case_rows(), *duplicates])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        2,
        9000,
        *range(9003, 9008),
        9100,
        9101,
        9101,
    ]
