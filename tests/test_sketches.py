"""Tests that sketch estimates are within tolerance and all other columns match exactly."""

import pytest

from milepost.operators import sketches
from milepost.plans import spending, sql, traffic
from tests.support import run_sql, values


@pytest.fixture(params=["rough_dir", "recorded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, name):
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, sql.load_statement(name)).to_pylist()
    )


def assert_close_counts(estimated, exact):
    """Assert that the last column is within tolerance and all other columns match exactly."""
    estimated = values(estimated)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.03, 1
    )


def test_distinct_vehicles(spark, data_dir):
    exact = run_reference_sql(data_dir, "exact_distinct_vehicles")
    assert_close_counts(traffic.approx_distinct_vehicles(spark, data_dir), exact)


def test_rolling_payers(spark, data_dir):
    exact = run_reference_sql(data_dir, "exact_rolling_payers")
    assert_close_counts(spending.approx_rolling_payers(spark, data_dir), exact)


def test_merged_sketches_do_not_double_count_at_high_cardinality(spark):
    n_vehicles = 200_000
    positions = spark.range(2 * n_vehicles).selectExpr(
        f"id % {n_vehicles} AS vid", "id % 3 AS xway", "int(id % 7 * 900) AS time_s"
    )
    estimates = sketches.estimate_distinct_vehicles(
        sketches.build_vehicle_sketches(positions)
    )
    network_row = estimates.filter("grain = 'network'").first()
    assert network_row.approx_vehicles == pytest.approx(n_vehicles, rel=0.03)
