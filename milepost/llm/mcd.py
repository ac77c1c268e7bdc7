"""Minimum covariance determinant (MCD) estimation per stratum, in pure Spark SQL.

The MCD estimate is the mean and covariance of the subset of a stratum whose covariance has the
smallest determinant. It is computed by concentration steps (C-steps) from a robust initial
estimate, then reweighted (Rousseeuw and Van Driessen, 1999). Regularisation keeps the covariance
non-singular (Boudt et al., 2020). Every step scans all points, and no stratum is ever collected
on a single node.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.joins import broadcast_or_salted_join
from milepost.sources import storage

SUPPORT_FRACTION = 0.5
REWEIGHTING_QUANTILE = 0.975
MAX_ITERATIONS = 30
# C-steps stop when no stratum's log determinant decreases by more than this.
TOLERANCE = 0.01

_BINS_PER_LOG_UNIT = 32


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Fit an MCD estimate per stratum to points with columns ``stratum, id, vector``.

    Returns a materialized DataFrame of ``stratum, center, precision, log_det``, where ``precision``
    is the inverse covariance in row-major order.

    ``support_fraction`` is the fraction of each stratum assumed to be inliers. ``min_stddevs``
    holds a minimum standard deviation per dimension, whose square is added to the variance.
    ``id`` is only used to salt large strata.
    """
    n_dims = len(min_stddevs)
    with storage.workspace(points.sparkSession, "mcd") as work_dir:
        estimates = storage.save(
            _initial_robust_estimates(points, min_stddevs), f"{work_dir}/start"
        )
        n_strata = estimates.count()
        for iteration in range(MAX_ITERATIONS):
            support_moments = _compute_support_moments(
                with_mahalanobis_distance(points, estimates, n_strata, n_dims),
                n_dims,
                support_fraction,
            )
            estimates = storage.save(
                _estimate_from_moments(support_moments, min_stddevs, support_fraction),
                f"{work_dir}/{iteration}",
            )
            if iteration and estimates.filter(F.col("gain") > TOLERANCE).count() == 0:
                break

        cutoff = chi_squared_quantile(REWEIGHTING_QUANTILE, n_dims)
        reweighted = with_mahalanobis_distance(
            points, estimates, n_strata, n_dims
        ).withColumns(
            {
                "share": (F.col("distance2") <= cutoff).cast("int"),
                **_moment_terms(n_dims),
            }
        )
        final_estimates = _estimate_from_moments(
            reweighted, min_stddevs, REWEIGHTING_QUANTILE
        )
        return storage.materialize(final_estimates.drop("gain"), "estimates")


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, n_strata: int, n_dims: int
) -> DataFrame:
    """Add ``distance2``, each point's squared Mahalanobis distance within its stratum."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(n_dims)
    ]
    joined = broadcast_or_salted_join(
        points, estimates, "stratum", F.col("id"), n_strata
    )
    return joined.withColumn(
        "distance2", F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))
    )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(x + 10 * math.sqrt(x)) + 30)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_squared_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _moment_terms(n_dims: int) -> dict[str, Column]:
    """Return one point's contribution to the count, sums and sums of products."""
    sums = {f"sum_{i}": F.expr(f"vector[{i}]") for i in range(n_dims)}
    products = {
        f"sum_{i}_{j}": F.expr(f"vector[{i}] * vector[{j}]")
        for i, j in _upper_triangle_indices(n_dims)
    }
    return {"n": F.lit(1), **sums, **products}


def _initial_robust_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute initial estimates from medians and interquartile ranges.

    Values are quantised to limit the memory used by the exact percentile aggregation.
    """
    quartiles = [
        f"percentile(rint(vector[{i}] / {min_stddev / 8}D) * {min_stddev / 8}D, array(0.25, 0.5, 0.75))"
        for i, min_stddev in enumerate(min_stddevs)
    ]
    covariance = [
        (
            f"pow((q[{i}][2] - q[{i}][0]) / 1.349D, 2) + {min_stddev**2}D"
            if i == j
            else "0D"
        )
        for i, min_stddev in enumerate(min_stddevs)
        for j in range(len(min_stddevs))
    ]
    summary = points.groupBy("stratum").agg(_sql_array(quartiles).alias("q"))
    return _invert_covariance(
        summary, [f"q[{i}][1]" for i in range(len(min_stddevs))], covariance
    )


def _compute_support_moments(
    distances: DataFrame, n_dims: int, support_fraction: float
) -> DataFrame:
    """Aggregate moments into narrow distance bins and weight each bin.

    ``share`` is the fraction of a bin that falls within the nearest ``support_fraction`` of the
    stratum. Binning first means sorting a few hundred rows instead of the whole stratum.
    """
    distance_bin = F.floor(F.log(F.col("distance2") + 1e-4) * _BINS_PER_LOG_UNIT).alias(
        "shell"
    )
    bins = distances.groupBy("stratum", "log_det", distance_bin).agg(
        *(F.sum(moment).alias(name) for name, moment in _moment_terms(n_dims).items())
    )
    stratum_window = Window.partitionBy("stratum")
    support_size = (
        F.floor((F.sum("n").over(stratum_window) - n_dims - 1) * support_fraction)
        + n_dims
        + 1
    )
    n_preceding = F.sum("n").over(stratum_window.orderBy("shell")) - F.col("n")
    weight = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), (support_size - n_preceding) / F.col("n"))
    )
    return bins.withColumn("share", weight)


def _estimate_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], coverage: float
) -> DataFrame:
    """Compute estimates from moments weighted by ``share``.

    ``gain`` is the decrease in log determinant. The covariance is scaled by the consistency factor
    for a normal distribution truncated to its central ``coverage`` fraction.
    """
    n_dims = len(min_stddevs)
    consistency_factor = coverage / chi_squared_cdf(
        chi_squared_quantile(coverage, n_dims), n_dims + 2
    )
    means = moments.groupBy("stratum", F.col("log_det").alias("earlier")).agg(
        *(
            F.expr(f"sum(share * {name}) / sum(share * n)").alias(
                name.replace("sum", "mean")
            )
            for name in _moment_terms(n_dims)
            if name != "n"
        )
    )
    covariance = [
        f"{consistency_factor}D * (mean_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j})"
        + (f" + {min_stddev**2}D" if i == j else "")
        for i, min_stddev in enumerate(min_stddevs)
        for j in range(n_dims)
    ]
    estimates = _invert_covariance(
        means, [f"mean_{i}" for i in range(n_dims)], covariance, "earlier"
    )
    return estimates.withColumn("gain", F.col("earlier") - F.col("log_det")).drop(
        "earlier"
    )


def _invert_covariance(
    df: DataFrame, center: list[str], covariance: list[str], *passthrough_cols: str
) -> DataFrame:
    """Invert each row's covariance with the sweep operator; the pivot product is the determinant."""
    n_dims = len(center)
    pivot = f"s.cells[k * {n_dims + 1}]"
    sweep_sql = f"""
        aggregate(sequence(0, {n_dims - 1}), named_struct('cells', covariance, 'log_det', 0D),
          (s, k) -> named_struct(
            'cells', transform(s.cells, (cell, at) -> CASE
              WHEN at = k * {n_dims + 1} THEN -1 / cell
              WHEN at div {n_dims} = k OR at % {n_dims} = k THEN cell / {pivot}
              ELSE cell - s.cells[at - at % {n_dims} + k] * s.cells[k * {n_dims} + at % {n_dims}]
                / {pivot} END),
            'log_det', s.log_det + ln({pivot})))"""
    return (
        df.withColumn("covariance", _sql_array(covariance))
        .withColumn("swept", F.expr(sweep_sql))
        .select(
            "stratum",
            _sql_array(center).alias("center"),
            F.transform("swept.cells", lambda cell: -cell).alias("precision"),
            "swept.log_det",
            *passthrough_cols,
        )
    )


def _sql_array(expressions: list[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")
