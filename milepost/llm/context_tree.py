"""Context-tree weighting over corpus counts, computed level by level in Spark SQL.

A byte is coded as eight binary decisions, and each of the 255 possible decisions has its own
context tree over the preceding bytes. Every node holds a Krichevsky-Trofimov estimate, weighted
equally with the product of its children's probabilities (Willems, Shtarkov and Tjalkens, 1995).
The weights depend only on counts, not on symbol order, so the trees can be built by aggregation.
A node has at most 256 children, so these aggregations and joins have no hot keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sources import storage

MAX_DEPTH = 6


def byte_probabilities(ngrams: DataFrame, depth: int, work_dir: str) -> DataFrame:
    """Compute the probability of each n-gram's last byte given its context.

    In the materialized table ``ngrams``, ``token`` packs ``depth`` context bytes (oldest in the
    most significant position) followed by the next byte, and ``trained`` is its count in the
    training texts. N-grams unseen in training also get a probability. The result has the columns
    ``token, occurrences, log10_p`` and is backed by tables in ``work_dir``.
    """
    decisions = _explode_bit_decisions(ngrams)
    leaves = decisions.groupBy("node").agg(
        F.sum((1 - F.col("bit")) * F.col("trained")).alias("zeros"),
        F.sum(F.col("bit") * F.col("trained")).alias("ones"),
    )
    leaves = leaves.withColumns(
        {"log_weighted": _kt_log_probability(), "stop": F.lit(1.0)}
    )
    levels = [storage.save(leaves, f"{work_dir}/depth-{depth}")]
    for level in reversed(range(depth)):
        levels.insert(
            0,
            storage.save(
                _aggregate_parent_level(levels[0], level), f"{work_dir}/depth-{level}"
            ),
        )

    initial_state = {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "rest": F.lit(1.0)}
    mixture = _mix_estimates(levels[0].withColumns(initial_state))
    for level, children in enumerate(levels[1:]):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = _mix_estimates(
            children.withColumn("parent", _ancestor(level)).join(parents, "parent")
        )

    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(F.col("p_zero"))
    return (
        decisions.join(mixture, "node")
        .groupBy("token", "occurrences")
        .agg(F.sum(F.log10(probability)).alias("log10_p"))
    )


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per bit of its last byte.

    ``node`` holds the context in its high bytes, and a sentinel 1 followed by the byte's preceding
    bits in its low byte.
    """
    return ngrams.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).selectExpr(
        "token",
        "occurrences",
        "trained",
        "(token & ~255) | shiftright(256 + (token & 255), place + 1) AS node",
        "shiftright(token, place) & 1 AS bit",
    )


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND(256 ** (level + 1) - 1)


def _aggregate_parent_level(children: DataFrame, level: int) -> DataFrame:
    """Aggregate child nodes into their parent level.

    ``stop`` is the posterior probability that a node's context is long enough.
    """
    parents = children.groupBy(_ancestor(level).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    log_sum_exp = F.greatest("own", "split") + F.log1p(
        F.exp(-F.abs(F.col("own") - F.col("split")))
    )
    return parents.withColumn("own", _kt_log_probability()).select(
        "node",
        "zeros",
        "ones",
        (log_sum_exp - math.log(2)).alias("log_weighted"),
        (1 / (1 + F.exp(F.col("split") - F.col("own")))).alias("stop"),
    )


def _mix_estimates(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to its ancestors' mixture; ``rest`` is the remaining weight."""
    return nodes.selectExpr(
        "node",
        "p_zero + rest * stop * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + rest * stop * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "rest * (1 - stop) AS rest",
    )


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of all decisions observed at a node."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by 6 for nine decimals of accuracy."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
