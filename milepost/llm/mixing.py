"""Mix sources to target weights by Poisson resampling."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import bind_once
from milepost.llm.corpus import row_key, unique_column_name, whole_text
from milepost.llm.joins import broadcast_or_salted_join
from milepost.sources import storage

TEMPERATURE = 2.0
COPIES_PER_TASK_ROW = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each source's sampling rate as ``source, n_docs, size, weight, rate``.

    A document's size is its length in code points plus one for the end of the document. The mix
    is ``epochs`` times the corpus size, and ``weight`` is each source's fraction of it. By default,
    weights are proportional to ``size ** (1 / temperature)``, which downweights large sources.
    Explicit ``weights`` are normalised to sum to 1 over the sources present, and unlisted sources
    get 0. A null source is treated like any other.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    if temperature <= 0:
        raise ValueError("The temperature must be positive.")

    sources = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.length(whole_text()) + 1).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        targets = docs.sparkSession.createDataFrame(
            weight_rows, "target string, weight double"
        )
        sources = sources.join(
            targets, F.col("source").eqNullSafe(F.col("target")), "left"
        )
        sources = sources.drop("target").fillna(0.0, "weight")
    sources = storage.materialize(sources, "sources")

    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    return sources.withColumn(
        "weight", F.col("weight") / (total_weight or 1)
    ).withColumn("rate", F.col("weight") * epochs * (total_size or 0) / F.col("size"))


def resample_and_shuffle(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = False
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    The mean is the ``rate`` for the document's ``source``; sources missing from ``rates`` are
    dropped. Counts and order depend only on ``seed``, the id and the text, so task retries are
    deterministic. Null ids and texts are sampled like any other, duplicate rows get the same
    count, and empty input gives empty output. All input columns are preserved.

    Copies are repartitioned and sorted within partitions by a random key. If ``numbered`` is set,
    the output includes that ``shuffle_key``, ``copy_no`` (zero-based) and ``n_copies``, overwriting
    any existing columns with those names.
    """
    (
        join_key_col,
        rate_col,
        hash_col,
        n_copies_col,
        chunk_start_col,
        copy_no_col,
        shuffle_key_col,
    ) = (
        unique_column_name(docs, name)
        for name in (
            "key",
            "rate",
            "draw",
            "n_copies",
            "first",
            "copy_no",
            "shuffle_key",
        )
    )
    n_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    rate_lookup = rates.select(
        F.struct("source").alias(join_key_col), F.col("rate").alias(rate_col)
    )
    seeded = docs.withColumns(
        {
            join_key_col: F.struct("source"),
            hash_col: F.xxhash64(F.lit(seed), row_key("text")),
        }
    )
    n_copies = F.col(n_copies_col)
    chunks = (
        broadcast_or_salted_join(
            seeded, rate_lookup, join_key_col, F.col("doc_id"), n_sources
        )
        .withColumn(
            n_copies_col,
            poisson_quantile(_hash_to_uniform(F.col(hash_col)), F.col(rate_col)),
        )
        .withColumn(
            chunk_start_col,
            F.explode(
                F.when(
                    n_copies > 0,
                    F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_TASK_ROW)),
                )
            ),
        )
    )
    if (max_rate or 0) > COPIES_PER_TASK_ROW:
        # Repartition to avoid skew: a small, heavily weighted source would otherwise be exploded
        # by the few tasks that read it.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, hash_col, chunk_start_col)

    chunk_end = F.least(F.col(chunk_start_col) + COPIES_PER_TASK_ROW, n_copies) - 1
    mixed = (
        chunks.withColumn(
            copy_no_col, F.explode(F.sequence(F.col(chunk_start_col), chunk_end))
        )
        .withColumn(shuffle_key_col, F.xxhash64(hash_col, copy_no_col))
        .drop(join_key_col, rate_col, hash_col, chunk_start_col)
        .repartition(shuffle_key_col)
        .sortWithinPartitions(shuffle_key_col)
    )
    renames = {
        n_copies_col: "n_copies",
        copy_no_col: "copy_no",
        shuffle_key_col: "shuffle_key",
    }
    if not numbered:
        return mixed.drop(*renames)
    return mixed.drop(*(set(renames.values()) - set(renames))).withColumnsRenamed(
        renames
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum stops at ten
    standard deviations above the mean, beyond which the tail is below double precision.
    """

    def inverse_cdf(target: Column) -> Column:
        def step(state: Column, count: Column) -> Column:
            log_pmf = state["log_term"] + F.log(mean / count)
            next_state = _poisson_state(
                count, log_pmf, state["covered"] + F.exp(log_pmf)
            )
            return F.when(state["covered"] < target, next_state).otherwise(state)

        counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
        return F.aggregate(counts, _poisson_state(F.lit(0), -mean, F.exp(-mean)), step)[
            "count"
        ]

    return bind_once(probability, inverse_cdf)


def _poisson_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
    return F.struct(
        count.alias("count"), log_pmf.alias("log_term"), cdf.alias("covered")
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the upper 52 bits of a hash to the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)
