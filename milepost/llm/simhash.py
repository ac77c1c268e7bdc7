"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import components, hamming
from milepost.llm.corpus import row_key, unique_column_name, whole_text
from milepost.llm.joins import salted_join, anti_join
from milepost.llm.pigeonhole import FINGERPRINT_BITS, SearchPlan, unpack_bits
from milepost.sources import storage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The largest batch whose per-bit counts fit in 16-bit counters.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A-Z are lowercased, the text is split on ASCII whitespace, and each shingle of ``shingle_words``
    words is hashed with XXH64. A bit is 1 if it is set in more than half of the hashes, so ties
    give 0. A shorter text forms a single shingle. A null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    return simhash(whole_text(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest id. Blank texts share fingerprint 0 and are linked like any other
    text. Duplicate rows are all returned. ``component_id`` is null only if every id in the
    component is null. Empty input gives empty output. Long texts are not truncated, and other
    columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        storage.materialize(fingerprints, "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smallest text
    digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = F.struct(F.isnull("doc_id").alias("unnamed"), row_key("text").alias("row"))
    clustered = find_near_duplicates(
        docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    duplicates = storage.materialize(
        clustered.filter("component_size > 1")
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "duplicates",
    )
    canonical_docs = anti_join(
        docs, key, duplicates.filter("NOT stays").select("doc_id")
    )
    if duplicates.filter("stays").isEmpty():
        return canonical_docs
    key_col = unique_column_name(docs, "row")
    return (
        canonical_docs.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_partitions: int | None = None,
    tile_rows: int = hamming.ROWS_PER_TILE,
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to a materialized ``doc_id, fingerprint`` table.

    Fingerprints are deduplicated before the search. By default the number of bit partitions is
    derived from the fingerprint count. Neither it nor ``tile_rows`` affects the result.
    """
    with storage.workspace(fingerprints.sparkSession, "simhash") as work_dir:
        fingerprint_groups = storage.save(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
            ),
            f"{work_dir}/classes",
        )
        distinct = fingerprint_groups.select("fingerprint")
        plan = SearchPlan.of(distinct, max_distance, n_partitions)
        roots = components.find_connected_components(
            hamming.build_similarity_edges(distinct, plan, work_dir, tile_rows),
            work_dir,
        )

        with_roots = fingerprint_groups.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        with_roots = storage.save(with_roots, f"{work_dir}/rooted")
        component_stats = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"),
            F.sum("n_rows").alias("component_size"),
        )
        members = with_roots.select("root", "fingerprint")
        labels = salted_join(
            members, component_stats, "root", F.col("fingerprint")
        ).drop("root")
        labels = storage.materialize(labels.filter("component_size > 1"), "components")

    return salted_join(
        fingerprints, labels, "fingerprint", F.col("doc_id"), "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))

    bit_weights = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_weights += 2 * unpack_bits(batch).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(batch)
    return np.packbits(bit_weights > 0, bitorder="little").view(np.int64).item()
