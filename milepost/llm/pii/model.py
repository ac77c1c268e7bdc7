"""Train gradient-boosted trees to classify candidate PII spans, and compile them to SQL."""

import re
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.corpus import whole_text
from milepost.llm.pii.candidates import KINDS, generate_candidates
from milepost.llm.pii.examples import build_labelled_table
from milepost.sources import storage

MAX_TRAINING_ROWS = 100_000
BUILT_IN_EXAMPLES = 6000
N_TREES = 10
TREE_DEPTH = 7
# Thresholds maximise the F-beta score. Beta is the weight of recall relative to precision.
F_BETA = 2.0

_CALIBRATION_MODULUS = 4


class SpanModel(NamedTuple):
    """A classifier for candidate spans.

    ``probability`` is a SQL expression over the feature array ``f`` that gives the calibrated
    probability that a candidate is PII. ``thresholds`` holds each kind's minimum accepted probability.
    """

    probability: str
    thresholds: dict[str, float]


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SpanModel:
    """Fit a model to rows of ``text`` and ground-truth ``spans``, an array of ``kind, start, end``.

    A candidate is positive if it largely overlaps a ground-truth span of the same kind. At most
    ``max_rows`` candidates are sampled by hash. Candidates from three quarters of the texts train
    the trees. The rest are used to calibrate the margin with Platt scaling and then to tune the
    thresholds. Training is deterministic for the same input rows.
    """
    with storage.cached(_build_training_rows(labelled, max_rows)) as rows:
        if rows.select("calibrates", "label").distinct().count() < 4:
            raise ValueError(
                "Too few examples: training needs both right and wrong candidates."
            )
        classifier = GBTClassifier(
            maxIter=N_TREES,
            maxDepth=TREE_DEPTH,
            stepSize=0.5,
            minInstancesPerNode=5,
            seed=0,
        )
        gbt_model = classifier.fit(
            rows.filter("NOT calibrates").withColumn("features", _to_vector("f"))
        )
        margin = margin_sql(gbt_model)

        held_out = rows.filter("calibrates").withColumn("margin", _apply_model(margin))
        with storage.cached(held_out.select("kind", "label", "margin")) as held_out:
            platt = LogisticRegression(maxIter=10, regParam=0.001)
            platt = platt.fit(
                held_out.withColumn("features", _to_vector("array(margin)"))
            )
            sigmoid_template = f"1 / (1 + exp({-platt.intercept}D - {platt.coefficients[0]}D * ({{}})))"
            predictions = held_out.select(
                "kind", F.expr(sigmoid_template.format("margin")), "label"
            ).collect()

    thresholds = {
        kind: find_best_threshold(
            [
                (prob, label)
                for row_kind, prob, label in predictions
                if row_kind == kind_index
            ]
        )
        for kind_index, kind in enumerate(KINDS)
    }
    return SpanModel(sigmoid_template.format(margin), thresholds)


@cache
def built_in_model(spark: SparkSession) -> SpanModel:
    """Return the built-in model, trained on synthetic examples once per session."""
    return train(build_labelled_table(spark, BUILT_IN_EXAMPLES))


def margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the model's trees to SQL over the feature array ``f``."""

    def compile_subtree(lines) -> str:
        line = next(lines)
        if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
            left = compile_subtree(lines)
            _ = next(lines)
            right = compile_subtree(lines)
            return f"if(f[{split[1]}] <= {split[2]}D, {left}, {right})"
        return f"{line.removeprefix('Predict: ')}D"

    trees = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    )
    return " + ".join(
        f"{w}D * {compile_subtree(tree)}" for w, tree in zip(model.treeWeights, trees)
    )


def find_best_threshold(predictions: list[tuple[float, float]]) -> float:
    """Return the midpoint threshold that maximises F-beta over ``(probability, label)`` pairs.

    Defaults to 0.5 if either class is missing, since thresholds cannot be evaluated in that case.
    """
    n_positives = sum(label for _, label in predictions)
    if n_positives in (0, len(predictions)):
        return 0.5
    prob_groups = [
        (prob, [label for _, label in group])
        for prob, group in groupby(
            sorted(predictions, reverse=True), key=lambda pair: pair[0]
        )
    ]
    true_positives = n_selected = 0
    scored_thresholds = []
    for (prob, labels), (next_prob, _) in zip(
        prob_groups, [*prob_groups[1:], (0.0, [])]
    ):
        true_positives = true_positives + sum(labels)
        n_selected = n_selected + len(labels)
        scored_thresholds.append(
            (
                true_positives / (F_BETA**2 * n_positives + n_selected),
                (prob + next_prob) / 2,
            )
        )
    return max(scored_thresholds)[1]


def _to_vector(array_sql: str) -> Column:
    return array_to_vector(F.expr(array_sql))


def _apply_model(model_sql: str) -> Column:
    """Evaluate the trees inside a lambda to bypass codegen, as the generated code would be too large."""
    return F.expr(f"transform(array(f), f -> {model_sql})[0]")


def _build_training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    def matches_candidate(span: Column) -> Column:
        intersection = F.least(span["end"], "end") - F.greatest(span["start"], "start")
        union = F.greatest(span["end"], "end") - F.least(span["start"], "start")
        return (span["kind"] == F.lit(list(KINDS))[F.col("kind")]) & (
            intersection >= 0.8 * union
        )

    texts = labelled.select(whole_text().alias("text"), "spans")
    candidates = F.inline_outer(generate_candidates(F.col("text")))
    return (
        texts.select(F.xxhash64("text").alias("draw"), "spans", candidates)
        .filter(F.isnotnull("kind"))
        .select(
            F.xxhash64("draw", "start", "features").alias("order"),
            (F.pmod("draw", F.lit(_CALIBRATION_MODULUS)) == 0).alias("calibrates"),
            "kind",
            F.col("features").alias("f"),
            F.exists("spans", matches_candidate)
            .eqNullSafe(True)
            .cast("double")
            .alias("label"),
        )
        .orderBy("order", "label")
        .limit(max_rows)
    )
