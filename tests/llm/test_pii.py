"""Tests for rule-based PII detection, model-based detection and redaction.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from milepost.llm import pii, queries
from milepost.llm.corpus import read_documents
from milepost.llm.pii import examples, model
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import values

# Synthetic card number: passes the Luhn check but belongs to no account.
CARD_NUMBER = "4111111111111111"


def rule_spans(spans):
    return [(span.kind, span.start, span.end) for span in spans if span.by_rule]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"0129.. -+@_(é🙂\n", "255", "256", "a@b.c", "1.2.3", CARD_NUMBER]
    fragments += ["+1 (417) 555-3020", "0000"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.02.3.255",
        "0" * 13,
        "0" * 14,
        "0" * 20,
    ]
    long_texts = [
        f"{generate_text(1, 100_000)} 10.0.0.1",
        "7 " * 20_000,
        "a@b.c, 1.2.3.4; " * 3000,
    ]
    rows = [
        *make_numbered_documents(
            [*random_texts, *edge_cases, *long_texts, "a@b" + ".c" * 20_000]
        ),
        *edge_case_rows(),
    ]

    spans_df = pii.find(make_corpus(spark, rows))
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(spans_df))
    assert Counter(
        (row.doc_id, *rule_spans(row.spans)) for row in spans_df.collect()
    ) == Counter(
        (doc_id, *brute_force.find_rule_based_spans(text)) for doc_id, text, *_ in rows
    )


def test_repetitive_input_runs_in_linear_time_without_stack_overflow(spark):
    texts = [f"1 {unit * 300_000}" for unit in ("a", "A", "a.", "(", "a [at] b")] + [
        "1" * 300_000
    ]
    spans_df = pii.find(make_corpus(spark, make_numbered_documents(texts)))
    assert [rule_spans(row.spans) for row in spans_df.select("spans").collect()] == [
        []
    ] * len(texts)


def test_query_counts_and_hashes_rule_spans_on_stored_corpus(spark, recorded_dir):
    texts = dict(values(read_documents(spark, recorded_dir), "doc_id", "text"))
    for row in queries.personal_data_spans(spark, recorded_dir).collect():
        text = texts.pop(row.doc_id)
        spans = brute_force.find_rule_based_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans
    assert not texts


def test_model_recall_and_precision_on_held_out_examples(spark):
    labelled_df = examples.build_labelled_table(spark, 1500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    n_true = n_predicted = n_correct = 0
    for row in pii.find(labelled_df).collect():
        predicted = [span for span in row.spans if not span.by_rule or row.truth]
        n_true = n_true + len(row.truth)
        n_predicted = n_predicted + len(predicted)
        n_correct += sum(
            any(
                s.kind == t.kind and s.start <= t.start + 1 and s.end >= t.end
                for s in predicted
            )
            for t in row.truth
        )
    assert n_correct / n_true > 0.95 and n_correct / n_predicted > 0.93


def test_redaction_uses_context_and_preserves_non_pii(spark):
    non_pii_texts = [
        "order 4175553020 has shipped",
        "released 2031-04-17 at 10:30:45 to 1 250 000 people",
        "commit d720805319a5f323fa112187331997c7863f0ec8",
        "Note: nothing here",
        None,
        "",
    ]
    # The token, numbers and addresses are synthetic test data.
    cases = {
        "🙂 call 4175553020 today": "🙂 call [PHONE] today",
        'token = "d720805319a5f323fa112187331997c7863f0ec8"': 'token = "[SECRET]"',
        f"+1 (208) 555-1177 {CARD_NUMBER} both": "[PHONE] [CARD] both",
        "jo [at] example [dot] org, jo@example.org": "[EMAIL], [EMAIL]",
        "root@10.0.0.1": "[EMAIL]",
        "SSN 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
        **{text: text for text in non_pii_texts},
    }
    docs_df = make_corpus(spark, make_numbered_documents(cases))
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "doc_id", "text", "spans") == [
        (n, text, "extra") for n, text in enumerate(cases.values())
    ]


def test_margin_sql_matches_spark_gbt_raw_prediction(spark):
    training_df = spark.range(300, numPartitions=1).selectExpr(
        "array(id % 7 - 3D, id / 1e6D) AS f",
        "double((id % 7 > 3) != (id > 100)) AS label",
    )
    training_df = training_df.withColumn("features", array_to_vector("f"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(training_df)
    abs_error = F.abs(
        vector_to_array("rawPrediction")[1] - F.expr(model.margin_sql(gbt_model))
    )
    assert gbt_model.transform(training_df).agg(F.max(abs_error)).first()[0] < 1e-9


def test_thresholds_favour_recall_and_require_both_labels(spark):
    assert model.find_best_threshold(
        [(0.9, 1), (0.6, 0), (0.4, 1), (0.2, 0)]
    ) == pytest.approx(0.3)
    assert model.find_best_threshold([]) == model.find_best_threshold([(0.2, 1)]) == 0.5
    with pytest.raises(ValueError, match="Too few"):
        pii.train(examples.build_labelled_table(spark, 0))
