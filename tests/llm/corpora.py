"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import to_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ("th", "ing", "er", "an", "tion", "sh", "ea", "ly"),
    "de": ("sch", "ung", "ei", "keit", "ver", "ü", "ch", "pf"),
    "fr": ("eau", "é", "oi", "que", "ment", "ç", "ai", "eux"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    " two  Words\n",
    "ÉCOLE İstanbul ǅ ﬁn 漢字かな 🙂🙂 ▁ <s> <|endoftext|> \x00 ﻿",
    "no break and\x1cno\x85gap",
    "12 + 34 = 46",
]
# Names of the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "salt row key rate draw first n_copies copy_no shuffle_key unwanted found spans verdict score"
    " fingerprint id group vector kept tree edits seed label token held_out digest f"
).split()


def generate_text(seed, n_words, lang="en"):
    """Generate random text from a language's syllables, with a line break about every 40 words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if rng.random() < 0.025 else " ") for word in words
    ).strip()


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus(spark, rows):
    """Build a DataFrame from ``make_document`` rows, with extra columns to test name collisions."""
    extra_columns = {name: F.lit("extra") for name in (*COLLIDING_COLUMNS, "with.dot")}
    return to_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)


def make_numbered_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_rows(first_id=9000):
    """Return edge-case texts, nulls in every column, a duplicate row, and two texts with one id."""
    rows = [make_document(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = make_document(first_id + 100, generate_text("twice", 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        make_document(first_id + 101, generate_text("one", 50)),
        make_document(first_id + 101, generate_text("other", 70)),
        make_document(None, generate_text("unnamed", 80), None, None),
        make_document(None, None, None, None),
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
