"""End-to-end tests for the corpus pipeline stages, including edge-case rows and empty input."""

import pytest

import corpus_pipeline
from milepost.llm import pieces
from milepost.sources import storage
from tests.llm.corpora import edge_case_rows, make_corpus, make_document, generate_text
from tests.support import values


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_documents(rows):
        make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write_documents


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = generate_text("long", 50_000)
    rows = [
        *(
            make_document(n, generate_text(n, 150), source=f"s{n % 2}")
            for n in range(80)
        ),
        make_document(100, long_text),
        make_document(101, f"{long_text} and more"),
        # The low-quality text and the email address are synthetic.
        make_document(102, "### ".join(generate_text("junk", 150).split())),
        make_document(103, f"{generate_text('private', 150)} jo@example.org"),
        *edge_case_rows(),
    ]
    stage_dfs = [make_corpus(spark, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            storage.save(
                stage(spark, stage_dfs[-1], str(tmp_path)), str(tmp_path / name)
            )
        )
    raw_df, clean_df, deduped_df, redacted_df, mixed_df, encoded_df = stage_dfs

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (clean_df, deduped_df, redacted_df, mixed_df)
    )
    assert values(clean_df, "doc_id") == [
        None,
        *range(80),
        100,
        101,
        103,
        9100,
        9100,
        9101,
        9101,
    ]
    assert values(deduped_df, "doc_id") == [
        None,
        *range(80),
        100,
        103,
        9100,
        9101,
        9101,
    ]
    redacted_text = f"{generate_text('private', 150)} [EMAIL]"
    assert values(redacted_df.exceptAll(deduped_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        set(mixed_df.collect()) <= set(redacted_df.collect())
        and mixed_df.count() > redacted_df.count()
    )
    decoded_df = pieces.decode(encoded_df.filter("sample_no = 0"))
    assert values(decoded_df, "doc_id", "text") == values(mixed_df, "doc_id", "text")


def test_empty_corpus_produces_no_encodings(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir([]))
    assert "piece_ids" in encoded_df.columns and encoded_df.isEmpty()
