"""Tests that each pipeline stage is applied to the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.scratch import written
from skyledger.session import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)

ITEM = random_text("item", 30)
FOOTER = random_text("footer", 12)
VALID_TEXTS = {
    n: f"{random_text(n, 40 + n)}\n{random_text(-n, 50)}" for n in range(1, 61)
}
SPAM_DOCUMENTS = {n: f"BUY{n}!!! " * 50 for n in range(100, 130)}
INJECTED_DOCUMENTS = {
    200: f"{random_text('first', 60)}\n{FOOTER}",
    201: f"{random_text('second', 60)}\n{FOOTER}",
    202: VALID_TEXTS[1],
    203: "\n".join(f"{line} edited" for line in VALID_TEXTS[2].splitlines()),
    204: f"{random_text('before', 30)} {ITEM}\n{random_text('after', 30)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in VALID_TEXTS)) for doc_id in VALID_TEXTS | SPAM_DOCUMENTS
    ]
    documents_df = documents(
        spark, list((VALID_TEXTS | SPAM_DOCUMENTS | INJECTED_DOCUMENTS).items())
    )
    tables = {
        "documents": documents_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, folder, monkeypatch):
    stage_outputs = []

    def capture_stage_output(df):
        stage_outputs.append(written(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "written", capture_stage_output)
    encoded = corpus_pipeline.run(spark, folder).collect()
    ids_by_stage = [set(VALID_TEXTS | SPAM_DOCUMENTS | INJECTED_DOCUMENTS)]
    ids_by_stage += [{row.doc_id for row in df.collect()} for df in stage_outputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(SPAM_DOCUMENTS), {202}, {203}, {204}, set()]

    expected_texts = VALID_TEXTS | {
        200: INJECTED_DOCUMENTS[200],
        201: random_text("second", 60),
    }
    assert sorted(stage_outputs[-2].collect()) == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    output_columns = (
        "quality",
        "leaks",
        "common_blocks",
        "n_removed_lines",
        "token_ids",
    )
    input_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), *output_columns
    )
    result_df = stage(spark, input_df, folder)
    actual = result_df.collect()
    if name != "bpe_encoding":
        assert result_df.dtypes == input_df.dtypes
        assert all(
            row[column] == "mine"
            for row in actual
            for column in (*CONFLICTING_COLUMNS, *output_columns)
        )
    if name != "quality_classifier":
        assert len(actual) == len(edge_case_rows()) - (name == "jaccard_join")
    assert stage(spark, input_df.limit(0), folder).collect() == []
