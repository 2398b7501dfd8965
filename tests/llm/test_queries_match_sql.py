"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import run_duckdb

BLANK_TABLES = {
    "documents": {"doc_id": [1, 2, 3, 4], "text": [None, "", " \n", " \n"]},
    "pages": {"page_id": [1, 2], "url": [None, ""], "html": [None, ""]},
    "embeddings": {"vec_id": [0, 1, 2, 100], "embedding": [[0.0], [0.0], [None], None]},
}


@pytest.fixture(params=["sample", "blank", "empty"])
def folder(request, sample, tmp_path):
    if request.param == "sample":
        return sample.folder
    for name, columns in BLANK_TABLES.items():
        table = pa.table(columns)[: 0 if request.param == "empty" else None]
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, "base_license_notices"),
        (queries.repeated_substrings, "repeated_substrings"),
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.nearest_vectors, "nearest_vectors"),
    ],
)
def test_query_matches_reference_sql(spark, sample, folder, query, sql):
    expected = run_duckdb(folder, sql)
    assert len(expected) or folder != sample.folder
    assert_same_rows(query(spark, folder).select(*expected.column_names), expected)
