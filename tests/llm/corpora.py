"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.queries import duckdb_sql
from skyledger.session import create_small_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "digest",
    "first_id",
    "hash",
    "block",
    "label",
    "size",
    "_salt",
    "a.b",
)


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with temporary columns and the given output columns."""
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)
    }
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("key"), F.lit("value"))}
    )


def assert_passed_through(result_rows: list, input_rows: list[tuple]) -> None:
    """Assert that each input row appears once, with its ``CONFLICTING_COLUMNS`` unchanged."""
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert all(
        row[name] == "mine" for row in result_rows for name in CONFLICTING_COLUMNS
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, random_text("long", 120_000)),
        (None, random_text("nameless", 30)),
        (None, None),
        (5, random_text("twice", 30)),
        (5, random_text("twice", 30)),
        (5, random_text("namesake", 30)),
        (-6, "é\x00🛰     " + "x" * 5000),
    ]


def run_duckdb(snapshot_dir: str, query_name: str) -> pa.Table:
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{snapshot_dir}/{table}.parquet'")
    return connection.sql(duckdb_sql(query_name)).to_arrow_table()
