"""Each named query that has DuckDB SQL returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from skyledger.plans import load_duckdb_sql, has_duckdb_sql
from skyledger.plans.catalog import named_queries
from skyledger.sources.snapshot import Snapshot

QUERIES = named_queries()
ORDERED_QUERIES = {
    "positions_by_hour",
    "closest_approaches",
    "monthly_distance",
    "positions_by_quadrant",
    "hazard_ranking",
    "analytics_sql_script",
    "ordered_result",
}
REPORT_STATUSES = {"analytics_report", "report_with_missing_table"}


def run_query(name: str, snapshot: Snapshot) -> pa.Table:
    return QUERIES[name](snapshot.spark, snapshot.folder).toArrow()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since each is too small to use all cores."""
    items = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    snapshots = {
        fixture_name: request.getfixturevalue(fixture_name) for _, fixture_name in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, case[0], snapshots[case[1]]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_duckdb_sql(name)])
@pytest.mark.parametrize("tables", ["empty"])
def test_queries_without_duckdb_sql_accept_empty_tables(results, tables, name):
    assert len(results[name, tables].result()) == (5 if name in REPORT_STATUSES else 0)
