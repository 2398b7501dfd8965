"""Tests for CLI commands not covered by the end-to-end tests."""

import pytest

from skyledger.cli import main
from skyledger.datasets import APPROACHES
from skyledger.sources.clean_csv import write_clean_csv
from tests.rows import entry, write_landing_files, position, staged_approaches


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def column(spark, tmp_path):
    def read_sorted_column(table, column_name):
        return sorted(
            row[column_name]
            for row in spark.read.parquet(str(tmp_path / table)).collect()
        )

    return read_sorted_column


def test_revisions_propagate_to_table_history_and_alerts(spark, tmp_path, run, column):
    rows = [
        {"batch_id": n, "distance_km": 9.0 - n, "is_hazardous": True} for n in (1, 2)
    ]
    write_clean_csv(
        staged_approaches(spark, *rows), str(tmp_path / "staged"), APPROACHES
    )
    assert run("merge --staged @staged --tables @tables") == 0
    assert run("compact --tables @tables") == 0
    assert run("history --staged @staged --output @history") == 0
    assert run("alert --staged @staged --output @alerts --progress @progress") == 0
    assert column("tables/approaches", "distance_km") == [7]
    assert column("history", "distance_km") == column("alerts", "distance_km") == [7, 8]


def test_rebuild_and_monitor_read_from_archive(tmp_path, run, column):
    feed = {"near_earth_objects": {"2026-06-01": [entry("1", ("5", "6"))]}}
    write_landing_files(tmp_path / "data", "neo_raw", [feed])
    write_landing_files(
        tmp_path / "data", "iss_raw", [position(1), position(1), position(1000)]
    )
    assert run("archive --data @data --output @archive") == 0
    assert run("rebuild --data @archive --tables @tables --month 2026-06") == 0
    assert run("monitor --data @archive --output @out --progress @progress") == 0
    assert column("tables/approaches", "distance_km") == [5]
    assert (column("out/hours", "readings"), column("out/sessions", "documents")) == (
        [2],
        [1, 2],
    )


def test_extract_fails_on_unavailable_feed_but_lands_the_other(
    odd, tmp_path, run, column
):
    responses_df = odd.responses().filter("feed = 'position' OR http_status = 503")
    responses_df.write.parquet(str(tmp_path / "responses"))
    assert (
        run("extract --data @data --responses @responses --quarantine @unusable") == 1
    )
    assert any(
        part.stat().st_size for part in (tmp_path / "data/iss_raw").glob("part-*")
    )
    assert "http_error" in column("unusable", "outcome")


def test_queries_are_listed_and_run_by_name(odd, run, column, capsys):
    assert run("queries") == 0
    assert "closest_approaches" in capsys.readouterr().out
    assert (
        run(f"query --name closest_approaches --snapshot {odd.folder} --output @out")
        == 0
    )
    assert len(column("out", "object_id")) == 10
    with pytest.raises(SystemExit, match="no query named"):
        run("query --name nothing --snapshot @")
