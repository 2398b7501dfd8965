"""Tests for the physical plan properties that determine whether a query scales."""

import re
from datetime import date

import pytest

from skyledger.analyses import records
from skyledger.datasets import APPROACHES
from skyledger.operators.dedup import filter_new_rows
from skyledger.plans.catalog import named_queries
from skyledger.plans.workspace import Workspace
from skyledger.scratch import CHECKPOINT_SETTING, new_scratch_path
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.tables import curated_table


@pytest.fixture
def plan_of(unbroadcast, sample, capsys):
    def explain(query):
        if isinstance(query, str):
            query = named_queries()[query](unbroadcast, sample.folder)
        query.explain()
        return capsys.readouterr().out

    unbroadcast.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return explain


@pytest.mark.parametrize(
    "name",
    [
        "hazard_ranking",
        "closest_per_month",
        "concurrent_approaches",
        "station_at_approach",
        "monthly_distance_percentiles",
        "forecast_revisions",
        "hazard_flag_changes",
        "daily_ground_track",
        "track_by_minute",
        "feed_overlap",
        "parse_feed_payloads",
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan_of(name)
    )


def test_closest_approaches_uses_top_k_without_shuffle(plan_of):
    plan = plan_of("closest_approaches")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    ["hazard_ranking", "daily_ground_track", "track_by_minute", "dedup_approaches"],
)
def test_plan_has_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


def test_dedup_uses_partial_aggregation_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of("dedup_approaches").partition("Exchange")[2]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(reference_date,2026-05-25)" in plan_of("feed_window")
    assert "EqualTo(is_hazardous,1)" in plan_of("hazard_ranking")
    assert "struct<reference_date:date,distance_km:decimal(20,3)>" in plan_of(
        "monthly_distance"
    )
    assert "ingestion_ts" not in plan_of("forecast_revisions")


@pytest.mark.parametrize(("key_bytes", "is_small"), [(2**20, True), (2**40, False)])
def test_filter_new_rows_broadcasts_only_small_batches(
    plan_of, sample, key_bytes, is_small
):
    snapshot = Snapshot(sample.spark.newSession(), sample.folder)
    snapshot.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    staged_df = snapshot.staged(APPROACHES)
    stored_df = snapshot.stored(APPROACHES)
    plan = plan_of(filter_new_rows(staged_df, stored_df, APPROACHES.key, key_bytes))
    assert ("Broadcast" in plan, "hashpartitioning" in plan) == (is_small, not is_small)


def test_read_lists_only_requested_month_partitions(sample):
    workspace = Workspace(sample.spark, sample.folder).restore(tables=(APPROACHES,))
    table = curated_table(workspace.spark, workspace.tables_dir, APPROACHES)
    files = table.read(["2026-05", "1999-01"]).inputFiles()
    assert files and all("month=2026-05" in path for path in files)

    start_date = date(2026, 5, 25)
    end_date = date(2026, 6, 1)
    date_range_df = table.read_days(start_date, end_date)
    partitions = {path.split("/")[-2] for path in date_range_df.inputFiles()}
    assert partitions == {"month=2026-05", "month=2026-06"}
    assert (
        date_range_df.count()
        == table.read().where(table.date.between(start_date, end_date)).count()
        > 0
    )


def test_closest_since_bounds_lookup_array_size_for_increasing_distances(
    spark, monkeypatch
):
    original_lookup = records.Lookup
    lookup_tables = []

    def lookup_spy(table, key):
        lookup_tables.append(table)
        return original_lookup(table, key)

    monkeypatch.setattr(records, "Lookup", lookup_spy)
    approaches_df = spark.range(3001).selectExpr(
        "string(id) AS object_id",
        "date_from_unix_date(int(id)) AS reference_date",
        "CAST(if(id = 3000, 700.5, id) AS decimal(20,3)) AS distance_km",
        "1 AS is_hazardous",
    )
    result = records.closest_since(approaches_df).orderBy("reference_date").collect()
    assert [row.days_since for row in result] == [None, *[1] * 2999, 2300]
    values = [
        value for table in lookup_tables for row in table.collect() for value in row
    ]
    assert max(len(value) for value in values if isinstance(value, list)) <= 64


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default: {CHECKPOINT_SETTING: str(tmp_path)}[key],
    )
    assert new_scratch_path(spark).startswith(f"{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(spark)
