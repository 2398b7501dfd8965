"""Tests that streaming results match batch results across input splits, restarts and replays."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, DATASETS, POSITIONS, RESPONSE_SCHEMA
from skyledger.plans import load_duckdb_sql
from skyledger.plans.workspace import Workspace
from skyledger.session import create_small_df
from skyledger.sources import landing
from skyledger.sources.clean_csv import stream_staged_csv
from skyledger.streaming import alerts, loading, monitors
from skyledger.streaming.running import StreamRunner
from tests.comparing import assert_same_rows, run_duckdb, to_tuples
from tests.rows import JUNE_FIRST_UNIX, write_landing_files, position, staged_approaches

FILE_HASH_SPLIT_FILTERS = (
    "pmod(xxhash64(file_name), 2) = 0",
    "pmod(xxhash64(file_name), 2) = 1",
)
FILE_NAME_SPLIT_FILTERS = (
    "substr(file_name, 9) < '20260603'",
    "substr(file_name, 9) >= '20260603'",
)
LINE_NUMBER_SPLIT_FILTERS = (
    "(batch_id, line_no) < (100L, 200L)",
    "(batch_id, line_no) >= (100L, 200L)",
)


class CrashBeforeCommitRun(StreamRunner):
    """Stream runner that fails after processing a micro-batch but before the checkpoint commit."""

    def for_each_batch(self, stream_df, process_batch, mode="append"):
        def process_and_fail(batch_df):
            process_batch(batch_df)
            raise RuntimeError("stopped")

        return super().for_each_batch(stream_df, process_and_fail, mode)


@pytest.fixture
def work(odd):
    return Workspace(odd.spark, odd.folder)


def land_and_stream_documents(workspace, dataset, split_filter):
    documents_df = workspace.snapshot.documents(dataset).filter(split_filter)
    landing.append_bundles(
        landing.to_json_texts(documents_df, dataset), workspace.data_dir, dataset
    )
    return landing.stream_documents(workspace.spark, workspace.data_dir, dataset)


def crash_and_restart_stream(workspace, start_stream, split_filters):
    """Crash the stream on the first input split, then restart it with both splits available."""
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_stream(
            split_filters[0], CrashBeforeCommitRun(workspace.stream_run.progress_dir)
        ).awaitTermination()
    start_stream(split_filters[1], workspace.stream_run).awaitTermination()


def assert_matches_expected(workspace, actual_df, query_name):
    expected = run_duckdb(workspace.snapshot.folder, load_duckdb_sql(query_name))
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_ingest_limits_files_per_batch_and_accepts_old_modification_times(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "raw")

    def process_available_files():
        documents_df = landing.stream_documents(
            spark, str(data_dir), POSITIONS, files_per_batch=2
        )
        query = loading.ingest_raw(
            documents_df, output_dir, POSITIONS, StreamRunner(f"{tmp_path}/progress")
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    write_landing_files(data_dir, "iss_raw", [position(1), position(2), position(3)])
    assert process_available_files() == [2, 1]
    write_landing_files(data_dir, "iss_raw", [position(4)], first=3)
    os.utime(max(data_dir.glob("*.json")), (1e9, 1e9))
    assert process_available_files() == [1]
    assert spark.read.parquet(output_dir).count() == 4


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_append_new_rows_recovers_after_crash(work, dataset):
    def start_stream(split_filter, runner):
        return loading.append_new_rows(
            land_and_stream_documents(work, dataset, split_filter),
            work.tables_dir,
            dataset,
            runner,
        )

    crash_and_restart_stream(
        work.restore(tables=(dataset,)), start_stream, FILE_NAME_SPLIT_FILTERS
    )
    assert_matches_expected(
        work, work.read_table(dataset), f"stream_append_{dataset.name}"
    )


def test_stream_preserves_order_across_single_files_and_bundles(spark, tmp_path):
    data_dir, batches = tmp_path / "data", []

    def land_bundles(*timestamps):
        documents = [
            (f"iss_raw_20260601_{n:06}.json", json.dumps(position(n)))
            for n in timestamps
        ]
        landing.append_bundles(
            create_small_df(spark, documents, "file_name string, document string"),
            str(data_dir),
            POSITIONS,
        )

    land_bundles(2, 0, 1)
    write_landing_files(data_dir, "iss_raw", [position(3)], first=3)
    land_bundles(5, 4)
    documents_df = landing.stream_documents(
        spark, str(data_dir), POSITIONS, files_per_batch=1
    )
    StreamRunner(f"{tmp_path}/progress").for_each_batch(
        documents_df,
        lambda batch_df: batches.append(
            [int(row.timestamp) for row in batch_df.collect()]
        ),
    ).awaitTermination()
    assert batches == [[n] for n in range(6)]


def test_hourly_counts_include_late_documents_after_restart(work):
    def start_stream(split_filter, runner):
        return monitors.aggregate_hourly(
            land_and_stream_documents(work, POSITIONS, split_filter),
            work.output_dir,
            runner,
        )

    crash_and_restart_stream(work, start_stream, FILE_HASH_SPLIT_FILTERS)
    assert_matches_expected(
        work,
        monitors.hours_table(work.spark, work.output_dir).read(),
        "stream_hourly_positions",
    )


def test_sessions_include_late_documents_after_restart(work):
    def start_stream(split_filter, runner):
        return monitors.track_sessions(
            land_and_stream_documents(work, POSITIONS, split_filter),
            work.output_dir,
            runner,
        )

    crash_and_restart_stream(work, start_stream, FILE_HASH_SPLIT_FILTERS)
    sessions_df = monitors.sessions_table(work.spark, work.output_dir).read()
    assert_matches_expected(work, sessions_df, "stream_tracking_sessions")


def test_late_reading_rewrites_only_partitions_of_adjacent_sessions(spark, tmp_path):
    data_dir = tmp_path / "data"
    table = monitors.sessions_table(spark, str(tmp_path / "sessions"))

    def ingest_readings(timestamps, first_file_index):
        write_landing_files(
            data_dir, "iss_raw", list(map(position, timestamps)), first_file_index
        )
        documents_df = landing.stream_documents(spark, str(data_dir), POSITIONS)
        runner = StreamRunner(str(tmp_path / "progress"))
        monitors.track_sessions(documents_df, table.path, runner).awaitTermination()
        return set(tmp_path.glob("sessions/**/month=1970-*/part-*"))

    unaffected_files = ingest_readings(
        [5_000_000, JUNE_FIRST_UNIX - 1, JUNE_FIRST_UNIX + 599, JUNE_FIRST_UNIX + 1799],
        0,
    )
    assert (
        unaffected_files
        and ingest_readings([JUNE_FIRST_UNIX + 1199], 4) == unaffected_files
    )
    assert sorted(to_tuples(table.read())) == [
        (5_000_000, 5_000_000, 1),
        (JUNE_FIRST_UNIX - 1, JUNE_FIRST_UNIX + 1799, 4),
    ]


def test_late_file_merges_two_sessions_in_running_stream(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "sessions")
    write_landing_files(
        data_dir, "iss_raw", [position(0), position(1200), position(1801)]
    )
    runner = StreamRunner(str(tmp_path / "progress"), every="100 milliseconds")
    query = monitors.track_sessions(
        landing.stream_documents(spark, str(data_dir), POSITIONS), output_dir, runner
    )
    try:
        query.processAllAvailable()
        assert spark.read.parquet(output_dir).count() == 3
        late_df = spark.range(1).selectExpr("'iss_raw_late.json' AS file_name")
        payload = '{"timestamp": 600, "iss_position": {"latitude": 0, "longitude": 0}}'
        landing.append_bundles(
            late_df.withColumn("document", F.lit(payload)), str(data_dir), POSITIONS
        )
        query.processAllAvailable()
    finally:
        query.stop()
    sessions_df = monitors.sessions_table(spark, output_dir).read()
    assert sorted(to_tuples(sessions_df)) == [(0, 1200, 3), (1801, 1801, 1)]


def test_alerts_are_emitted_exactly_once_after_restart_and_full_replay(work):
    def start_stream(split_filter, runner):
        work.snapshot.staged(APPROACHES).filter(split_filter).write.parquet(
            work.data_dir, mode="append"
        )
        staged_df = work.spark.readStream.schema(APPROACHES.staged_schema).parquet(
            work.data_dir
        )
        return alerts.emit_alerts(staged_df, work.output_dir, runner)

    crash_and_restart_stream(work, start_stream, LINE_NUMBER_SPLIT_FILTERS)
    start_stream(
        "true", StreamRunner(f"{work.stream_run.progress_dir}-anew")
    ).awaitTermination()
    assert_matches_expected(
        work, alerts.read_alerts(work.spark, work.output_dir), "stream_hazard_alerts"
    )


def test_only_alerts_for_objects_in_batch_are_shuffled(spark, monkeypatch):
    original_keep_last = alerts.keep_last
    shuffled_row_counts = []

    def keep_last_spy(df, key, order):
        shuffled_row_counts.append(df.count())
        return original_keep_last(df, key, order)

    def create_sightings_df(*rows):
        columns = ("batch_id", "line_no", "object_id", "reference_date", "distance_km")
        return staged_approaches(spark, *rows).select(*columns)

    monkeypatch.setattr(alerts, "keep_last", keep_last_spy)
    existing_alerts_df = create_sightings_df(
        *({"object_id": str(n), "distance_km": 5.0} for n in range(500))
    )
    (alert,) = alerts.find_new_alerts(
        create_sightings_df({"batch_id": 2, "distance_km": 4.0}), existing_alerts_df
    ).collect()
    assert (alert.previous_km, shuffled_row_counts) == (5.0, [1])


def test_incomplete_run_state_persists_across_restart(work):
    def start_stream(split_filter, runner):
        work.snapshot.responses().filter(split_filter).write.parquet(
            work.data_dir, mode="append"
        )
        responses_df = work.spark.readStream.schema(RESPONSE_SCHEMA).parquet(
            work.data_dir
        )
        return monitors.track_ready_runs(responses_df, work.output_dir, runner)

    crash_and_restart_stream(
        work, start_stream, ("response_id % 2 = 0", "response_id % 2 = 1")
    )
    assert_matches_expected(
        work,
        monitors.ready_runs_table(work.spark, work.output_dir).read(),
        "stream_run_readiness",
    )
