"""Tests for landing directories and clean CSV output. The malformed files are synthetic."""

import csv
import json
import math
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, POSITIONS
from skyledger.jobs.maintenance import archive_landing, landing_manifest
from skyledger.jobs.transform import clean_dataset
from skyledger.sources import landing
from skyledger.sources.clean_csv import read_clean_csv, write_clean_csv
from skyledger.sources.landing import read_documents, read_texts
from skyledger.transforms.cleaning import clean_rows, flatten_approaches
from tests.comparing import to_tuples
from tests.rows import JUNE_FIRST_UNIX, entry, create_df, write_landing_files, position


def read_cleaned_rows(spark, landing_dir, dataset):
    return clean_rows(read_documents(spark, str(landing_dir), dataset), dataset)


def test_reads_multiline_json_and_json_lines(spark, tmp_path):
    write_landing_files(tmp_path, "iss_raw", [position(1, "10")])
    records = [position(1, "11"), position(2, "12"), position(2, "13"), position(3, 14)]
    (tmp_path / "iss_raw_20260602_000000.json").write_text(
        "\r\n\n".join(map(json.dumps, records))
    )
    (tmp_path / "notes.json").write_text("not a document")
    df = read_cleaned_rows(spark, tmp_path, POSITIONS).select(
        "timestamp_unix", "latitude"
    )
    assert sorted(to_tuples(df)) == [(1, 10.0), (2, 12.0), (3, 14.0)]


def test_large_json_lines_file_is_read_in_parallel_with_stable_document_names(
    spark, tmp_path
):
    records = [position(n % 5000, n) | {"message": "x" * 50} for n in range(12_000)]
    (tmp_path / "iss_raw_1.json").write_text(
        "\n" + "\r\n\n".join(map(json.dumps, records))
    )
    large_multiline_document = position(9000, -1) | {"message": "x" * 2**20}
    write_landing_files(
        tmp_path, "iss_raw", [large_multiline_document, position(9001, -2)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    documents_df = read_documents(session, str(tmp_path), POSITIONS)
    actual = to_tuples(
        documents_df.select(
            "file_name", "iss_position.latitude", F.spark_partition_id()
        )
    )

    names, latitudes, partition_ids = zip(*sorted(actual))
    assert list(map(int, latitudes)) == [*range(12_000), -1, -2]
    assert (
        names[:2] == ("iss_raw_1.json", "iss_raw_1.json#0000000001")
        and len(set(partition_ids[:-2])) > 5
    )
    assert (
        read_cleaned_rows(session, tmp_path, POSITIONS)
        .agg(F.max("latitude"))
        .first()[0]
        == 4999
    )


@pytest.mark.parametrize("whole_file_bytes", [1, landing.WHOLE_FILE_BYTES])
@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("iss_raw_1.json", '{\n  "timestamp": 1,\n'),
        ("iss_raw_1.json", '{"timestamp": 1} and more'),
        ("iss_raw_1.json", '{"timestamp": 1}\n[]'),
        ("iss_raw_1.json", "\n"),
        ("iss_raw/part-1.txt", '{"file_name": "a", "document": {"timest'),
        ("iss_raw/part-1.txt", '{"timestamp": 1}'),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, monkeypatch, name, text, whole_file_bytes
):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", whole_file_bytes)
    (tmp_path / "iss_raw").mkdir()
    (tmp_path / name).write_text(text)
    with pytest.raises(PySparkException, match=f"Malformed JSON in .*{name}"):
        read_cleaned_rows(spark, tmp_path, POSITIONS).collect()


def test_empty_file_raises_error(spark, tmp_path):
    write_landing_files(tmp_path, "iss_raw", [position(1)])
    (tmp_path / "iss_raw_2.json").touch()
    with pytest.raises(ValueError, match="is empty"):
        read_documents(spark, str(tmp_path), POSITIONS)


def test_directory_without_documents_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(tmp_path), POSITIONS)


@pytest.mark.parametrize("bundled", [False, True])
def test_schema_mismatch_in_one_value_does_not_affect_others(spark, tmp_path, bundled):
    valid_entry = entry("1", ("5", "6"))
    malformed_entry = entry("2", ("7", "8")) | {"estimated_diameter": "n/a"}
    malformed_entry["close_approach_data"].append(3)
    feed = {
        "near_earth_objects": {
            "2026-06-01": [7, valid_entry, malformed_entry],
            "2026-06-02": "closed",
        }
    }
    (tmp_path / "neo_raw").mkdir()
    if bundled:
        (tmp_path / "neo_raw/part-1.txt").write_text(
            json.dumps({"file_name": "a", "document": feed})
        )
    else:
        write_landing_files(tmp_path, "neo_raw", [feed])
    flattened_df = flatten_approaches(read_documents(spark, str(tmp_path), APPROACHES))
    actual = to_tuples(flattened_df.select("entry_no", "object_id", "distance_text"))
    assert actual == [(0, None, None), (1, "1", "5"), (2, "2", "7")]


def test_deduplication_follows_feed_order_and_duplicate_date_key_uses_last_value(
    spark, tmp_path
):
    first, second, third = (
        json.dumps(entry("1", (distance, "1"))) for distance in "123"
    )
    undated_json = f'"z": [{first}], "a": [{second}]'
    days_json = (
        f'{undated_json}, "2026-06-01": [{first}], "2026-06-01": [{third}, {second}]'
    )
    (tmp_path / "neo_raw_1.json").write_text(
        f'{{"near_earth_objects": {{{days_json}}}}}'
    )
    df = read_cleaned_rows(spark, tmp_path, APPROACHES).select(
        "reference_date", "approach_time", "distance_km"
    )
    assert set(to_tuples(df)) == {
        (None, "z", 1.0),
        (date(2026, 6, 1), "2026-06-01", 3.0),
    }


def test_clean_output_is_standard_csv_with_warehouse_column_names(spark, tmp_path):
    name = ' a,"b"\\\r\né '
    write_landing_files(
        tmp_path,
        "neo_raw",
        [{"near_earth_objects": {"2026-06-01": [entry("007", ("1", "2"), name=name)]}}],
    )
    for _ in range(2):
        clean_dataset(spark, str(tmp_path), APPROACHES)
    (part_file,) = (tmp_path / "neo_clean.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert list(row) == [field.warehouse_name for field in APPROACHES.fields]
    assert (row["NEO_ID"], row["NOME"], row["MAGNITUDE"]) == ("007", name, "")


def test_csv_round_trip_preserves_special_characters_and_extreme_values(
    spark, tmp_path
):
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "#", "\0", "\ufeff", "🛰", ""]
    texts = map("".join, product(special_chars, repeat=3))
    rows = [{"object_id": text, "name": text, "source": text} for text in texts]
    rows += [
        {},
        {"reference_date": date.min, "magnitude": 5e-324},
        {"reference_date": date.max},
    ]
    expected_df = create_df(spark, rows, APPROACHES.clean_schema)
    write_clean_csv(expected_df, str(tmp_path), APPROACHES)
    actual_df = read_clean_csv(spark, str(tmp_path), APPROACHES)
    assert Counter(to_tuples(actual_df)) == Counter(to_tuples(expected_df))


def test_csv_written_by_pandas_can_be_read(spark, tmp_path):
    header = ",".join(
        POSITIONS.to_warehouse_names[name] for name in POSITIONS.clean_columns
    )
    line = f"{JUNE_FIRST_UNIX}.0,-inf,,success,,x,2026-06-01 00:00:00+00:00,0,SW"
    (tmp_path / "clean.csv").write_bytes(f"{header}\r\n{line}\r\n".encode())
    assert to_tuples(read_clean_csv(spark, str(tmp_path / "clean.csv"), POSITIONS)) == [
        (
            JUNE_FIRST_UNIX,
            -math.inf,
            None,
            "success",
            None,
            "x",
            datetime(2026, 6, 1),
            0,
            "SW",
        )
    ]
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_clean_csv(spark, str(tmp_path / "clean.csv"), APPROACHES).collect()


def test_archiving_preserves_full_documents_without_duplicates(spark, tmp_path):
    data_dir = tmp_path / "data"
    archive_dir = str(tmp_path / "archive")
    feed = {
        "unknown": [1.5, "é"],
        "near_earth_objects": {"b": [None, entry("1")], "a": []},
    }
    write_landing_files(data_dir, "neo_raw", [feed])
    write_landing_files(data_dir, "iss_raw", [position(1)])
    archive_landing(spark, str(data_dir), archive_dir)
    write_landing_files(data_dir, "iss_raw", [position(1)], first=1)
    archive_landing(spark, str(data_dir), archive_dir)

    manifest_df = landing_manifest(spark, archive_dir).select(
        "dataset", "landing_day", "documents", "records"
    )
    assert set(to_tuples(manifest_df)) == {
        ("positions", "20260601", 2, 2),
        ("approaches", "20260601", 1, 2),
    }
    assert (tmp_path / "archive/neo_raw/landing_day=20260601").is_dir()
    (archived,) = read_texts(spark, archive_dir, APPROACHES).collect()
    assert json.dumps(json.loads(archived.document)) == json.dumps(feed)
    assert read_cleaned_rows(spark, archive_dir, POSITIONS).count() == 1
