"""End-to-end tests from landing files to the report, with hand-written inputs and expectations."""

import json
import os
from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.datasets import APPROACHES, RESPONSE_SCHEMA
from skyledger.jobs import warehouse
from skyledger.sources.database import embedded_database
from skyledger.sources.tables import curated_table
from tests.awkward import to_utc_datetime
from tests.comparing import to_tuples
from tests.rows import JUNE_FIRST_UNIX, entry, create_df, write_landing_files, position

ALPHA = {
    "name": "Alpha",
    "hazardous": True,
    "diameter": (0.1, 0.3),
    "magnitude": 19.125,
}
BETA = {"name": "Beta", "hazardous": False, "diameter": (0, 0.2), "magnitude": 25}
GAMMA = {"name": "Gamma", "hazardous": True, "diameter": (0.5, 1.0), "magnitude": 18}
ZETA = {"name": "Zeta", "hazardous": True, "diameter": (0.02, 0.04), "magnitude": 22}

POSITION_DOCUMENTS = [
    position(JUNE_FIRST_UNIX, "10.0001", "20.0000"),
    position(JUNE_FIRST_UNIX + 1800, "10.0000", "-20.0001"),
    position(JUNE_FIRST_UNIX, "-5.0000", "-5.0000"),
    position(JUNE_FIRST_UNIX + 3600, "0.0000", "-0.0000"),
    position(JUNE_FIRST_UNIX + 86399, "-51.6000", "179.9000"),
    position(JUNE_FIRST_UNIX + 169200, "-40.0000", "-179.9000"),
    {"timestamp": JUNE_FIRST_UNIX + 7200},
    position(JUNE_FIRST_UNIX + 7200, "45.5000", "100.2500"),
    position(None),
    position(JUNE_FIRST_UNIX + 10800, "junk", "5.0000"),
]
FEED_DAYS = [
    {
        "2026-06-30": [
            entry("1001", ("384400", "20.5"), **ALPHA),
            entry("1002", ("1000000.5", "7.0005"), **BETA),
            entry("1003", ("768800", "20.5"), ("10", "1"), **GAMMA),
        ],
        "2026-07-01": [
            entry("1001", ("1922000", "12.25"), **ALPHA),
            entry("1004", name="Delta"),
            entry(None, ("9", "9")),
        ],
    },
    {
        "2026-06-30": [entry("1001", ("1", "99"), **ALPHA)],
        "2026-07-01": [
            entry("1005", ("junk", "3")),
            entry("1006", ("5000000", "junk"), **ZETA),
        ],
        "2026-07-02": [],
    },
]
EXPECTED_REPORT = {
    "positions_by_hour": [
        "0 2 10.0001 -0.0001",
        "1 1 0.0000 0.0000",
        "2 1 45.5000 100.2500",
        "23 2 -45.8000 0.0000",
    ],
    "closest_approaches": [
        "1001 Alpha 384400 20.500 200.0 SIM 2026-06-30",
        "1003 Gamma 768800 20.500 750.0 SIM 2026-06-30",
        "1002 Beta 1000001 7.001 None NÃO 2026-06-30",
        "1001 Alpha 1922000 12.250 200.0 SIM 2026-07-01",
        "1006 Zeta 5000000 None 30.0 SIM 2026-07-01",
        "1005 None None 3.000 None NÃO 2026-07-01",
    ],
    "monthly_distance": [
        "2026-06 3 717734 384400 1000001",
        "2026-07 3 3461000 1922000 5000000",
    ],
    "positions_by_quadrant": [
        "NE 3 0.0000 45.5000 0.0000 100.2500",
        "NW 1 10.0000 10.0000 -20.0001 -20.0001",
        "SE 1 -51.6000 -51.6000 179.9000 179.9000",
        "SW 1 -40.0000 -40.0000 -179.9000 -179.9000",
    ],
    "hazard_ranking": [
        "1006 Zeta None 13.0073 30.0 22.00 2026-07-01 1",
        "1001 Alpha 20.500 1.0000 200.0 19.13 2026-06-30 2",
        "1003 Gamma 20.500 2.0000 750.0 18.00 2026-06-30 2",
        "1001 Alpha 12.250 5.0000 200.0 19.13 2026-07-01 4",
    ],
}
WAREHOUSE_FOLDERS = (
    "q1_iss_por_hora",
    "q2_neo_mais_proximos",
    "q3_distancia_mensal_neo",
    "q4_iss_por_quadrante",
    "q5_ranking_neos_perigosos",
)


@pytest.fixture
def places(tmp_path):
    """Return a populated landing directory and unused paths for the tables and report."""
    write_landing_files(tmp_path / "data", "iss_raw", POSITION_DOCUMENTS)
    write_landing_files(
        tmp_path / "data",
        "neo_raw",
        [{"near_earth_objects": days} for days in FEED_DAYS],
    )
    return [str(tmp_path / name) for name in ("data", "tables", "report")]


def as_line(values):
    return " ".join(map(str, values))


def read_report(report_dir, folders=tuple(EXPECTED_REPORT)):
    return {
        name: [
            as_line(json.loads(line, parse_float=str).values())
            for part_file in sorted(Path(report_dir, folder).glob("part-*"))
            for line in part_file.read_text(encoding="utf-8").splitlines()
        ]
        for name, folder in zip(EXPECTED_REPORT, folders, strict=True)
    }


def test_sql_script_results_match_report(spark, places):
    data_dir, tables_dir, output_dir = places
    options = [
        "--data",
        data_dir,
        "--tables",
        tables_dir,
        "--progress",
        f"{output_dir}/progress",
    ]
    assert main(["stream", *options]) == 0
    warehouse.register_views(
        lambda dataset: curated_table(spark, tables_dir, dataset).read()
    )
    results = warehouse.run_script(spark, warehouse.read_standard_script(), output_dir)
    expected = [
        [line.replace("NÃO", "NAO") for line in lines]
        for lines in EXPECTED_REPORT.values()
    ]
    assert [
        list(map(as_line, to_tuples(result_df))) for result_df in results
    ] == expected

    options = ["--tables", tables_dir, "--output", output_dir, "--warehouse-names"]
    assert main(["report", *options]) == 0
    assert read_report(output_dir, WAREHOUSE_FOLDERS) == EXPECTED_REPORT
    for name, result_df in zip(WAREHOUSE_FOLDERS, results):
        first_line = spark.read.text(f"{output_dir}/{name}").first().value
        assert list(json.loads(first_line)) == [
            column.lower() for column in result_df.columns
        ]


def test_separate_commands_produce_expected_report(spark, places):
    data_dir, tables_dir, report_dir = places
    assert main(["transform", "--data", data_dir]) == 0
    assert main(["report", "--tables", tables_dir, "--output", report_dir]) == 1
    assert main(["load", "--data", data_dir, "--tables", tables_dir, "--strict"]) == 1
    assert curated_table(spark, tables_dir, APPROACHES).read().isEmpty()
    assert main(["load", "--data", data_dir, "--tables", tables_dir]) == 0
    assert main(["report", "--tables", tables_dir, "--output", report_dir]) == 0
    assert read_report(report_dir) == EXPECTED_REPORT


def test_run_command_loads_responses_into_database_and_writes_report(
    spark, tmp_path, monkeypatch
):
    bodies = [("position", document) for document in POSITION_DOCUMENTS]
    bodies += [("approach", {"near_earth_objects": days}) for days in FEED_DAYS]
    common_fields = {
        "run_at": to_utc_datetime(JUNE_FIRST_UNIX),
        "fetched_at": to_utc_datetime(JUNE_FIRST_UNIX),
        "http_status": 200,
    }
    rows = [
        {
            "response_id": response_id,
            "feed": feed,
            "body": json.dumps(body),
            **common_fields,
        }
        for response_id, (feed, body) in enumerate(bodies)
    ]
    create_df(spark, rows, RESPONSE_SCHEMA).write.parquet(f"{tmp_path}/responses")
    options = ["--data", f"{tmp_path}/data", "--output", f"{tmp_path}/report"]
    with embedded_database(spark) as database:
        monkeypatch.setenv("SKYLEDGER_JDBC_URL", database.url)
        assert main(["run", *options, "--responses", f"{tmp_path}/responses"]) == 0
        assert read_report(tmp_path / "report") == EXPECTED_REPORT

        database.connect().createStatement().executeUpdate("DELETE FROM ISS_POSITIONS")
        assert main(["process", *options]) == 0
        assert read_report(tmp_path / "report") == EXPECTED_REPORT
