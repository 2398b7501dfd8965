"""Builders for small synthetic test documents and DataFrames."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.datasets import APPROACHES, POSITIONS
from tests.awkward import to_utc_datetime

JUNE_FIRST_UNIX = 1780272000


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def position(second: object, latitude: object = "1", longitude: object = "2") -> dict:
    return {
        "timestamp": second,
        "iss_position": {"latitude": latitude, "longitude": longitude},
    }


def entry(
    object_id: str | None, *approaches: tuple[str, str], **fields: object
) -> dict:
    """Build a feed entry with the given ``(distance, velocity)`` approaches."""
    min_diameter, max_diameter = fields.get("diameter", (None, None))
    return {
        "id": object_id,
        "name": fields.get("name"),
        "absolute_magnitude_h": fields.get("magnitude"),
        "is_potentially_hazardous_asteroid": fields.get("hazardous"),
        "estimated_diameter": {
            "kilometers": {
                "estimated_diameter_min": min_diameter,
                "estimated_diameter_max": max_diameter,
            }
        },
        "close_approach_data": [
            {
                "miss_distance": {"kilometers": distance},
                "relative_velocity": {"kilometers_per_second": velocity},
            }
            for distance, velocity in approaches
        ],
    }


def write_landing_files(
    landing_dir: Path, prefix: str, documents: list[dict], first: int = 0
) -> None:
    """Write one indented JSON file per document, with file names that sort in input order."""
    landing_dir.mkdir(exist_ok=True)
    for index, document in enumerate(documents, first):
        (landing_dir / f"{prefix}_20260601_{index:06}.json").write_text(
            json.dumps(document, indent=2)
        )


def staged_positions(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "latitude": 1.0,
        "longitude": 2.0,
        "timestamp_utc": to_utc_datetime(JUNE_FIRST_UNIX),
    }
    return create_df(
        spark, _add_defaults_and_line_numbers(defaults, rows), POSITIONS.staged_schema
    )


def staged_approaches(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "object_id": "1",
        "reference_date": date(2026, 6, 1),
        "velocity_kms": 1.0,
    }
    return create_df(
        spark, _add_defaults_and_line_numbers(defaults, rows), APPROACHES.staged_schema
    )


def _add_defaults_and_line_numbers(
    defaults: dict, rows: tuple[dict, ...]
) -> list[dict]:
    return [
        {"batch_id": 1, "line_no": line_no, **defaults, **row}
        for line_no, row in enumerate(rows, 1)
    ]
