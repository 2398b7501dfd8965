"""Generate a small snapshot with boundary values, ties, skewed keys and malformed data.

All rows are synthetic test data, and the malformed strings are intentional.
"""

import json
import math
import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.datasets import APPROACHES, POSITIONS, RESPONSE_SCHEMA

# One hour before a UTC month boundary.
START_UNIX = int(datetime(2026, 5, 31, 23, tzinfo=timezone.utc).timestamp())

NUMBER_TEXTS = [
    None,
    "",
    " 1.5 ",
    "1.50",
    "-0.0",
    "0",
    ".5",
    "5.",
    "2E3",
    "+7",
    "1e400",
    "NaN",
]
NUMBER_TEXTS += [
    "Infinity",
    "3.5d",
    "0x1p4",
    "12,75",
    "1\n",
    "\t1",
    "١٢",
    "9999.9999995",
    "1e17",
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    0.0005,
    -1.0000005,
    10.4995,
    1e300,
]
DOUBLES += [
    9999.9999994,
    9999.9999995,
    99999.9996,
    999999.9999995,
    5.000000000000001e16,
    1e17,
]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a,"b"\\',
    "two\nlines\r\n",
    "nan",
    "null",
    "#",
    "Žofie ☄",
]
TEXTS += ["🛰" * 50, "x" * 51, "x" * 201]
IDS = [None, "", "007", "7", " 7", "7 ", "a", "A", "é", "～", "🛰", "9" * 20, "9" * 21]
TIMESTAMP_TEXTS = [
    None,
    "",
    "unknown",
    "2026-02-30T00:00:00",
    "2026-06-01 00:00:00",
    "2026-06-01T24:00:00",
]
TIMESTAMP_TEXTS += [
    "2026-06-01T00:00:00Z",
    "2026-06-01T00:00:00.1234567",
    "2026-03-08T02:30:00.5",
]
APPROACH_TIMES = [
    None,
    "2026-06-01",
    "2026-jun-01 00:00",
    "2026-Feb-30 00:00",
    "2026-Jun-1 00:00",
    "pending",
]
APPROACH_TIMES += ["2026-Jun-01 24:00", "2026-Mar-08 02:30", "1969-Dec-31 23:59"]
DATE_KEYS = ["", "undated", "2026-06-31", "2026-6-01", "2026-06-01 ", "2026-06-01T00"]
RESPONSE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "3",
    '"{}"',
    "<html>",
    '{"a": ',
    "{} x",
    "{}{}",
    "{},{}",
]
RESPONSE_BODIES += [
    "{'a': 1}",
    "{}",
    " {\n} ",
    '{"_source": "forged", "_ingestion_ts": 1, "a": "{\\"b\\": 1}"}',
]
RESPONSE_BODIES += [
    '{"iss_position": "{}", "near_earth_objects": [], "timestamp": true, "é\\n": null}'
]
RESPONSE_BODIES += [
    '{"iss_position": {}, "near_earth_objects": {}}',
    '{"ISS_POSITION": {}, "n": "3"}',
]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def seconds(self, count: int) -> list[int]:
        intervals = (
            self.mostly(self.pick([1, 59, 60, 120, 300, 600]), [601, 3600, 86400])
            for _ in range(count)
        )
        return list(accumulate(intervals, initial=START_UNIX))

    def degrees(self, limit: int) -> float:
        boundary_values = [
            limit,
            -limit,
            limit + 0.000001,
            0.0,
            -0.000001,
            5.0,
            -90.0,
            90.0,
            0.00005,
        ]
        return float(
            self.mostly(
                round(self.random.uniform(-limit, limit), 6), boundary_values, 0.3
            )
        )

    def day(self) -> date:
        outlier_dates = [
            date(2025, 12, 31),
            date(2024, 2, 29),
            date(2026, 7, 1),
            date(2027, 1, 1),
        ]
        return self.mostly(
            date(2026, 5, 22) + timedelta(self.random.randrange(16)), outlier_dates
        )

    def stamp(self) -> str | None:
        timestamp = to_utc_datetime(
            START_UNIX + self.pick([0, 1, 3600, 3601, -86400]) + self.pick([0, 0.25])
        )
        return self.mostly(timestamp.replace(tzinfo=None).isoformat(), TIMESTAMP_TEXTS)

    def object_id(self) -> str | None:
        return self.mostly(
            self.mostly(str(self.random.randrange(90)), ["hot"], 0.35), IDS
        )

    def measure(self) -> float:
        return self.mostly(
            round(self.random.lognormvariate(0, 3), 7), [0.01, 0.1, 1.0, 20.5], 0.4
        )

    def number_text(self, default: float) -> str | None:
        return self.mostly(str(default), NUMBER_TEXTS)

    def position_document(self, second: int) -> dict:
        coordinates = {
            "latitude": self.number_text(self.degrees(90)),
            "longitude": self.number_text(self.degrees(180)),
        }
        epoch = self.mostly(
            second + self.pick([0, 0, 0.7]),
            [START_UNIX] * 6 + [second * 1000, -0.5, 9e9],
            0.4,
        )
        return {
            "timestamp": self.number_text(epoch),
            "iss_position": self.mostly(
                coordinates, [None, {"latitude": "-0.0", "longitude": "1.50"}]
            ),
            "message": self.mostly("success", TEXTS),
        }

    def entry(self) -> dict | None:
        approaches = [
            {
                "close_approach_date_full": self.mostly(
                    "2026-Jun-01 04:15", APPROACH_TIMES + TEXTS
                ),
                "relative_velocity": self.mostly(
                    {"kilometers_per_second": self.number_text(self.measure())},
                    [None],
                    0.04,
                ),
                "miss_distance": self.mostly(
                    {"kilometers": self.number_text(self.measure())}, [None], 0.04
                ),
            }
            for _ in range(self.pick([1, 1, 2]))
        ]
        diameter_bounds = {
            f"estimated_diameter_{bound}": self.number_text(self.measure())
            for bound in ("min", "max")
        }
        entry = {
            "id": self.object_id(),
            "name": self.mostly("rock", TEXTS),
            "absolute_magnitude_h": self.number_text(self.measure()),
            "is_potentially_hazardous_asteroid": self.pick(
                ["true", "false", " TRUE ", "1", "yes", None]
            ),
            "estimated_diameter": self.mostly(
                {"kilometers": diameter_bounds}, [None, {"kilometers": None}]
            ),
            "close_approach_data": self.mostly(
                approaches, [None, [], [None, *approaches]]
            ),
        }
        return self.mostly(entry, [None], 0.04)

    def feed(self) -> dict:
        entries_by_date = {
            self.mostly(self.day().isoformat(), DATE_KEYS): self.mostly(
                [self.entry() for _ in range(5)], [None, []]
            )
            for _ in range(4)
        }
        return {
            "element_count": self.mostly(
                self.pick(["10", "15", "020"]), NUMBER_TEXTS + ["1234567890"], 0.3
            ),
            "near_earth_objects": self.mostly(entries_by_date, [None, {}]),
        }

    def landed(self, prefix: str, file_index: int, document: dict) -> dict:
        file_date = self.mostly(
            f"2026060{file_index % 4 + 1}", ["2026-6-1", "00000007"], 0.05
        )
        provenance = {
            "_ingestion_ts": self.stamp(),
            "_source": self.mostly("somewhere", TEXTS),
        }
        return {
            "file_name": f"{prefix}_{file_date}_{file_index:06}.json",
            **document,
            **provenance,
        }

    def response(self, response_id: int) -> dict:
        feed = self.mostly(self.pick(["position", "approach"]), ["other"], 0.05)
        document = (
            self.position_document(START_UNIX + response_id)
            if feed == "position"
            else self.feed()
        )
        body = json.dumps(
            self.unquoted(document),
            indent=self.pick([None, 2]),
            ensure_ascii=response_id % 2,
        )
        run_at = to_utc_datetime(START_UNIX + self.random.randrange(50) * 3600)
        return {
            "response_id": response_id,
            "feed": feed,
            "run_at": run_at,
            "attempt": self.pick([1, 1, 2, 3]),
            "fetched_at": run_at
            + timedelta(seconds=self.pick([0, 0.5, 0.000001, 300, 3e6])),
            "http_status": self.mostly(200, [None, 399, 400, 503], 0.2),
            "body": (
                RESPONSE_BODIES[response_id // 3 % len(RESPONSE_BODIES)]
                if response_id % 3 == 0
                else body
            ),
        }

    def unquoted(self, value: object) -> object:
        """Randomly convert numeric and boolean string values to JSON numbers and booleans."""
        if isinstance(value, dict):
            return {name: self.unquoted(member) for name, member in value.items()}
        if isinstance(value, list):
            return [self.unquoted(element) for element in value]
        is_json_literal = value and re.fullmatch(
            r"true|false|-?[1-9][0-9]{0,9}(\.[0-9]+)?", value
        )
        return (
            json.loads(value) if is_json_literal and self.pick([True, False]) else value
        )

    def staged(self, rows: list[dict]) -> list[dict]:
        batch_ids = [self.mostly(self.random.randrange(250), [100], 0.33) for _ in rows]
        return [
            {"batch_id": batch_id, "line_no": line_no, **row}
            for line_no, (batch_id, row) in enumerate(zip(batch_ids, rows), 1)
        ]

    def staged_position(self, second: int) -> dict:
        return {
            "timestamp_unix": self.mostly(
                second + self.pick([0.0, 0.5]), DOUBLES + [float(START_UNIX)] * 40, 0.4
            ),
            "latitude": self.mostly(self.degrees(90), DOUBLES),
            "longitude": self.mostly(self.degrees(180), DOUBLES),
            "message": self.mostly("success", TEXTS),
            "ingestion_ts": self.mostly(self.stamp(), TEXTS),
            "source": self.mostly("somewhere", TEXTS),
            "timestamp_utc": self.mostly(
                to_utc_datetime(second + 0.75), [None, to_utc_datetime(-0.5)], 0.05
            ),
            "hour_utc": self.mostly(23, [None, 99, -99, 100, -100]),
            "quadrant": self.mostly("NE", [None, "", "abc", "abcd"]),
        }

    def staged_approach(self) -> dict:
        measure_columns = ("diameter_km", "velocity_kms", "distance_km", "magnitude")
        return {
            "object_id": self.object_id(),
            "name": self.mostly(
                self.pick([None, "", " "]), [f"name {n}" for n in range(60)] + TEXTS
            ),
            "reference_date": self.mostly(
                self.mostly(self.day(), [date(2026, 6, 1)], 0.7), [None], 0.03
            ),
            "approach_time": self.mostly("2026-Jun-01 04:15", TEXTS),
            **{
                name: self.mostly(self.mostly(20.5, [self.measure()], 0.4), DOUBLES)
                for name in measure_columns
            },
            "is_hazardous": self.pick([True, True, False, None]),
            "ingestion_ts": self.stamp(),
            "source": self.mostly("somewhere", TEXTS),
        }

    def stored_position(self, second: int) -> dict:
        return {
            "timestamp_unix": second,
            "timestamp_utc": to_utc_datetime(
                self.mostly(second, [START_UNIX, second + 0.5])
            ),
            "latitude": Decimal(f"{self.degrees(90):.6f}"),
            "longitude": Decimal(f"{self.degrees(180):.6f}"),
            "hour_utc": self.mostly(second // 3600 % 24, [None, 99]),
            "quadrant": self.mostly(
                ("NE", None)[second // 7000 % 2], [None, "ne", "NE ", "SW"]
            ),
            "message": self.mostly("success", TEXTS),
            "ingestion_ts": self.stamp(),
            "source": self.mostly("somewhere", TEXTS),
        }

    def stored_approach(self, object_id: str, reference_date: date) -> dict:
        def make_decimal(scale: int, multiplier: float = 1) -> Decimal | None:
            value = Decimal(f"{min(self.measure(), 9e4) * multiplier:.{scale}f}")
            return self.mostly(
                value, [None, None, Decimal(0), Decimal("-2.5"), Decimal("20.5")]
            )

        time_of_day = self.pick(["00:00", "00:30", "01:00", "01:01", "23:00", "23:30"])
        return {
            "object_id": object_id,
            "name": self.mostly(f"called {object_id}", TEXTS, 0.05),
            "reference_date": reference_date,
            "approach_time": self.mostly(
                f"{reference_date:%Y-%b-%d} {time_of_day}", APPROACH_TIMES
            ),
            "diameter_km": make_decimal(6),
            "velocity_kms": make_decimal(6),
            "distance_km": (
                None
                if reference_date.year == 2024
                else make_decimal(3, multiplier=1922)
            ),
            "is_hazardous": self.pick([1, 1, 0, None, 2]),
            "magnitude": make_decimal(3),
            "ingestion_ts": self.stamp(),
            "source": self.mostly("somewhere", TEXTS),
        }


def to_utc_datetime(second: float) -> datetime:
    return datetime.fromtimestamp(second, timezone.utc)


def tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    approach_keys = sorted(
        {(factory.object_id() or "none", factory.day()) for _ in range(600)}
    )
    return {
        "api_responses": [factory.response(response_id) for response_id in range(240)],
        "position_docs": [
            factory.landed("iss_raw", index, factory.position_document(second))
            for index, second in enumerate(factory.seconds(400))
        ],
        "approach_feeds": [
            factory.landed("neo_raw", index, factory.feed()) for index in range(50)
        ],
        "staged_positions": factory.staged(
            [factory.staged_position(second) for second in factory.seconds(400)]
        ),
        "staged_approaches": factory.staged(
            [factory.staged_approach() for _ in range(900)]
        ),
        "stored_positions": [
            factory.stored_position(second)
            for second in [-61, 59, *factory.seconds(900)]
        ],
        "stored_approaches": [factory.stored_approach(*key) for key in approach_keys],
    }


def write_snapshot(snapshot_dir: Path, rows_by_table: dict[str, list[dict]]) -> None:
    """Write all snapshot tables to Parquet; tables missing from ``rows_by_table`` are empty."""
    schemas = {
        "api_responses": StructType.fromDDL(RESPONSE_SCHEMA),
        "position_docs": POSITIONS.landed_schema,
        "approach_feeds": APPROACHES.landed_schema,
        "staged_positions": POSITIONS.staged_schema,
        "staged_approaches": APPROACHES.staged_schema,
        "stored_positions": POSITIONS.stored_schema,
        "stored_approaches": APPROACHES.stored_schema,
    }
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, snapshot_dir / f"{name}.parquet")
