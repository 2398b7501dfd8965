"""Transform landed documents into typed, enriched rows.

A row is incomplete if a required value is null before parsing. A non-null but unparseable string
yields a complete row containing a null, which the load may still reject.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, POSITIONS, Dataset
from skyledger.functions import geo, measures, times
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.json_text import deduplicate_keys
from skyledger.functions.numbers import parse_number
from skyledger.operators.dedup import keep_first


def flatten_positions(documents: DataFrame, *keep: str) -> DataFrame:
    """Flatten each position document into one row of raw string fields."""
    return documents.selectExpr(
        *keep,
        "file_name",
        "`timestamp` AS timestamp_text",
        "iss_position.latitude AS latitude_text",
        "iss_position.longitude AS longitude_text",
        "message",
        "_ingestion_ts AS ingestion_ts",
        "_source AS source",
    )


def explode_feed_days(feeds: DataFrame, *keep: str) -> DataFrame:
    """Explode feeds to one row per date key, with its index ``date_no``, ``date_key`` and ``entries``."""
    return feeds.select(
        *keep, F.posexplode(_feed_date_entries()).alias("date_no", "day")
    ).selectExpr(*keep, "date_no", "day.key AS date_key", "day.value AS entries")


def explode_feed_entries(feeds: DataFrame, *keep: str) -> DataFrame:
    """Explode feeds to one row per ``entry``, including nulls, with its date and entry indexes."""
    days_df = explode_feed_days(feeds, *keep).withColumn(
        "reference_date", times.parse_date(F.col("date_key"))
    )
    entries_df = days_df.select("*", F.posexplode("entries").alias("entry_no", "entry"))
    return entries_df.drop("entries")


def count_entries(key_predicate: Callable[[Column], Column] = F.isnotnull) -> Column:
    """Count a feed's entries, including nulls, under the date keys that match the predicate."""

    def add_day_count(acc: Column, day: Column) -> Column:
        return acc + F.zeroifnull(
            F.when(key_predicate(day["key"]), F.array_size(day["value"]))
        )

    zero = F.lit(0).cast("long")
    return F.coalesce(F.aggregate(_feed_date_entries(), zero, add_day_count), zero)


def extract_raw_approach_fields(approach: Column) -> dict[str, Column]:
    """Extract the raw time, velocity and distance from one ``close_approach_data`` element."""
    return {
        "time_text": approach["close_approach_date_full"],
        "velocity_text": approach["relative_velocity"]["kilometers_per_second"],
        "distance_text": approach["miss_distance"]["kilometers"],
    }


def flatten_approaches(feeds: DataFrame, *keep: str) -> DataFrame:
    """Flatten each feed entry into one raw row, using its first listed approach, not the nearest."""
    entries_df = explode_feed_entries(feeds, *keep, "file_name", "_ingestion_ts")
    return entries_df.withColumns(
        extract_raw_approach_fields(F.get("entry.close_approach_data", 0))
    ).selectExpr(
        *keep,
        "file_name",
        "date_no",
        "date_key",
        "reference_date",
        "entry_no",
        "entry.id AS object_id",
        "entry.name",
        "entry.is_potentially_hazardous_asteroid AS hazard_text",
        "entry.absolute_magnitude_h AS magnitude_text",
        "entry.estimated_diameter.kilometers.estimated_diameter_min AS diameter_min_text",
        "entry.estimated_diameter.kilometers.estimated_diameter_max AS diameter_max_text",
        "time_text",
        "velocity_text",
        "distance_text",
        "_ingestion_ts AS ingestion_ts",
    )


def derive_positions(flat: DataFrame) -> DataFrame:
    """Add the parsed and derived columns to flattened positions."""
    epoch_seconds = F.col("timestamp_unix")
    return flat.withColumns(
        {
            "timestamp_unix": times.whole_second(parse_number(F.col("timestamp_text"))),
            "latitude": parse_number(F.col("latitude_text")),
            "longitude": parse_number(F.col("longitude_text")),
        }
    ).withColumns(
        {
            "timestamp_utc": F.timestamp_seconds(epoch_seconds),
            "hour_utc": times.utc_hour(epoch_seconds),
            "quadrant": geo.quadrant(F.col("latitude"), F.col("longitude")),
        }
    )


def derive_approaches(flat: DataFrame) -> DataFrame:
    """Add the parsed and derived columns to flattened feed entries."""
    diameter_bounds = (
        parse_number(F.col(f"diameter_{bound}_text")) for bound in ("min", "max")
    )
    return flat.withColumns(
        {
            "approach_time": F.coalesce("time_text", "date_key"),
            "diameter_km": measures.mean_diameter(*diameter_bounds),
            "velocity_kms": parse_number(F.col("velocity_text")),
            "distance_km": parse_number(F.col("distance_text")),
            "is_hazardous": measures.hazard_flag(F.col("hazard_text")),
            "magnitude": parse_number(F.col("magnitude_text")),
            "source": F.lit(APPROACHES.source),
        }
    )


class CleaningSpec(NamedTuple):
    """The cleaning steps, required columns and arrival-order columns of a dataset."""

    flatten: Callable[..., DataFrame]
    derive: Callable[[DataFrame], DataFrame]
    needed: tuple[str, ...]
    arrival: tuple[str, ...]

    @property
    def is_complete(self) -> Column:
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.needed))


CLEANING_SPECS = {
    POSITIONS: CleaningSpec(
        flatten_positions,
        derive_positions,
        needed=("timestamp_text", "latitude_text", "longitude_text"),
        arrival=("file_name",),
    ),
    APPROACHES: CleaningSpec(
        flatten_approaches,
        derive_approaches,
        needed=("object_id", "distance_text", "velocity_text"),
        arrival=("file_name", "date_no", "entry_no"),
    ),
}


def parse_typed_rows(documents: DataFrame, dataset: Dataset, *keep: str) -> DataFrame:
    """Return every position or feed entry with its arrival order, clean columns and ``is_complete``."""
    spec = CLEANING_SPECS[dataset]
    return spec.derive(spec.flatten(documents, *keep)).select(
        *keep,
        *spec.arrival,
        *dataset.clean_columns,
        spec.is_complete.alias("is_complete"),
    )


def deduplicate_with_counts(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the first complete and first incomplete row per key, with row counts in ``copies``.

    Most rows are duplicates, so only the key is parsed before deduplication.
    """
    spec = CLEANING_SPECS[dataset]
    flat_df = spec.flatten(documents).withColumn("is_complete", spec.is_complete)
    keyed_df = spec.derive(flat_df).select(
        *dict.fromkeys([*flat_df.columns, *dataset.key])
    )
    deduplicated_df = keep_first(
        keyed_df, [*dataset.key, "is_complete"], spec.arrival, "copies"
    )
    return spec.derive(deduplicated_df).select(
        *dataset.clean_columns, "is_complete", "copies"
    )


def clean_rows(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the clean dataset: the first complete row per key, by arrival order."""
    return (
        deduplicate_with_counts(documents, dataset)
        .filter("is_complete")
        .select(*dataset.clean_columns)
    )


def readings(documents: DataFrame) -> DataFrame:
    """Return positions with a valid timestamp and two numeric coordinates, including duplicates."""
    required_columns = ["timestamp_unix", "latitude", "longitude"]
    typed_df = derive_positions(flatten_positions(documents))
    return typed_df.select(
        "file_name", with_pushdown_barrier(F.struct(*required_columns))
    ).dropna(subset=required_columns)


def _feed_date_entries() -> Column:
    return deduplicate_keys(F.map_entries(APPROACHES.data_field))
