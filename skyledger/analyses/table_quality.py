"""Data quality checks for the curated tables and the data staged for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, POSITIONS, STAGED_ORDER, Dataset
from skyledger.functions import geo, times
from skyledger.functions.numbers import to_decimal
from skyledger.operators.dedup import keep_first
from skyledger.operators.lookup import salted_join
from skyledger.operators.percentiles import exact_percentiles
from skyledger.operators.sequences import Sequences, lag
from skyledger.transforms.cleaning import readings
from skyledger.transforms.conforming import fits, stored_key

_MAX_STORABLE_DEGREES = 9999
_HOURS_PER_SLICE = 4096


def load_audit(staged: DataFrame, stored: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows per batch that a load would reject, skip as existing or duplicate, or insert."""
    key_cols = list(dataset.key)
    read_counts = staged.groupBy("batch_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(~fits(dataset)).alias("rows_rejected"),
    )
    keyed = staged.withColumns(stored_key(dataset))
    joined = salted_join(
        keyed.filter(fits(dataset)).select(*key_cols, *STAGED_ORDER),
        stored.select(*key_cols, F.lit(True).alias("is_stored")),
        key_cols,
        "left",
        rows_like=keyed,
    )
    # Group existing rows by batch and new rows by key. A new key is inserted by its earliest batch.
    is_new = F.isnull("is_stored")
    outcome_counts = (
        joined.groupBy(
            "is_stored",
            F.when(~is_new, F.col("batch_id")),
            F.when(is_new, F.struct(*key_cols)),
        )
        .agg(
            F.min("batch_id").alias("batch_id"),
            F.count("is_stored").alias("rows_already_stored"),
        )
        .select(
            "batch_id",
            "rows_already_stored",
            is_new.cast("long").alias("rows_inserted"),
        )
    )
    count_cols = ("rows_read", "rows_rejected", "rows_already_stored", "rows_inserted")
    batch_counts = (
        read_counts.unionByName(outcome_counts, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )
    return batch_counts.select(
        F.lit(dataset.name).alias("dataset"),
        "batch_id",
        "rows_read",
        "rows_rejected",
        "rows_already_stored",
        F.expr(
            "rows_read - rows_rejected - rows_already_stored - rows_inserted AS rows_repeated"
        ),
        "rows_inserted",
    )


def ingestion_lag(positions: DataFrame, late_after_s: int = times.HOUR) -> DataFrame:
    """Compute daily ingestion lag statistics with exact percentiles."""
    ingested_unix = F.unix_seconds(times.parse_ingestion_time(F.col("ingestion_ts")))
    lag_histogram = positions.groupBy(
        times.utc_date(F.unix_seconds("timestamp_utc")).alias("reading_date"),
        (ingested_unix - F.col("timestamp_unix")).alias("value"),
    ).agg(F.count("*").alias("weight"))
    late_count = F.when(F.col("value") > late_after_s, F.col("weight")).otherwise(0)
    daily_stats = exact_percentiles(
        lag_histogram,
        ["reading_date"],
        {"median_lag_s": 50, "p95_lag_s": 95, "max_lag_s": 100},
        F.sum("weight").alias("row_count"),
        F.sum(late_count).alias("late_rows"),
    )
    return daily_stats.selectExpr(
        "reading_date",
        "row_count",
        "row_count - measured AS unreadable",
        "late_rows",
        "median_lag_s",
        "p95_lag_s",
        "max_lag_s",
    )


def landed_vs_stored(position_docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Reconcile the first landed reading for each timestamp with the curated table."""
    axes = ("latitude", "longitude")
    storable = readings(position_docs).filter(
        F.greatest(*map(F.abs, axes)) < _MAX_STORABLE_DEGREES
    )
    landed = keep_first(storable, POSITIONS.key, ["file_name"]).select(
        "timestamp_unix",
        "file_name",
        *(
            to_decimal(F.col(c), POSITIONS.field(c).stored_type).alias(f"landed_{c}")
            for c in axes
        ),
    )
    status = (
        F.when(F.isnull("file_name"), "stored_only")
        .when(F.isnull("latitude"), "landed_only")
        .when(
            F.expr("landed_latitude = latitude AND landed_longitude = longitude"),
            "same",
        )
        .otherwise("differs")
    )
    return landed.join(positions, "timestamp_unix", "full").select(
        "timestamp_unix",
        status.alias("status"),
        "file_name",
        *(
            (F.col(f"landed_{axis}") - F.col(axis)).alias(f"{axis}_diff")
            for axis in axes
        ),
    )


def stored_position_checks(positions: DataFrame) -> DataFrame:
    """Validate coordinate ranges and derived columns, returning one row per violation."""
    unix_ts = F.col("timestamp_unix")
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    unix_micros = F.try_multiply(unix_ts, F.lit(1_000_000))
    checks = {
        "latitude_range": geo.is_latitude(latitude),
        "longitude_range": geo.is_longitude(longitude),
        "timestamp": F.unix_micros("timestamp_utc").eqNullSafe(unix_micros),
        "hour": F.col("hour_utc").eqNullSafe(times.utc_hour(unix_ts)),
        "quadrant": F.col("quadrant").eqNullSafe(geo.quadrant(latitude, longitude)),
    }
    return _find_failed_checks(positions, POSITIONS, checks)


def stored_approach_checks(approaches: DataFrame) -> DataFrame:
    """Validate approaches beyond the table's constraints, returning one row per violation."""
    approach_time = F.col("approach_time")
    reference_date = F.col("reference_date")
    approach_date = F.coalesce(
        times.utc_date(times.parse_approach_second(approach_time)),
        times.parse_date(approach_time),
    )
    checks = {
        "time_unreadable": approach_date.isNotNull(),
        "time_on_other_day": approach_date == reference_date,
        "measure_not_positive": F.least("distance_km", "velocity_kms", "diameter_km")
        > 0,
        "flag_unknown": F.coalesce(F.col("is_hazardous").isin(0, 1), F.lit(False)),
        "ingested_afterwards": times.days_ahead(reference_date, F.col("ingestion_ts"))
        >= 0,
    }
    return _find_failed_checks(approaches, APPROACHES, checks)


def missed_hours(positions: DataFrame) -> DataFrame:
    """Find gaps of whole UTC clock hours with no readings, between the first and last reading."""
    hourly = positions.groupBy(
        F.floor(F.col("timestamp_unix") / times.HOUR).alias("hour")
    ).agg(
        F.min("timestamp_unix").alias("first_after"),
        F.max("timestamp_unix").alias("last_unix"),
    )
    sequences = Sequences.split_by(
        hourly, [], ["hour"], F.floor(F.col("hour") / _HOURS_PER_SLICE)
    )
    hour = F.col("hour")
    gap_start_hour = F.floor(F.col("last_before") / times.HOUR) + 1
    return (
        sequences.with_running(last_before=lag(F.col("last_unix")))
        .rows.filter(gap_start_hour < hour)
        .select(
            (gap_start_hour * times.HOUR).alias("gap_start"),
            (hour * times.HOUR).alias("gap_end"),
            (hour - gap_start_hour).alias("missed_hours"),
            "last_before",
            "first_after",
        )
    )


def _find_failed_checks(
    df: DataFrame, dataset: Dataset, checks: dict[str, Column]
) -> DataFrame:
    """Return the row key and ``problem`` for each failed check. A null result is not a failure."""
    failures = F.array(
        *(F.when(~condition, name) for name, condition in checks.items())
    )
    return df.select(*dataset.key, F.explode(failures).alias("problem")).dropna(
        subset="problem"
    )
