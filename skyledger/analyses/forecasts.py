"""Analyses of the source's forecast revisions, based on the staged approaches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, STAGED_ORDER
from skyledger.functions import times
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.numbers import is_finite
from skyledger.operators.dedup import keep_last
from skyledger.operators.lookup import salted_join
from skyledger.operators.sequences import Sequences, lag, sum_before

_MAX_STORABLE_KM = 1e17


def filter_valid_forecasts(staged: DataFrame) -> DataFrame:
    """Keep staged rows with a non-null key and a finite distance and velocity."""
    is_valid = is_finite(F.col("distance_km")) & is_finite(F.col("velocity_kms"))
    return staged.filter("object_id IS NOT NULL AND reference_date IS NOT NULL").filter(
        is_valid
    )


def forecast_values() -> Column:
    """Return a struct of the columns used to compare two forecasts of an approach."""
    return F.struct("distance_km", "velocity_kms")


def forecast_revisions(staged: DataFrame) -> DataFrame:
    """Summarise how often and by how much each approach's forecast changed across staged rows."""
    history = Sequences.split_hot_keys(
        filter_valid_forecasts(staged), APPROACHES.key, STAGED_ORDER
    )
    values = forecast_values()
    order_key = F.struct(*STAGED_ORDER)
    revision_stats = (
        history.with_running(values_before=lag(values))
        .rows.groupBy(*APPROACHES.key)
        .agg(
            F.count("*").alias("sightings"),
            F.count_if(values != F.col("values_before")).alias("revisions"),
            F.min_by(values, order_key).alias("first"),
            F.max_by(values, order_key).alias("last"),
            (F.max("distance_km") - F.min("distance_km")).alias("distance_spread_km"),
        )
    )
    return revision_stats.selectExpr(
        *APPROACHES.key,
        "sightings",
        "revisions",
        "first.distance_km AS first_distance_km",
        "last.distance_km AS last_distance_km",
        "first.velocity_kms AS first_velocity_kms",
        "last.velocity_kms AS last_velocity_kms",
        "distance_spread_km",
    )


def hazard_flag_changes(staged: DataFrame) -> DataFrame:
    """Return the rows where an object's hazard flag differs from its previous non-null value."""
    hazard_flags = staged.select(*STAGED_ORDER, "object_id", "is_hazardous").dropna()
    changes = (
        Sequences.split_hot_keys(hazard_flags, ["object_id"], STAGED_ORDER)
        .with_running(before=lag(F.struct("is_hazardous", "batch_id")))
        .narrowed_to(F.col("is_hazardous") != F.col("before.is_hazardous"))
        .with_running(earlier_changes=sum_before(F.lit(1)))
    )
    return changes.rows.selectExpr(
        *STAGED_ORDER,
        "object_id",
        "is_hazardous",
        "before.batch_id AS previous_batch_id",
        "earlier_changes + 1 AS change_no",
    )


def forecast_error_by_lead(staged: DataFrame) -> DataFrame:
    """Compute distance error against the latest ingested forecast, by lead time in days."""
    key = list(APPROACHES.key)
    order = ["ingested_at", *STAGED_ORDER]
    distance = F.col("distance_km")
    ingested_at = times.parse_ingestion_time(F.col("ingestion_ts")).alias("ingested_at")
    forecasts = (
        staged.dropna(subset=key)
        .filter((distance > 0) & (distance < _MAX_STORABLE_KM))
        .select(
            *key, *STAGED_ORDER, distance, with_pushdown_barrier(F.struct(ingested_at))
        )
        .filter("ingested_at IS NOT NULL")
    )
    latest_forecasts = keep_last(forecasts, key, order).select(
        *key, F.struct(*STAGED_ORDER).alias("final_line"), distance.alias("final_km")
    )
    lead_days = F.datediff(
        "reference_date", times.utc_date(F.unix_seconds("ingested_at"))
    )
    error = F.abs(distance - F.col("final_km"))
    return (
        salted_join(forecasts, latest_forecasts, key, rows_like=staged)
        .filter(F.struct(*STAGED_ORDER) != F.col("final_line"))
        .groupBy(lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(error > 0).alias("revised"),
            F.avg(error).alias("mean_error_km"),
            F.max(error).alias("max_error_km"),
            F.avg(error / F.col("final_km")).alias("mean_relative_error"),
        )
    )
