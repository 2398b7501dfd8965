"""SCD Type 2 history of all forecast versions, including those the keep-first load discards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.analyses.forecasts import forecast_values, filter_valid_forecasts
from skyledger.datasets import APPROACHES
from skyledger.operators.sequences import Sequences, lead, lag, sum_before
from skyledger.scratch import saved
from skyledger.sources.tables import MonthlyTable

_SCHEMA = (
    "object_id string, reference_date date, version_no int, distance_km double, "
    "velocity_kms double, valid_from_batch bigint, valid_to_batch bigint, is_current boolean"
)


def history_table(spark: SparkSession, path: str) -> MonthlyTable:
    key_cols = (*APPROACHES.key, "version_no")
    return MonthlyTable(
        spark, path, StructType.fromDDL(_SCHEMA), key_cols, F.col("reference_date")
    )


def extend_history(staged_df: DataFrame, path: str) -> None:
    """Apply new staged batches to the history table, closing superseded versions.

    Reruns are idempotent: batches up to the last one that created a version are skipped, and any
    later batches that were already applied only repeat the current values.
    """
    table = history_table(staged_df.sparkSession, path).ensure()
    key_cols = list(APPROACHES.key)
    forecasts_df = filter_valid_forecasts(staged_df)
    (last_applied_batch,) = table.read().agg(F.max("valid_from_batch")).first()
    if last_applied_batch is not None:
        forecasts_df = forecasts_df.filter(F.col("batch_id") > last_applied_batch)
    deduplicated_df = forecasts_df.groupBy(*key_cols, "batch_id").agg(
        *(
            F.min_by(name, "line_no").alias(name)
            for name in ("distance_km", "velocity_kms")
        )
    )

    with saved(deduplicated_df) as updates_df:
        # Each key's current version sorts first and carries the count of its existing versions.
        current_df = (
            table.read(table.months_of(updates_df))
            .filter("is_current")
            .join(updates_df.select(*key_cols).distinct(), key_cols, "left_semi")
            .withColumnsRenamed(
                {"valid_from_batch": "batch_id", "version_no": "versions"}
            )
            .select(*updates_df.columns, "versions")
        )
        with saved(
            _build_versions(current_df.union(updates_df.select("*", F.lit(1))))
        ) as versions_df:
            table.upsert(versions_df)


def _build_versions(candidates_df: DataFrame) -> DataFrame:
    """Drop consecutive duplicates per key, then assign version numbers and validity ranges."""
    changes = (
        Sequences.split_hot_keys(candidates_df, APPROACHES.key, ["batch_id"])
        .with_running(values_before=lag(forecast_values()))
        .narrowed_to(~forecast_values().eqNullSafe(F.col("values_before")))
        .with_running(
            earlier=sum_before(F.col("versions")), closed_by=lead(F.col("batch_id"))
        )
    )
    return changes.rows.selectExpr(
        *APPROACHES.key,
        "int(earlier + versions) AS version_no",
        "distance_km",
        "velocity_kms",
        "batch_id AS valid_from_batch",
        "closed_by AS valid_to_batch",
        "closed_by IS NULL AS is_current",
    )
