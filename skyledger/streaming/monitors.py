"""Monitoring tables maintained by streaming aggregations.

State is keyed by time, so it grows with the time range rather than the row count, and partial
aggregation collapses large numbers of duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.analyses.track import MAX_STEP_S
from skyledger.datasets import APPROACHES, POSITIONS
from skyledger.functions.times import HOUR, format_month, utc_date
from skyledger.operators.runs import merge_runs
from skyledger.scratch import saved
from skyledger.sources.tables import MonthlyTable, months_between
from skyledger.streaming.running import StreamRunner
from skyledger.transforms.cleaning import readings
from skyledger.transforms.responses import succeeded

_SESSIONS_SCHEMA = "start_unix bigint, end_unix bigint, documents bigint"
_SPANS_SCHEMA = "slot_unix bigint, start_unix bigint, end_unix bigint, weight bigint"
_HOURS_SCHEMA = (
    "hour_start timestamp, documents bigint, readings bigint, "
    "min_latitude double, max_latitude double"
)
_READY_RUNS_SCHEMA = (
    "run_at timestamp, position_at timestamp, approach_at timestamp, ready_at timestamp"
)


def hours_table(spark: SparkSession, path: str) -> MonthlyTable:
    return _timestamp_keyed_table(spark, path, _HOURS_SCHEMA, "hour_start")


def ready_runs_table(spark: SparkSession, path: str) -> MonthlyTable:
    return _timestamp_keyed_table(spark, path, _READY_RUNS_SCHEMA, "run_at")


def sessions_table(spark: SparkSession, path: str) -> MonthlyTable:
    return _epoch_keyed_table(spark, path, _SESSIONS_SCHEMA, "start_unix")


def aggregate_hourly(
    documents: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the document count, distinct timestamp count and latitude range per UTC hour."""
    epoch_s = F.col("timestamp_unix")
    # The set is bounded at 3600 elements per hour.
    distinct_seconds = F.collect_set((epoch_s % HOUR).cast("short"))
    hourly_df = (
        readings(documents)
        .groupBy(F.timestamp_seconds(epoch_s - epoch_s % HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("documents"),
            F.size(distinct_seconds).cast("long").alias("readings"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
        )
    )
    return _start_upsert_stream(
        hourly_df, hours_table(documents.sparkSession, path), runner
    )


def track_ready_runs(
    responses_df: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Track runs where both extracts succeeded, with the earliest success time of each."""
    first_success_aggs = [
        F.min(F.when(F.col("feed") == feed, F.col("fetched_at"))).alias(f"{feed}_at")
        for feed in (POSITIONS.feed, APPROACHES.feed)
    ]
    ready_df = (
        responses_df.filter(succeeded())
        .groupBy("run_at")
        .agg(*first_success_aggs)
        .filter("position_at IS NOT NULL AND approach_at IS NOT NULL")
        .withColumn("ready_at", F.greatest("position_at", "approach_at"))
    )
    return _start_upsert_stream(
        ready_df, ready_runs_table(responses_df.sparkSession, path), runner
    )


def track_sessions(
    documents: DataFrame, path: str, runner: StreamRunner, max_gap_s: int = MAX_STEP_S
) -> StreamingQuery:
    """Sessionize readings, starting a new session after any gap longer than ``max_gap_s``.

    Spark's session window would put all readings into one group. Instead, the state is one span per
    ``max_gap_s`` time slot, since readings in a slot always share a session. After each batch, the
    sessions around the updated slots are recomputed, so a late reading can merge two sessions.
    """
    epoch_s = F.col("timestamp_unix")
    spans_df = (
        readings(documents)
        .groupBy((epoch_s - epoch_s % max_gap_s).alias("slot_unix"))
        .agg(
            F.min(epoch_s).alias("start_unix"),
            F.max(epoch_s).alias("end_unix"),
            F.count("*").alias("weight"),
        )
    )
    spark = documents.sparkSession
    target_table = sessions_table(spark, path).ensure()
    spans_table = _epoch_keyed_table(
        spark, f"{path}/_state/spans", _SPANS_SCHEMA, "slot_unix"
    ).ensure()

    def update_sessions(batch_df: DataFrame) -> None:
        with saved(batch_df) as updates_df:
            spans_table.upsert(updates_df)
            if months := _months_covered(updates_df, max_gap_s):
                _merge_sessions(target_table, spans_table, months, max_gap_s)

    return runner.for_each_batch(spans_df, update_sessions, mode="update")


def _merge_sessions(
    target_table: MonthlyTable,
    spans_table: MonthlyTable,
    months: set[str],
    max_gap_s: int,
) -> None:
    """Recompute the sessions that overlap ``months``.

    Spans are read and partitions rewritten only for the months those sessions cover.
    """
    start_month, end_month = (
        format_month(utc_date(F.col(name))) for name in ("start_unix", "end_unix")
    )
    is_affected = F.exists(
        F.lit(sorted(months)), lambda month: month.between(start_month, end_month)
    )
    affected_months = months | _months_covered(
        target_table.read().filter(is_affected), 0
    )
    merged_df = merge_runs(
        spans_table.read(affected_months).withColumn("label", F.lit("tracked")),
        max_gap_s,
    )
    recomputed_df = merged_df.selectExpr(
        "start_unix", "end_unix", "weight AS documents"
    ).filter(is_affected)
    with saved(
        recomputed_df.union(target_table.read(affected_months).filter(~is_affected))
    ) as sessions_df:
        target_table.replace_months(sessions_df, affected_months)


def _months_covered(intervals_df: DataFrame, margin_s: int) -> set[str]:
    def truncate_to_month(epoch_s: Column) -> Column:
        return F.trunc(utc_date(epoch_s), "month")

    bounds_df = intervals_df.select(
        truncate_to_month(F.col("start_unix") - margin_s),
        truncate_to_month(F.col("end_unix") + margin_s),
    )
    return {
        month
        for row in bounds_df.distinct().collect()
        for month in months_between(*row)
    }


def _epoch_keyed_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> MonthlyTable:
    return MonthlyTable(
        spark, path, StructType.fromDDL(schema), [key], utc_date(F.col(key))
    )


def _timestamp_keyed_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> MonthlyTable:
    return MonthlyTable(
        spark, path, StructType.fromDDL(schema), [key], utc_date(F.unix_seconds(key))
    )


def _start_upsert_stream(
    aggregated_df: DataFrame, table: MonthlyTable, runner: StreamRunner
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame) -> None:
        with saved(batch_df) as updates_df:
            table.upsert(updates_df)

    table.ensure()
    return runner.for_each_batch(aggregated_df, upsert_batch, mode="update")
