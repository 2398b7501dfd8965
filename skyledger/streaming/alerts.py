"""Alerts for hazardous objects that are new or have a new minimum forecast distance.

The alerts table acts as the stream's state: an object's latest alert holds its minimum distance.
Per-key streaming state would send all rows for a hot key through a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.datasets import APPROACHES, STAGED_ORDER
from skyledger.functions.numbers import is_finite
from skyledger.operators.dedup import keep_last, filter_new_rows
from skyledger.operators.lookup import Lookup
from skyledger.operators.sequences import Sequences, min_before
from skyledger.scratch import saved
from skyledger.streaming.running import StreamRunner

_OBSERVATION_COLUMNS = (*STAGED_ORDER, *APPROACHES.key, "distance_km")
_SCHEMA = (
    "batch_id bigint, line_no bigint, object_id string, reference_date date, "
    "distance_km double, previous_km double"
)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def emit_alerts(staged: DataFrame, path: str, run: StreamRunner) -> StreamingQuery:
    """Append each alert exactly once. Staged approaches must arrive in batch and line order."""
    is_threat = F.col("is_hazardous") & is_finite(F.col("distance_km"))
    observations_df = (
        staged.filter(is_threat)
        .dropna(subset=APPROACHES.key)
        .select(*_OBSERVATION_COLUMNS)
    )

    def append_alerts(batch_df: DataFrame) -> None:
        with saved(batch_df) as materialized_df:
            alerts_df = find_new_alerts(
                materialized_df, read_alerts(batch_df.sparkSession, path)
            )
            storage.create_append_writer(alerts_df).parquet(path)

    storage.make_folder(staged.sparkSession, path)
    return run.for_each_batch(observations_df, append_alerts)


def find_new_alerts(
    observations_df: DataFrame, existing_alerts_df: DataFrame
) -> DataFrame:
    """Return the alerts triggered by a micro-batch of observations that have not been emitted yet.

    Prior state comes only from the observed objects' alerts that precede the batch. Replaying a
    batch, even a partially written one, therefore triggers the same alerts as the first attempt.
    """
    (start_offset,) = observations_df.agg(F.min(F.struct(*STAGED_ORDER))).first()
    batch_id, line_no = (
        F.lit(value).cast("long") for value in start_offset or (None, None)
    )
    is_before_batch = F.struct(*STAGED_ORDER) < F.struct(batch_id, line_no)
    object_lookup = Lookup(
        observations_df.select("object_id").distinct(), ["object_id"]
    )
    prior_df = object_lookup.join(
        existing_alerts_df.filter(is_before_batch), "left_semi"
    ).select(*_OBSERVATION_COLUMNS)
    latest_df = keep_last(prior_df, ["object_id"], STAGED_ORDER)
    new_minima_df = (
        Sequences.split_hot_keys(
            latest_df.union(observations_df),
            ["object_id"],
            STAGED_ORDER,
            observations_df,
        )
        .with_running(previous_km=min_before(F.col("distance_km")))
        .rows.filter("previous_km IS NULL OR distance_km < previous_km")
        .filter(~is_before_batch)
        .select(*_OBSERVATION_COLUMNS, "previous_km")
    )
    return filter_new_rows(
        new_minima_df,
        existing_alerts_df.filter(F.col("batch_id") >= batch_id),
        STAGED_ORDER,
    )
