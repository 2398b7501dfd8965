"""Station position and concurrent approaches at the time of each approach.

Approach times have minute precision. Both analyses are computed once per distinct minute and
joined back, so the cost per minute does not grow with the number of approaches that share it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES
from skyledger.functions import times
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.measures import is_flagged
from skyledger.operators.day_blocks import assign_day_blocks
from skyledger.operators.lookup import Lookup
from skyledger.operators.sequences import Sequences, max_before


def station_at_approach(approaches: DataFrame, positions: DataFrame) -> DataFrame:
    """As-of join each approach to the station's last known position, with no staleness limit.

    An approach without a parseable time defaults to midnight at the start of its day.
    """
    approach_unix = F.coalesce(
        times.parse_approach_second(F.col("approach_time")),
        times.date_to_epoch_seconds(F.col("reference_date")),
    )
    timestamped = approaches.select(
        *APPROACHES.key, approach_unix.alias("approach_unix")
    )
    timestamps = timestamped.selectExpr(
        "approach_unix AS second", "true AS is_approach"
    ).distinct()
    track = positions.selectExpr(
        "timestamp_unix AS second",
        "false AS is_approach",
        "struct(timestamp_unix AS position_unix, latitude, longitude) AS position",
    )
    timeline = Sequences.split_by(
        track.unionByName(timestamps, allowMissingColumns=True),
        key=[],
        order=["second", "is_approach"],
        slice_of=times.epoch_day(F.col("second")),
    )
    last_positions = (
        timeline.with_running(last_known=max_before(F.col("position")))
        .rows.filter("is_approach")
        .selectExpr("second AS approach_unix", "last_known.*")
    )
    return (
        Lookup(last_positions, ["approach_unix"])
        .join(timestamped, "left")
        .selectExpr(
            *APPROACHES.key,
            "approach_unix",
            "position_unix",
            "latitude",
            "longitude",
            "approach_unix - position_unix AS age_s",
        )
    )


def concurrent_approaches(
    approaches: DataFrame, within_s: int = times.HOUR
) -> DataFrame:
    """For each approach with a parseable time, count the others within ``within_s`` seconds."""
    approach_unix = times.parse_approach_second(F.col("approach_time")).alias(
        "approach_unix"
    )
    timestamped = approaches.select(
        *APPROACHES.key,
        is_flagged(F.col("is_hazardous")).cast("int").alias("hazardous"),
        with_pushdown_barrier(F.struct(approach_unix)),
    ).filter("approach_unix IS NOT NULL")
    minute_counts = timestamped.groupBy("approach_unix").agg(
        F.count("*").alias("approaches"), F.sum("hazardous").alias("hazardous")
    )

    def rolling_sum(column: str) -> Column:
        """Subtract two running totals, since Spark recomputes a sliding frame for every row."""
        window = Window.partitionBy("block").orderBy("approach_unix")
        sum_to_end, sum_before_start = (
            F.zeroifnull(
                F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, end))
            )
            for end in (within_s, -within_s - 1)
        )
        return (sum_to_end - sum_before_start).alias(f"{column}_nearby")

    rolling_counts = (
        assign_day_blocks(minute_counts, "approach_unix", within_s, within_s)
        .select(
            "approach_unix",
            "is_margin",
            rolling_sum("approaches"),
            rolling_sum("hazardous"),
        )
        .filter("NOT is_margin")
        .drop("is_margin")
    )
    return (
        Lookup(rolling_counts, ["approach_unix"])
        .join(timestamped)
        .selectExpr(
            *APPROACHES.key,
            "approach_unix",
            "approaches_nearby - 1 AS neighbours",
            "hazardous_nearby - hazardous AS hazardous_neighbours",
        )
    )
