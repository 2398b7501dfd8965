"""Find contiguous runs of any length in a time series (gaps and islands)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.day_blocks import assign_day_blocks


def merge_runs(spans_df: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge adjacent spans that have the same label and are at most ``max_gap_s`` apart.

    Spans are ``(start_unix, end_unix, label, weight)`` and must be disjoint and no longer than
    ``max_gap_s``. Each run has the same columns, plus ``next_label``, which is set if another run
    follows within ``max_gap_s``.

    Runs are first computed per day. Only partial runs at a day boundary, at most two per day, are
    then merged in an unpartitioned window.
    """
    start = F.col("start_unix")
    end = F.col("end_unix")
    label = F.col("label")
    day_window = Window.partitionBy("block").orderBy(start)
    prev_within_gap = start - F.lag(end).over(day_window) <= max_gap_s
    next_within_gap = F.lead(start).over(day_window) - end <= max_gap_s
    prev_label = F.lag(label).over(day_window)
    next_label = F.lead(label).over(day_window)
    flagged_df = assign_day_blocks(
        spans_df, "start_unix", 2 * max_gap_s, 2 * max_gap_s
    ).withColumns(
        {
            "opens": ~(prev_within_gap & prev_label.eqNullSafe(label)).eqNullSafe(True),
            "closes": ~(next_within_gap & next_label.eqNullSafe(label)).eqNullSafe(
                True
            ),
            "next_label": F.when(next_within_gap, next_label),
        }
    )
    daily_runs_df = _merge_adjacent_spans(
        flagged_df.filter("NOT is_margin"), day_window, "block"
    )
    cross_day_runs_df = _merge_adjacent_spans(
        daily_runs_df.filter("NOT (opens AND closes)"), Window.orderBy(start)
    )
    return (
        daily_runs_df.filter("opens AND closes")
        .unionByName(cross_day_runs_df)
        .drop("opens", "closes")
    )


def _merge_adjacent_spans(
    spans_df: DataFrame, window: WindowSpec, *partition_cols: str
) -> DataFrame:
    return (
        spans_df.withColumn("run", F.count_if("opens").over(window))
        .groupBy(*partition_cols, "run", "label")
        .agg(
            F.min("start_unix").alias("start_unix"),
            F.max("end_unix").alias("end_unix"),
            F.sum("weight").alias("weight"),
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
            F.max_by("next_label", "start_unix").alias("next_label"),
        )
        .drop(*partition_cols, "run")
    )
