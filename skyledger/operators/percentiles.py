"""Exact nearest-rank percentiles for groups of any size.

Spark's exact percentile functions collect all distinct values of a group in one task. This module
uses a frequency table instead and computes its cumulative counts in slices.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.lookup import Lookup
from skyledger.operators.sequences import Sequences, group_sum, sum_before

_BINS_PER_LOG_UNIT = 256
_SUB_BINS_PER_BIN = 1024


def exact_percentiles(
    histogram_df: DataFrame,
    key: Sequence[str],
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row of percentiles per group from a histogram with ``value`` and ``weight`` columns.

    ``measured`` is the total weight n of the non-null values, and percentile p is the value at rank
    ceil(p * n / 100). ``extra_aggs`` are additional aggregations over the group's histogram.
    """
    value = F.col("value")
    weight = F.when(value.isNotNull(), F.col("weight")).otherwise(0)
    slice_id = _log_bin(value, _BINS_PER_LOG_UNIT * _SUB_BINS_PER_BIN)
    ranked = Sequences.split_by(histogram_df, key, ["value"], slice_id).with_running(
        before=sum_before(weight), measured=group_sum(weight)
    )
    percentile_exprs = [
        F.min(F.when(_contains_percentile(percentile, weight), value)).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.rows.groupBy(*key, "measured").agg(*percentile_exprs, *extra_aggs)


def build_adaptive_histogram(
    df: DataFrame, key: Sequence[str], value: Column, percentiles: Iterable[int]
) -> DataFrame:
    """Build a compact histogram of high-cardinality values that preserves the given percentiles.

    The first pass counts values in narrow logarithmic bins. The second keeps exact values only in
    bins that contain a requested percentile, so all other rows are aggregated before the shuffle.
    """
    binned_df = df.select(
        *key, value.alias("value"), _log_bin(value, _BINS_PER_LOG_UNIT).alias("band")
    )
    # Values have at most 38 digits, which limits each group to the order of ten thousand bins.
    group_window = Window.partitionBy(*key)
    weight = F.col("weight")
    target_bins_df = (
        binned_df.groupBy(*key, "band")
        .agg(F.count("value").alias("weight"))
        .withColumn("before", F.sum(weight).over(group_window.orderBy("band")) - weight)
        .withColumn("measured", F.sum(weight).over(group_window))
        .filter(
            reduce(
                operator.or_,
                (
                    _contains_percentile(percentile, weight)
                    for percentile in percentiles
                ),
            )
        )
        .select(*key, "band", F.lit(True).alias("is_wanted"))
    )
    return (
        Lookup(target_bins_df, [*key, "band"])
        .join(binned_df, "left")
        .groupBy(
            *key, "band", F.isnull("value"), F.when(F.col("is_wanted"), F.col("value"))
        )
        .agg(F.min("value").alias("value"), F.count("*").alias("weight"))
        .select(*key, "value", "weight")
    )


def _contains_percentile(percentile: int, weight: Column) -> Column:
    scaled_rank = F.col("measured") * percentile
    return (F.col("before") * 100 < scaled_rank) & (
        scaled_rank <= (F.col("before") + weight) * 100
    )


def _log_bin(value: Column, bins_per_log_unit: int) -> Column:
    """Return a logarithmic bin index that is non-decreasing in ``value``. Null maps to 0."""
    double_value = F.coalesce(value.cast("double"), F.lit(0.0))
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * bins_per_log_unit
    )
