"""Approximate queries using mergeable sketches, where exact results would shuffle every key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES
from skyledger.functions.measures import is_flagged
from skyledger.functions.times import format_month
from skyledger.operators.key_filter import probe_bloom_filter, build_bloom_filter

# 2 ** 14 hashes per sketch: at most 128 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def save_object_sketches(staged: DataFrame, path: str) -> None:
    """Save each month's row count and a theta sketch of its objects.

    Unlike HyperLogLog's running estimate, a theta sketch depends only on the set of values.
    """
    sketches = (
        staged.dropna(subset=APPROACHES.key)
        .groupBy(F.trunc("reference_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("object_id"), _SKETCH_BITS).alias("objects"),
        )
    )
    sketches.withColumn("month", format_month(F.col("month"))).write.parquet(
        path, mode="overwrite"
    )


def distinct_objects(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Estimate distinct objects per month, per year and overall (``all``) from saved sketches."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("objects", _SKETCH_BITS))
    return (
        spark.read.parquet(sketches_path)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("objects_estimate"))
    )


def velocity_quantiles(
    approaches: DataFrame, percents: tuple[int, ...] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate velocity percentiles by year and hazard flag."""
    probs = [percent / 100 for percent in percents]
    groups = (
        approaches.filter("velocity_kms IS NOT NULL")
        .groupBy(
            F.year("reference_date").alias("year"),
            is_flagged(F.col("is_hazardous")).alias("hazardous"),
        )
        .agg(
            F.count("*").alias("measured"),
            F.percentile_approx("velocity_kms", probs, _PERCENTILE_ACCURACY).alias(
                "velocity_kms"
            ),
        )
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), "velocity_kms"))
    return groups.select("year", "hazardous", "measured", pairs).select(
        "year", "hazardous", "pct", "measured", "velocity_kms"
    )


def frequent_objects(staged: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters: objects that account for at least ``1 / one_in`` of the staged rows.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass
    counts them and groups all other ids under null, so the final window has only that many rows.
    """
    ids = staged.select("object_id").dropna()
    (candidates,) = ids.freqItems(["object_id"], support=0.5 / one_in).first()
    candidate_id = F.when(F.col("object_id").isin(candidates), F.col("object_id"))
    return (
        ids.groupBy(candidate_id.alias("object_id"))
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("total_rows", F.sum("rows_estimate").over(Window.partitionBy()))
        .filter(
            F.isnotnull("object_id")
            & (F.col("rows_estimate") * one_in >= F.col("total_rows"))
        )
    )


def save_key_bloom_filter(approaches: DataFrame, path: str) -> None:
    """Save a Bloom filter of the stored keys, which later loads can read in place of the table."""
    build_bloom_filter(approaches, APPROACHES.key).write.parquet(path, mode="overwrite")


def probe_key_bloom_filter(staged: DataFrame, filter_path: str) -> DataFrame:
    """Flag each distinct staged key with ``maybe_stored``; false means it is definitely new."""
    keys = staged.select(*APPROACHES.key).dropna().distinct()
    return probe_bloom_filter(
        keys, staged.sparkSession.read.parquet(filter_path), "maybe_stored"
    )
