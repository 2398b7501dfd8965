"""Summaries of the curated approaches over time."""

import math
from collections import Counter
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.datasets import APPROACHES, FEED_WINDOW_DAYS
from skyledger.functions import measures, times
from skyledger.operators.cuts import array_literal
from skyledger.operators.percentiles import exact_percentiles, build_adaptive_histogram
from skyledger.operators.sequences import Sequences, max_before

# Exclusive upper bound on diameter, in km. Each class starts at the previous class's bound.
SIZE_CLASSES = {"tiny": 0.01, "small": 0.1, "medium": 1.0, "large": math.inf}


def feed_window(
    approaches: DataFrame, run_date: date, days: int = FEED_WINDOW_DAYS
) -> DataFrame:
    """Return the approaches from ``run_date`` to ``run_date + days``, inclusive."""
    start = F.lit(run_date)
    return approaches.filter(
        F.col("reference_date").between(start, F.date_add(start, days))
    ).select(
        *APPROACHES.key,
        F.datediff("reference_date", start).alias("days_ahead"),
        "name",
        "distance_km",
        "velocity_kms",
        "is_hazardous",
    )


def warning_lead_time(approaches: DataFrame) -> DataFrame:
    """Compute the distribution of days from first ingestion to approach, by hazard flag."""
    groups = approaches.groupBy(
        measures.is_flagged(F.col("is_hazardous")).alias("hazardous"),
        times.days_ahead(F.col("reference_date"), F.col("ingestion_ts")).alias(
            "warning_days"
        ),
    ).agg(
        F.count("*").alias("approaches"), F.min("distance_km").alias("min_distance_km")
    )
    # Window partitions are small: one row per distinct lead time.
    window = Window.partitionBy("hazardous")
    has_lead_time = F.isnotnull("warning_days")
    known_count = F.sum(F.when(has_lead_time, F.col("approaches")))
    share = known_count.over(window.orderBy("warning_days")) / known_count.over(window)
    return groups.withColumn("cumulative_share", F.when(has_lead_time, share))


def weekly_outlook(approaches: DataFrame, days: int = FEED_WINDOW_DAYS) -> DataFrame:
    """Compute exact approach and distinct object counts for every possible run date's window.

    A row adds to the distinct count only in windows that start after the object's previous row.
    Rows are pre-aggregated by day and by the number of such windows (``reach``), so only the
    aggregates are exploded across windows.
    """
    day = F.col("reference_date")
    window_days = F.lit(days + 1)
    is_hazardous = measures.is_flagged(F.col("is_hazardous"))
    history = Sequences.split_hot_keys(
        approaches, ["object_id"], ["reference_date"]
    ).with_running(
        last_seen=max_before(day), last_hazardous=max_before(F.when(is_hazardous, day))
    )
    n_windows = F.least(window_days, F.datediff(day, "last_seen"))
    n_hazard_windows = F.when(
        is_hazardous, F.least(window_days, F.datediff(day, "last_hazardous"))
    )
    distance_key = F.when(
        F.isnotnull("distance_km"), F.struct("distance_km", "object_id")
    )
    daily_counts = (
        history.rows.withColumns({"reach": n_windows, "hazard_reach": n_hazard_windows})
        .groupBy(day, "reach", "hazard_reach")
        .agg(F.count("*").alias("row_count"), F.min(distance_key).alias("nearest"))
    )
    return (
        daily_counts.withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(days)))
        )
        .groupBy(F.date_sub(day, "days_back").alias("run_date"))
        .agg(
            F.sum("row_count").alias("approaches"),
            F.expr("sum(if(days_back < reach, row_count, 0)) AS objects"),
            F.expr(
                "sum(if(days_back < hazard_reach, row_count, 0)) AS hazardous_objects"
            ),
            F.min("nearest")["distance_km"].alias("min_distance_km"),
            F.min("nearest")["object_id"].alias("nearest_object_id"),
        )
    )


def size_hazard_totals(approaches: DataFrame) -> DataFrame:
    """Aggregate approaches by year, size class and hazard, with subtotals labelled ``all``.

    ``CUBE`` with a distinct count would shuffle each object eight times. Instead, each (size,
    hazard) pair is assigned a bit, each object's bits are ORed into a bitmask, and only the
    aggregates per bitmask are expanded into subtotals.
    """
    sizes = [*SIZE_CLASSES, "unknown"]
    bits = {
        pair: 1 << index
        for index, pair in enumerate(product(sizes, measures.HAZARD_LABELS))
    }
    size_index = sum(
        (F.col("diameter_km") >= bound).cast("int") for bound in SIZE_CLASSES.values()
    )
    not_hazardous = ~measures.is_flagged(F.col("is_hazardous"))
    shift = 2 * F.coalesce(
        size_index, F.lit(sizes.index("unknown"))
    ) + not_hazardous.cast("int")
    labelled = approaches.select(
        "*",
        F.call_function("shiftleft", F.lit(1), shift).alias("bits"),
        F.explode(F.array(F.year("reference_date"), F.lit(None))).alias("year"),
    )
    approach_stats = labelled.groupBy("year", "bits").agg(
        F.count("*").alias("approaches"),
        F.min("distance_km").alias("min_distance_km"),
        F.sum(F.col("velocity_kms").cast("double")).alias("velocity_sum"),
        F.count("velocity_kms").alias("velocities"),
    )
    object_counts = (
        labelled.groupBy("year", "object_id")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("year", "bits")
        .agg(F.count("*").alias("objects"))
    )
    year = F.coalesce(F.lpad("year", 4, "0"), F.lit("all")).alias("year")
    return (
        approach_stats.unionByName(object_counts, allowMissingColumns=True)
        .select("*", F.inline(_subtotals(bits)))
        .filter("bits & covered != 0")
        .groupBy(year, "size_class", "hazard_label")
        .agg(
            F.sum("approaches").alias("approaches"),
            F.sum("objects").alias("objects"),
            F.min("min_distance_km").alias("min_distance_km"),
            F.try_divide(F.sum("velocity_sum"), F.sum("velocities")).alias(
                "mean_velocity_kms"
            ),
        )
    )


def monthly_distance_percentiles(
    approaches: DataFrame, percents: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles of each month's miss distances, in lunar distances."""
    percents_by_name = {f"p{percent:02}": percent for percent in percents}
    monthly = approaches.withColumn("month", F.trunc("reference_date", "month"))
    histogram = build_adaptive_histogram(
        monthly, ["month"], F.col("distance_km"), percents
    )
    return exact_percentiles(histogram, ["month"], percents_by_name).select(
        times.format_month(F.col("month")).alias("month"),
        "measured",
        *(
            measures.to_lunar_distances(F.col(name)).alias(name)
            for name in percents_by_name
        ),
    )


def _subtotals(bits: dict[tuple[str, str], int]) -> Column:
    """Build an array of (size class, hazard label, bitmask) structs, including ``all`` rollups."""
    masks = Counter()
    for (size, hazard), bit in bits.items():
        masks.update(dict.fromkeys(product((size, "all"), (hazard, "all")), bit))
    schema = StructType.fromDDL("size_class string, hazard_label string, covered int")
    subtotals = [dict(zip(schema.names, (*pair, mask))) for pair, mask in masks.items()]
    return array_literal(subtotals, schema)
