"""Data quality checks on source API responses and landed documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES, POSITIONS, Dataset
from skyledger.functions.json_text import member_types
from skyledger.functions.numbers import parse_count, parse_number
from skyledger.functions.times import parse_date, utc_date
from skyledger.operators.sequences import Sequences, group_sum, sum_before
from skyledger.transforms.cleaning import (
    CLEANING_SPECS,
    count_entries,
    explode_feed_days,
    readings,
)
from skyledger.transforms.responses import succeeded

_NUMERIC_FIELDS = {
    POSITIONS: ("timestamp", "latitude", "longitude"),
    APPROACHES: ("magnitude", "diameter_min", "diameter_max", "velocity", "distance"),
}


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count runs per feed and day that succeeded first time, succeeded on retry, or failed."""
    runs = (
        responses.withColumn("succeeded", succeeded())
        .groupBy("feed", "run_at")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            F.expr("bool_or(succeeded AND attempt = 1) AS at_once"),
            F.bool_or("succeeded").alias("at_all"),
        )
    )
    return runs.groupBy(
        "feed", utc_date(F.unix_seconds("run_at")).alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("timeouts").alias("timeouts"),
        F.expr("count_if(at_once) AS first_try"),
        F.expr("count_if(at_all AND NOT at_once) AS recovered"),
        F.expr("count_if(NOT at_all) AS failed"),
    )


def payload_field_drift(responses: DataFrame) -> DataFrame:
    """Report schema drift: each feed's top-level fields and JSON types, and when they were seen."""
    fields = responses.filter(succeeded()).select(
        "feed",
        "fetched_at",
        F.inline(member_types(F.col("body"))).alias("field", "json_type"),
    )
    return fields.groupBy("feed", "field", "json_type").agg(
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def feed_count_check(feeds: DataFrame) -> DataFrame:
    """Reconcile each feed's declared entry count with its actual count."""
    keys = F.map_keys(APPROACHES.data_field)
    values = F.map_values(APPROACHES.data_field)

    def count(elements: Column) -> Column:
        return F.zeroifnull(F.array_size(elements))

    counts = feeds.select(
        "file_name",
        parse_count(F.col("element_count")).alias("declared"),
        count_entries().alias("listed"),
        count(keys).alias("date_keys"),
        count(F.filter(keys, lambda key: parse_date(key).isNull())).alias(
            "bad_date_keys"
        ),
        count(F.filter(values, lambda entries: count(entries) == 0)).alias(
            "empty_dates"
        ),
    )
    declared = F.col("declared")
    listed = F.col("listed")
    status = F.when(declared.isNull(), "undeclared").when(listed < declared, "short")
    return counts.withColumn(
        "status", status.when(listed > declared, "over").otherwise("ok")
    )


def raw_field_profile(position_docs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Profile each raw numeric field: missing and unparseable counts, and min and max values."""
    return _profile_numeric_fields(position_docs, POSITIONS).union(
        _profile_numeric_fields(feeds, APPROACHES)
    )


def conflicting_readings(position_docs: DataFrame) -> DataFrame:
    """Find timestamps with conflicting positions, which keep-first deduplication hides."""
    variants = (
        readings(position_docs)
        .groupBy("timestamp_unix", "latitude", "longitude")
        .agg(F.count("*").alias("copies"), F.min("file_name").alias("file_name"))
    )
    timestamp_stats = variants.groupBy("timestamp_unix").agg(
        F.sum("copies").alias("documents"),
        F.count("*").alias("variants"),
        F.min("file_name").alias("first_file"),
        (F.sum("copies") - F.min_by("copies", "file_name")).alias("disagreeing"),
    )
    return timestamp_stats.filter("variants > 1")


def feed_overlap(feeds: DataFrame) -> DataFrame:
    """Count each feed's (id, date) keys that are new, seen in earlier feeds, or unique to it."""
    daily_ids = _ids_per_day(feeds)
    # Only each key's first and last feed are needed, which avoids joining keys back to feeds.
    key_stats = _aggregate_listings(daily_ids)
    parts = (
        feeds.selectExpr(
            "file_name", "0 AS listed", "false AS is_new", "false AS is_sole"
        ),
        daily_ids.selectExpr("file_name", "array_size(ids)", "false", "false"),
        key_stats.selectExpr("first_file", "0", "true", "first_file = last_file"),
    )
    return (
        reduce(DataFrame.union, parts)
        .groupBy("file_name")
        .agg(
            F.sum("listed").alias("listed_keys"),
            F.count_if("is_new").alias("new_keys"),
            (F.sum("listed") - F.count_if("is_new")).alias("repeated_keys"),
            F.count_if("is_sole").alias("sole_keys"),
        )
    )


def withdrawn_approaches(feeds: DataFrame) -> DataFrame:
    """Find approaches missing from later feeds for the same date. The load never deletes these.

    ``later_feeds`` counts the feeds after the last listing that have other objects for that date.
    """
    daily_ids = _ids_per_day(feeds).filter(F.array_size("ids") > 0)
    # File names start with the landing day, so slicing on that prefix preserves feed order.
    coverage = Sequences.split_by(
        daily_ids.drop("ids"),
        ["reference_date"],
        ["file_name"],
        F.substring("file_name", 1, 16),
    ).with_running(earlier=sum_before(F.lit(1)), feeds=group_sum(F.lit(1)))
    superseded_feeds = coverage.rows.selectExpr(
        "reference_date", "file_name AS last_file", "feeds - earlier - 1 AS later_feeds"
    ).filter("later_feeds > 0")
    return (
        _aggregate_listings(daily_ids)
        .join(superseded_feeds, ["reference_date", "last_file"])
        .select(*APPROACHES.key, "listings", "first_file", "last_file", "later_feeds")
    )


def _ids_per_day(feeds: DataFrame) -> DataFrame:
    """Return the distinct ``ids`` per feed and valid date."""
    daily_ids = explode_feed_days(feeds, "file_name").select(
        "file_name",
        parse_date(F.col("date_key")).alias("reference_date"),
        F.array_compact(F.array_distinct("entries.id")).alias("ids"),
    )
    return daily_ids.filter("reference_date IS NOT NULL")


def _aggregate_listings(daily_ids: DataFrame) -> DataFrame:
    return (
        daily_ids.withColumn("object_id", F.explode("ids"))
        .groupBy(*APPROACHES.key)
        .agg(
            F.count("*").alias("listings"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def _profile_numeric_fields(documents: DataFrame, dataset: Dataset) -> DataFrame:
    fields = _NUMERIC_FIELDS[dataset]
    parsed = (
        CLEANING_SPECS[dataset]
        .flatten(documents)
        .withColumns({field: parse_number(F.col(f"{field}_text")) for field in fields})
    )

    def summarise(field: str) -> Column:
        n_rows = F.count("*")
        n_present = F.count(f"{field}_text")
        n_parsed = F.count(field)
        return F.struct(
            F.lit(dataset.name).alias("dataset"),
            F.lit(field).alias("field"),
            n_rows.alias("row_count"),
            (n_rows - n_present).alias("missing"),
            (n_present - n_parsed).alias("unparseable"),
            n_parsed.alias("parsed"),
            F.min(field).alias("min_value"),
            F.max(field).alias("max_value"),
        )

    return parsed.agg(F.array(*map(summarise, fields)).alias("fields")).select(
        F.inline("fields")
    )
