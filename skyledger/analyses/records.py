"""Record approaches: monthly top N, closest-since dates and the Pareto frontier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analyses.standard import filter_hazardous
from skyledger.datasets import APPROACHES
from skyledger.functions.times import format_month
from skyledger.operators.dedup import keep_first
from skyledger.operators.frontier import pareto_frontier
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize

_SHARDS_PER_PLACE = 8
_DAYS_PER_BLOCK = 64


def closest_per_month(approaches: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` nearest objects per month, each with its nearest approach.

    Objects are hashed into shards first. The ``count`` smallest shard minima belong to different
    objects, so the largest of them is a safe distance cutoff. Only a few rows per month are
    shuffled.
    """
    measured = approaches.filter("distance_km IS NOT NULL").withColumn(
        "month", F.trunc("reference_date", "month")
    )
    shard = F.pmod(F.xxhash64("object_id"), F.lit(count * _SHARDS_PER_PLACE))
    # One row per calendar month, so this is small enough to broadcast.
    cutoffs = (
        measured.groupBy("month", shard)
        .agg(F.min("distance_km").alias("nearest"))
        .groupBy("month")
        .agg(F.get(F.sort_array(F.collect_list("nearest")), count - 1).alias("cutoff"))
    )
    candidates = measured.join(F.broadcast(cutoffs), "month").filter(
        "cutoff IS NULL OR distance_km <= cutoff"
    )
    columns = ("object_id", "name", "reference_date", "distance_km", "is_hazardous")
    nearest_per_object = keep_first(
        candidates.select("month", *columns),
        key=["month", "object_id"],
        order=["distance_km", "reference_date"],
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy("distance_km", "object_id")
    )
    ranked = nearest_per_object.withColumn("place", rank).filter(
        F.col("place") <= count
    )
    return ranked.select(format_month(F.col("month")).alias("month"), "place", *columns)


def closest_since(approaches: DataFrame) -> DataFrame:
    """For each hazardous approach, find the last earlier day with any approach at least as close.

    The approach's own block of days is searched first. If it has no match, the minima of earlier
    blocks identify the one block to search next. This keeps the arrays joined to each row small,
    even for a long history.
    """
    measured = approaches.filter("distance_km IS NOT NULL")
    hazardous = filter_hazardous(measured).select(*APPROACHES.key, "distance_km")
    day_lookup, block_lookup = _build_lookup_tables(measured)

    def find_match_date(array_col: str) -> Column:
        return _find_first_within_distance(F.col(array_col), F.col("distance_km"))[
            "date"
        ]

    block_matches = day_lookup.join(hazardous).select(
        *hazardous.columns,
        find_match_date("earlier_days").alias("in_own_block"),
        find_match_date("earlier_blocks").alias("block"),
    )
    since_date = F.coalesce("in_own_block", find_match_date("days")).alias("since_date")
    return (
        block_lookup.join(block_matches, "left")
        .select(*hazardous.columns, since_date)
        .withColumn("days_since", F.datediff("reference_date", "since_date"))
        .withColumn("is_record", F.isnull("since_date"))
    )


def threat_pareto_frontier(approaches: DataFrame) -> DataFrame:
    """Return Pareto-optimal approaches, minimising distance and maximising velocity and size."""
    measures = ("distance_km", "velocity_kms", "diameter_km")
    # Velocities and diameters have twelve digits, so casting to double preserves order and ties.
    points = (
        approaches.select(*APPROACHES.key, *measures, "is_hazardous")
        .dropna(subset=measures)
        .selectExpr(
            "*",
            "double(-velocity_kms) AS slowness",
            "double(-diameter_km) AS smallness",
        )
    )
    objectives = ["distance_km", "slowness", "smallness"]
    frontier = Lookup(pareto_frontier(points, objectives), objectives).join(
        points, "left_semi"
    )
    return frontier.select(*APPROACHES.key, *measures, "is_hazardous")


def _build_lookup_tables(measured: DataFrame) -> tuple[Lookup, Lookup]:
    """Build the per-day and per-block lookups of minimum distances.

    The first maps a day to the earlier days in its block and to the earlier blocks. The second maps
    a block, keyed by its first date, to its days. Arrays hold only suffix minima, latest first,
    since no other entry can be the most recent match. Each lookup has at most one row per day.
    """
    daily_minima = measured.groupBy(F.col("reference_date").alias("date")).agg(
        F.min("distance_km").alias("nearest")
    )
    blocks = daily_minima.groupBy(F.floor(F.unix_date("date") / _DAYS_PER_BLOCK)).agg(
        F.min("date").alias("block"),
        F.min("nearest").alias("nearest"),
        F.collect_list(F.struct("date", "nearest")).alias("days"),
    )
    window = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_minima = F.collect_list(
        F.struct(F.col("block").alias("date"), "nearest")
    ).over(window)
    earlier_blocks = _suffix_minima(block_minima).alias("earlier_blocks")
    blocks = materialize(blocks.select("block", "days", earlier_blocks))
    earlier_days = F.filter("days", lambda day: day["date"] < F.col("reference_date"))
    by_day = blocks.withColumn("reference_date", F.explode("days.date")).select(
        "reference_date",
        _suffix_minima(earlier_days).alias("earlier_days"),
        "earlier_blocks",
    )
    by_block = blocks.select("block", _suffix_minima(F.col("days")).alias("days"))
    return Lookup(by_day, ["reference_date"]), Lookup(by_block, ["block"])


def _find_first_within_distance(days: Column, distance: Column) -> Column:
    """Binary search for the first entry with ``nearest <= distance``; return null if there is none.

    ``days`` must be sorted by ``nearest`` in descending order.
    """

    def advance(offset: Column, power: Column) -> Column:
        probe = offset + F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            F.try_element_at(days, probe)["nearest"] > distance, probe
        ).otherwise(offset)

    powers = F.sequence(F.log2(F.array_size(days) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.get(days, F.aggregate(powers, F.lit(0), advance))


def _suffix_minima(days: Column) -> Column:
    def append_if_closer(acc: Column, day: Column) -> Column:
        is_dominated = F.try_element_at(acc, F.lit(-1))["nearest"] <= day["nearest"]
        return F.when(is_dominated, acc).otherwise(F.array_append(acc, day))

    empty_array = F.array().cast("array<struct<date: date, nearest: decimal(20,3)>>")
    return F.aggregate(F.sort_array(days, asc=False), empty_array, append_if_closer)
