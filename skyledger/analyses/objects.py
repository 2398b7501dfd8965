"""Per-asteroid analyses: catalog, return intervals and alias resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES
from skyledger.functions.measures import is_flagged
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import Lookup
from skyledger.operators.sequences import Sequences, min_before, lag, sum_before
from skyledger.scratch import materialize


def object_catalog(approaches: DataFrame) -> DataFrame:
    """Return one row per object, with its latest non-null name and size and nearest approach."""

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("reference_date"))).alias(
            name
        )

    distance_key = F.when(
        F.isnotnull("distance_km"), F.struct("distance_km", "reference_date")
    )
    return approaches.groupBy("object_id").agg(
        last_non_null("name"),
        F.count("*").alias("approaches"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
        last_non_null("diameter_km"),
        F.min("distance_km").alias("min_distance_km"),
        F.min_by("reference_date", distance_key).alias("closest_date"),
        F.max("velocity_kms").alias("max_velocity_kms"),
        F.bool_or(is_flagged(F.col("is_hazardous"))).alias("ever_hazardous"),
    )


def return_intervals(approaches: DataFrame) -> DataFrame:
    """Compute the days elapsed and distance change between each object's consecutive approaches."""
    distance = F.col("distance_km")
    previous_date = F.col("before.reference_date")
    history = Sequences.split_hot_keys(
        approaches, ["object_id"], ["reference_date"]
    ).with_running(
        earlier_visits=sum_before(F.lit(1)),
        before=lag(F.struct("reference_date", distance)),
        nearest_before=min_before(distance),
    )
    is_nearest_yet = F.coalesce(
        distance < F.col("nearest_before"), distance.isNotNull()
    )
    return history.rows.filter("earlier_visits > 0").select(
        *APPROACHES.key,
        (F.col("earlier_visits") + 1).cast("int").alias("visit_no"),
        previous_date.alias("previous_date"),
        F.datediff("reference_date", previous_date).alias("days_since"),
        (distance - F.col("before.distance_km")).alias("distance_change_km"),
        is_nearest_yet.alias("is_nearest_yet"),
    )


def object_alias_groups(sightings: DataFrame) -> DataFrame:
    """Group the ids of each asteroid by finding connected components over shared names."""
    name = F.when(F.trim("name") != "", F.col("name")).alias("name")
    aliases = materialize(
        sightings.filter("object_id IS NOT NULL").select("object_id", name).distinct()
    )
    named = aliases.filter("name IS NOT NULL")
    # An edge from each id to the smallest id with the same name avoids generating all pairs.
    shared_names = (
        named.groupBy("name")
        .agg(F.min("object_id").alias("other"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = (
        Lookup(shared_names, ["name"])
        .join(named)
        .selectExpr("object_id AS node", "other")
    )
    components = connected_components(edges).withColumnRenamed("node", "object_id")
    return (
        aliases.select("object_id")
        .distinct()
        .join(components, "object_id", "left")
        .selectExpr(
            "object_id",
            "coalesce(component, object_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
