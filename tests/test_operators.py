"""Tests comparing skew-safe operators with native windows, native joins and brute force."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import sequences
from skyledger.operators.components import connected_components
from skyledger.operators.cuts import Cuts
from skyledger.operators.dedup import keep_first, keep_last, filter_new_rows
from skyledger.operators.frontier import pareto_frontier
from skyledger.operators.lookup import Lookup, salted_join
from skyledger.operators.percentiles import exact_percentiles, build_adaptive_histogram
from skyledger.operators.runs import merge_runs
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import create_df

ROW_COUNT = 6000


def skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third share one value."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "if(id % 3 = 0, 0, 1 + id % 500) AS key",
        "if(id % 3 = 1, 50, pmod(xxhash64(id), 1000)) AS value",
    )


@pytest.fixture
def uncoalesced(unbroadcast):
    """Return a session without AQE or auto-broadcast, exposing an operator's own partitioning."""
    session = unbroadcast.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in to_tuples(df.select("*", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_keep_first_and_keep_last_respect_order_and_group_null_keys(spark):
    rows = [(None, 2, "b"), (None, 1, None), (1, 9, "z"), (1, 3, "c")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    assert set(to_tuples(keep_first(df, ["k"], ["o"], "copies"))) == {
        (None, 1, None, 2),
        (1, 3, "c", 2),
    }
    assert set(to_tuples(keep_last(df, ["k"], ["o"]))) == {(None, 2, "b"), (1, 9, "z")}


@pytest.mark.parametrize("key_bytes", [None, 40, 2**40])
def test_filter_new_rows_excludes_existing_keys(spark, key_bytes):
    new_df = filter_new_rows(spark.range(5), spark.range(2, 99), ["id"], key_bytes)
    assert sorted(to_tuples(new_df)) == [(0,), (1,)]


def test_range_number_counts_cut_points_at_or_below_row(spark):
    cuts = Cuts.estimate(skewed_df(spark), ["value", "id"], ranges=23)
    for row_id, _, value, range_number in to_tuples(
        cuts.with_range_number(skewed_df(spark), "number")
    ):
        assert range_number == sum(
            cut_point <= (value, row_id) for cut_point in cuts.points
        )


@pytest.mark.parametrize("by_sample", [True, False])
def test_skew_safe_windows_match_native_windows(spark, by_sample):
    df, value = skewed_df(spark), F.col("value")
    if by_sample:
        groups = sequences.Sequences.split_hot_keys(df, ["key"], ["id"])
    else:
        groups = sequences.Sequences.split_by(
            df, ["key"], ["id"], F.floor(F.col("id") / 700)
        )
    actual = groups.with_running(
        before=sequences.lag(value),
        after=sequences.lead(value),
        least=sequences.min_before(value),
        greatest=sequences.max_before(value),
        so_far=sequences.sum_before(value),
        total=sequences.group_sum(value),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "before": F.lag(value).over(window),
            "after": F.lead(value).over(window),
            "least": F.min(value).over(preceding_window),
            "greatest": F.max(value).over(preceding_window),
            "so_far": F.sum(value).over(window) - value,
            "total": F.sum(value).over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(actual.rows.select(*expected_df.columns), expected_df)


def test_window_spreads_hot_key_across_partitions(uncoalesced):
    groups = sequences.Sequences.split_hot_keys(skewed_df(uncoalesced), ["key"], ["id"])
    assert (
        largest_task_share(groups.with_running(x=sequences.lag(F.col("value"))).rows)
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_lookups_match_native_joins(request, session, how):
    spark = request.getfixturevalue(session)
    df = skewed_df(spark)
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "string(id) AS label")
    lookup = Lookup(lookup_df, ["key"])
    assert lookup.is_small == (session == "spark")
    assert_same_rows(lookup.join(df, how), df.join(lookup_df, "key", how))


def test_salting_spreads_a_hot_key(uncoalesced):
    lookup_df = uncoalesced.range(501).selectExpr("id AS key")
    assert (
        largest_task_share(salted_join(skewed_df(uncoalesced), lookup_df, ["key"]))
        < 0.1
    )


def test_percentiles_are_exact_for_tightly_clustered_values(spark):
    rng = random.Random(0)
    clustered_values = [
        Decimal(10**10 + rng.randrange(300_000)) / 1000 for _ in range(3000)
    ]
    groups = {
        "crowded": clustered_values,
        "mixed": [Decimal(n) for n in range(-7, 4)],
        "one": [Decimal(0)],
    }
    rows = [
        {"k": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    histogram = build_adaptive_histogram(
        create_df(spark, [*rows, {"k": "none"}], "k string, x decimal(20,3)"),
        ["k"],
        F.col("x"),
        [1, 50, 100],
    )
    expected = {
        (
            key,
            len(values),
            *(
                sorted(values)[-(-p * len(values) // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }
    assert set(
        to_tuples(exact_percentiles(histogram, ["k"], percentiles))
    ) == expected | {("none", 0, None, None, None)}


def test_merged_run_can_span_multiple_days(spark):
    intervals_df = spark.range(0, 400_000, 600).selectExpr(
        "id AS start_unix", "id AS end_unix", "'a' AS label", "1 AS weight"
    )
    runs_df = merge_runs(intervals_df, 600).select(
        "start_unix", "end_unix", "weight", "next_label"
    )
    assert to_tuples(runs_df) == [(0, 399_600, 667, None)]
    assert merge_runs(intervals_df, 599).count() == 667


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{node_id:03}" for node_id in random.Random(0).sample(range(200), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"leaf{n}") for n in range(100)),
        ("y", "x"),
        ("x", "y"),
    ]
    edges_df = create_df(
        spark, [{"node": a, "other": b} for a, b in edges], "node string, other string"
    )
    actual = to_tuples(connected_components(edges_df))
    assert Counter(row[1:] for row in actual) == {
        ("c000", 200): 200,
        ("hub", 101): 101,
        ("x", 2): 2,
    }
    assert len({row[0] for row in actual}) == len(actual)


@pytest.mark.parametrize("shape", ["scattered", "tied", "all unbeaten"])
def test_pareto_frontier_matches_brute_force(spark, shape):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(0)
    upper_bound = 6 if shape == "tied" else 1000
    pairs = [
        (rng.randrange(upper_bound), rng.randrange(upper_bound)) for _ in range(700)
    ]
    noise = {"scattered": 100_000, "tied": 3, "all unbeaten": 1}[shape]
    points = [(a, float(b), float(rng.randrange(noise) - a - b)) for a, b in pairs]
    df = create_df(
        spark,
        [dict(zip("abc", point)) for point in points],
        "a long, b double, c double",
    )
    non_dominated = {
        p
        for p in points
        if not any(q != p and all(x <= y for x, y in zip(q, p)) for q in points)
    }
    frontier_df = pareto_frontier(df, ["a", "b", "c"], points_per_task=50)
    assert sorted(to_tuples(frontier_df)) == sorted(non_dominated)
