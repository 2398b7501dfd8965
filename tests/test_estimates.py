"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.analyses import estimates
from skyledger.datasets import APPROACHES
from skyledger.plans import estimates as queries
from tests.comparing import assert_same_rows, run_duckdb, to_tuples


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def create_keys_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "string(id DIV 2) AS object_id",
        "make_date(2026, 1 + id % 2, 1) AS reference_date",
    )


def test_distinct_objects_per_period(tables):
    exact_sql = """
        SELECT period, count(*) AS row_count, count(DISTINCT object_id) AS objects_estimate
        FROM (SELECT *, unnest([strftime(reference_date, '%Y-%m'), strftime(reference_date, '%Y'),
                                'all']) AS period
              FROM staged_approaches WHERE object_id IS NOT NULL AND reference_date IS NOT NULL)
        GROUP BY period
    """
    result_df = queries.approx_distinct_objects(tables.spark, tables.folder)
    assert_same_rows(result_df, run_duckdb(tables.folder, exact_sql))


def test_large_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark, tmp_path
):
    def estimate_distinct(df):
        estimates.save_object_sketches(df, str(tmp_path))
        return dict(
            to_tuples(
                estimates.distinct_objects(spark, str(tmp_path)).drop("row_count")
            )
        )

    keys_df = create_keys_df(spark, 0, 300_000)
    baseline = estimate_distinct(keys_df.coalesce(1))
    assert baseline == pytest.approx(
        dict.fromkeys(["2026-01", "2026-02", "2026", "all"], 150_000), rel=0.03
    )
    assert estimate_distinct(keys_df.union(keys_df).repartition(7)) == baseline


def test_velocity_quantiles_are_observed_values_within_rank_tolerance(tables):
    groups_sql = """
        SELECT year(reference_date), coalesce(is_hazardous = 1, false),
               list_sort(list(velocity_kms))
        FROM stored_approaches WHERE velocity_kms IS NOT NULL GROUP BY ALL
    """
    sorted_by_group = {
        row[:2]: row[2] for row in to_tuples(run_duckdb(tables.folder, groups_sql))
    }
    actual = to_tuples(queries.approx_velocity_quantiles(tables.spark, tables.folder))
    assert len(actual) == 6 * len(sorted_by_group)
    for year, hazardous, percentile, count, velocity in actual:
        values = sorted_by_group[year, hazardous]
        target_rank = percentile * count / 100
        tolerance = count / 100 + 1
        min_rank = bisect_left(values, velocity) + 1
        max_rank = bisect_right(values, velocity)
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank <= target_rank + tolerance
            and max_rank >= target_rank - tolerance
        )


def test_frequent_objects_are_found_in_a_long_tail(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 250 = 1 THEN 'nearly' ELSE string(id) END"
    objects_df = spark.range(200_000).selectExpr(f"{id_expr} AS object_id")
    assert to_tuples(estimates.frequent_objects(objects_df)) == [
        ("just", 1000, 200_000)
    ]


def test_bloom_filter_has_no_false_negatives(tables):
    stored_keys = set(to_tuples(tables.stored(APPROACHES).select(*APPROACHES.key)))
    staged_keys = set(
        to_tuples(tables.staged(APPROACHES).select(*APPROACHES.key).dropna())
    )
    probe_results = to_tuples(
        queries.approx_stored_key_screen(tables.spark, tables.folder)
    )
    positive_keys = {row[:2] for row in probe_results if row[2]}
    assert sorted(row[:2] for row in probe_results) == sorted(staged_keys)
    assert staged_keys & stored_keys <= positive_keys
    assert len(positive_keys - stored_keys) <= 0.02 * len(staged_keys - stored_keys) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    estimates.save_key_bloom_filter(create_keys_df(spark, 0, 200_000), str(tmp_path))
    assert sum(part.stat().st_size for part in tmp_path.glob("part-*")) < 2 * 200_000
    result_df = estimates.probe_key_bloom_filter(
        create_keys_df(spark, 100_000, 300_000), str(tmp_path)
    )
    assert 100_000 <= result_df.filter("maybe_stored").count() < 100_600
