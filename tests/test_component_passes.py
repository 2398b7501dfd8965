"""Tests that query planning cost does not grow with each graph contraction iteration."""

from skyledger.operators.components import connected_components


def test_size_estimates_do_not_compound_across_iterations(spark):
    edges_df = spark.range(100).selectExpr("id AS node", "id + 1 AS other")
    components_df = connected_components(edges_df)
    plan_stats = (
        components_df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    )
    _, _, exponent = plan_stats.partition(" ")[0].partition("E+")
    assert int(exponent or 0) < 200
    assert components_df.select("component", "size").distinct().collect() == [(0, 101)]
