"""Compute a 3D Pareto frontier without a self-join or a final single-task merge.

Points are range-partitioned into stripes along each of the first two dimensions, forming a grid.
A point can only be dominated from a cell with a lower index on both axes, or from one of its own
two stripes. The first case is handled with per-cell minima, the other two by sweeping each stripe.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.cuts import RANGES_PER_TASK, Cuts
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

POINTS_PER_TASK = 2_000_000

_STRIPE_COLUMNS = ["_first_stripe", "_second_stripe"]


def pareto_frontier(
    df: DataFrame, columns: Sequence[str], points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the distinct non-dominated points, minimizing all three columns.

    The columns must be numeric and non-null; the second and third must be doubles.
    """
    points_df = df.select(*columns)
    num_points = points_df.count()
    while True:
        striped_df = materialize(
            _prune_by_cells(points_df, columns, num_points, points_per_task)
        )
        prev_num_points = num_points
        num_points = striped_df.count()
        points_df = striped_df.select(*columns)
        if num_points <= points_per_task or num_points > prev_num_points / 2:
            break

    sweep = partial(_sweep_frontier, second=columns[1], third=columns[2])
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(num_points / points_per_task)
    )
    for stripe_col in _STRIPE_COLUMNS:
        sorted_df = striped_df.repartition(
            num_partitions, stripe_col
        ).sortWithinPartitions(*columns)
        striped_df = sorted_df.mapInArrow(sweep, sorted_df.schema)
    return striped_df.select(*columns)


def _prune_by_cells(
    points_df: DataFrame, columns: Sequence[str], num_points: int, points_per_task: int
) -> DataFrame:
    """Assign points to grid cells, drop those dominated from a lower cell, and deduplicate.

    The grid grows with the input so that each stripe fits in a task, up to about one cell per point.
    """
    spark = points_df.sparkSession
    first, second, third = columns
    num_stripes = max(
        RANGES_PER_TASK * get_shuffle_partitions(spark),
        math.ceil(num_points / points_per_task),
    )
    num_stripes = min(num_stripes, math.isqrt(num_points) + 1)
    striped_df = points_df
    for stripe_col, sort_cols in zip(
        _STRIPE_COLUMNS, ([first, second, third], [second, first, third])
    ):
        striped_df = Cuts.estimate(
            points_df, sort_cols, num_stripes, num_points
        ).with_range_number(striped_df, stripe_col)

    grid_df = spark.range(num_stripes * num_stripes).selectExpr(
        f"int(id DIV {num_stripes})", f"int(id % {num_stripes})"
    )
    cell_minima_df = striped_df.groupBy(*_STRIPE_COLUMNS).agg(
        F.min(third).alias("_least")
    )
    thresholds_df = (
        grid_df.toDF(*_STRIPE_COLUMNS)
        .join(cell_minima_df, _STRIPE_COLUMNS, "left")
        .withColumn("_bar", F.col("_least"))
    )
    for order_col, partition_col in (_STRIPE_COLUMNS, _STRIPE_COLUMNS[::-1]):
        stripe_window = Window.partitionBy(partition_col).orderBy(order_col)
        preceding_window = stripe_window.rowsBetween(Window.unboundedPreceding, -1)
        thresholds_df = thresholds_df.withColumn(
            "_bar", F.min("_bar").over(preceding_window)
        )
    return (
        Lookup(
            thresholds_df.filter("_least IS NOT NULL").drop("_least"), _STRIPE_COLUMNS
        )
        .join(striped_df)
        .filter(F.isnull("_bar") | (F.col(third) < F.col("_bar")))
        .drop("_bar")
        .distinct()
    )


def _sweep_frontier(
    batches: Iterator[pa.RecordBatch], second: str, third: str
) -> Iterator[pa.RecordBatch]:
    """Drop points dominated by the 2D frontier of earlier points. Input must be sorted and distinct."""
    frontier_xs = np.array([-np.inf])
    frontier_ys = np.array([np.inf])
    for batch in batches:
        xs = batch[second].to_numpy()
        ys = batch[third].to_numpy()
        mask = ys < frontier_ys[np.searchsorted(frontier_xs, xs, side="right") - 1]
        mask[mask] = _non_dominated_mask(xs[mask], ys[mask])
        yield batch.filter(mask)
        frontier_xs, frontier_ys = _compute_2d_frontier(
            np.append(frontier_xs, xs[mask]), np.append(frontier_ys, ys[mask])
        )


def _non_dominated_mask(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Return a mask that is true where no earlier point is less than or equal in both coordinates.

    Uses vectorized divide and conquer. Each level splits the points into blocks and compares every
    block's second half with its first half, using a running minimum of y in x order.
    """
    num_points = len(xs)
    x_order = np.argsort(xs, kind="stable")
    y_ranks = np.searchsorted(np.sort(ys), ys)
    is_non_dominated = np.ones(num_points, bool)
    for level in range(num_points.bit_length()):
        order = x_order[np.argsort(x_order >> (level + 1), kind="stable")]
        in_second_half = (order >> level) % 2 == 1
        # Offset each block's ranks below the previous block's so the running minimum resets per block.
        offset_ranks = y_ranks[order] - (order >> (level + 1)) * num_points
        running_min = np.minimum.accumulate(
            np.where(in_second_half, num_points, offset_ranks)
        )
        is_non_dominated[order[in_second_half & (running_min <= offset_ranks)]] = False
    return is_non_dominated


def _compute_2d_frontier(
    xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort points by ascending x and return those that set a new minimum y."""
    order = np.argsort(xs, kind="stable")
    xs = xs[order]
    running_min = np.minimum.accumulate(ys[order])
    is_new_min = np.append(True, running_min[1:] < running_min[:-1])
    return xs[is_new_min], running_min[is_new_min]
