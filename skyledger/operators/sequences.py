"""Window functions over groups that are too large for one task.

Each group is split into contiguous slices, and the window function is evaluated within each slice.
The same function is then applied to one summary row per slice, and the cross-slice results are
joined back. The join keys match the window's partitioning, so the rows are shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.cuts import Cuts
from skyledger.scratch import materialize

_SLICE = "_slice"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed by combining per-slice results.

    ``summarise(value, sort_key)`` aggregates a slice to one value, ``over`` applies the window
    function, and ``combine`` merges the within-slice result with the result over the slice summaries.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value. Nullable values must be wrapped in a struct."""
    return SlicedWindowFunction(
        value, F.max_by, lambda col, window: F.lag(col).over(window), F.coalesce
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. Nullable values must be wrapped in a struct."""
    return SlicedWindowFunction(
        value, F.min_by, lambda col, window: F.lead(col).over(window), F.coalesce
    )


def min_before(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null value over all preceding rows."""
    return SlicedWindowFunction(
        value, lambda col, _: F.min(col), _over_preceding_rows(F.min), F.least
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum non-null value over all preceding rows."""
    return SlicedWindowFunction(
        value, lambda col, _: F.max(col), _over_preceding_rows(F.max), F.greatest
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        value, lambda col, _: F.sum(col), _over_preceding_rows(F.sum), _null_safe_add
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the whole group."""

    def sum_over_partition(col: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(col).over(unbounded_window)

    return SlicedWindowFunction(
        value,
        lambda col, _: F.sum(col),
        sum_over_partition,
        lambda subtotal, total: F.coalesce(total, subtotal),
    )


def _over_preceding_rows(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda col, window: agg_func(col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(inside: Column, outside: Column) -> Column:
    return F.coalesce(inside, F.lit(0)) + F.coalesce(outside, F.lit(0))


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``key`` columns and sorted by ``order``, with no ties within a group."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_split: Column | None

    @classmethod
    def split_hot_keys(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        rows_like: DataFrame | None = None,
    ) -> "Sequences":
        """Slice groups that are too large for one task. ``order`` columns must be numeric or dates.

        Group sizes are estimated from ``df``, or from ``rows_like``, an optional DataFrame with a
        similar distribution that is cheaper to scan.
        """
        key_hash = F.xxhash64(*key)
        estimation_df = (df if rows_like is None else rows_like).withColumn(
            _KEY_HASH, key_hash
        )
        boundaries = Cuts.estimate(estimation_df, [_KEY_HASH, *order])
        hot_keys = boundaries.hot_values()
        if not hot_keys:
            return cls(df.withColumn(_SLICE, F.lit(0)), key, order, is_split=None)
        is_hot_key = key_hash.isin(*hot_keys)
        hot_key_boundaries = replace(
            boundaries,
            points=[point for point in boundaries.points if point[0] in hot_keys],
        )
        sliced_df = hot_key_boundaries.with_range_number(
            df.withColumn(_KEY_HASH, key_hash), _SLICE, is_hot_key
        )
        return cls(sliced_df.drop(_KEY_HASH), key, order, is_hot_key)

    @classmethod
    def split_by(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str], slice_of: Column
    ) -> "Sequences":
        """Slice every group by ``slice_of``, which must be non-null and non-decreasing in ``order``.

        Each task then holds either one slice, or one summary row per slice of a group.
        """
        return cls(df.withColumn(_SLICE, slice_of), key, order, F.lit(True))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def narrowed_to(self, condition: Column) -> "Sequences":
        """Filter the rows, preserving their slices for another :meth:`with_running` call.

        The result is materialized so that slices and summaries don't each recompute upstream windows.
        """
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def with_running(self, **window_funcs: SlicedWindowFunction) -> "Sequences":
        """Add a column for each function, as if each group were a single window partition."""
        slice_key = [*self.key, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        df = self.sliced.withColumns(
            {
                name: func.over(func.value, slice_window)
                for name, func in window_funcs.items()
            }
        )
        if self.is_split is None:
            cross_slice_exprs = dict.fromkeys(window_funcs, F.lit(None))
        else:
            df = df.join(self._from_other_slices(window_funcs), slice_key, "left")
            cross_slice_exprs = {name: F.col("_outside")[name] for name in window_funcs}
        combined_exprs = {
            name: func.combine(F.col(name), cross_slice_exprs[name])
            for name, func in window_funcs.items()
        }
        return replace(self, sliced=df.withColumns(combined_exprs).drop("_outside"))

    def _from_other_slices(
        self, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Evaluate the functions over slice summaries, returning one row per slice of a split group."""
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        summaries_df = (
            self.sliced.filter(self.is_split)
            .groupBy(*self.key, _SLICE)
            .agg(
                *(
                    func.summarise(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        cross_slice_struct = F.struct(
            *(
                func.over(F.col(name), group_window).alias(name)
                for name, func in window_funcs.items()
            )
        )
        return summaries_df.select(
            *self.key, _SLICE, cross_slice_struct.alias("_outside")
        )
