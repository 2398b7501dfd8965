"""Range partition boundaries that split a table into ordered ranges of roughly equal size.

Boundaries are estimated from a sample, as in any distributed sort. They affect only which task
processes a row, never the result. They are literals, so they are stable across task retries.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.session import get_shuffle_partitions

RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 30
_MAX_SAMPLES = 1_000_000


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(values, default=str)), ArrayType(element_type))


@dataclass(frozen=True)
class Cuts:
    """Ascending range boundaries over non-null numbers or dates. Frequent values may repeat."""

    point_type: StructType
    points: Sequence[tuple]

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        ranges: int | None = None,
        row_count: int | None = None,
    ) -> "Cuts":
        """Sample up to ``ranges - 1`` boundaries; default to a few ranges per shuffle partition."""
        ranges = ranges or RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        keys_df = df.select(*columns)
        row_count = keys_df.count() if row_count is None else row_count
        sample_size = min(ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        sample = sorted(
            keys_df.sample(sample_size / max(row_count, sample_size), seed=0).collect()
        )
        indices = sorted({len(sample) * i // ranges for i in range(ranges)} - {0})
        return cls(
            keys_df.schema.toNullable(), [tuple(sample[index]) for index in indices]
        )

    def hot_values(self) -> dict[object, int]:
        """Return the boundary count of each first-column value that fills at least one range."""
        boundary_counts = Counter(point[0] for point in self.points)
        return {value: count for value, count in boundary_counts.items() if count > 1}

    def with_range_number(
        self, df: DataFrame, output_col: str, condition: Column | None = None
    ) -> DataFrame:
        """Add the number of boundaries at or before each row, or 0 if it fails ``condition``.

        The binary search is unrolled into projections to keep it in generated code.
        """
        boundaries = self._literal()
        key = self._point()
        range_number = F.col(output_col)
        search_key = key if condition is None else F.when(condition, key)
        search_df = df.withColumns({"_point": search_key, output_col: F.lit(0)})
        for power in reversed(range(len(self.points).bit_length())):
            probe = range_number + 2**power
            should_advance = F.try_element_at(boundaries, probe) <= F.col("_point")
            search_df = search_df.withColumn(
                output_col, F.when(should_advance, probe).otherwise(range_number)
            )
        return search_df.select(
            *df.columns, with_pushdown_barrier(F.struct(output_col))
        )

    def is_on_cut(self, range_number: Column) -> Column:
        """Return whether the row's key equals the lower bound of its range."""
        lower_bound = F.get(self._literal(), range_number - 1)
        return lower_bound.eqNullSafe(self._point())

    def _point(self) -> Column:
        return F.struct(*self.point_type.names).cast(self.point_type)

    def _literal(self) -> Column:
        names = self.point_type.names
        return array_literal(
            [dict(zip(names, point)) for point in self.points], self.point_type
        )
