"""Helpers to evaluate an expensive expression, such as a parse, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns so that downstream filters don't recompute it.

    The optimizer pushes a predicate below a plain projection by inlining the projected expression
    into the predicate. It does not do this for generator output.
    """
    return F.inline(F.array(struct_col))
