"""Deduplication by key, using an explicit ordering to choose which row to keep."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import can_broadcast


def keep_first(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, treating null as a regular key value.

    ``dropDuplicates`` would keep an arbitrary row. This uses an aggregation, so each task shuffles
    one row per key regardless of skew. ``count_as`` adds a column with each key's row count.
    """
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return _deduplicate_by_key(rows, key, order, F.min_by, count_aggs)


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``; see :func:`keep_first`."""
    return _deduplicate_by_key(rows, key, order, F.max_by, [])


def filter_new_rows(
    rows: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``. Deduplicate them first to avoid join skew.

    ``key_bytes`` is a measured upper bound on the size of the incoming keys. If they can be
    broadcast, the existing keys are scanned without a shuffle and must be distinct.
    """
    existing_keys = existing_df.select(*key)
    if key_bytes is not None and can_broadcast(rows.sparkSession, key_bytes):
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(rows.select(*key)), list(key), "left_semi")
        )
    return rows.join(existing_keys, list(key), "left_anti").select(*rows.columns)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    deduped_df = rows.groupBy(*key).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_kept"), *extra_aggs
    )
    columns = [name if name in key else f"_kept.{name}" for name in rows.columns]
    return deduped_df.select(*columns, *deduped_df.columns[len(key) + 1 :])
