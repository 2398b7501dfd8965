"""Skew-aware joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from skyledger.operators.cuts import Cuts
from skyledger.scratch import materialize
from skyledger.session import create_small_df

BROADCAST_SETTING = "spark.skyledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
_VALUE_BYTES = 16
_ELEMENT_BYTES = 64


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


class Lookup:
    """A lookup table that uses a broadcast join if its estimated size allows, else a salted join."""

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self.table = materialize(lookup_df)
        self.key = list(key)
        row_bytes = sum(map(_estimate_field_bytes, lookup_df.schema), F.lit(0))
        (total_bytes,) = self.table.agg(F.sum(row_bytes)).first()
        self.is_small = can_broadcast(lookup_df.sparkSession, total_bytes or 0)
        if self.is_small:
            self.table = self.table.coalesce(
                lookup_df.sparkSession.sparkContext.defaultParallelism
            )

    def join(
        self, df: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df`` to the lookup table on its key. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, how, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt value.

    A key gets one salt value per task-sized range it fills. Skew is estimated from ``df``, or from
    ``rows_like``, an optional DataFrame with a similar key distribution that is cheaper to scan.
    The salt is a hash of the ``spread_by`` columns, or of all columns by default.
    """
    key_hash = F.xxhash64(*key).alias("_key_hash")
    hashes_df = (df if rows_like is None else rows_like).select(key_hash)
    hot_keys = Cuts.estimate(hashes_df, ["_key_hash"]).hot_values().items()
    if not hot_keys:
        return df.join(lookup_df, list(key), how)

    # Safe to broadcast: there are fewer hot keys than range boundaries, regardless of data size.
    hot_keys_df = F.broadcast(
        create_small_df(df.sparkSession, hot_keys, "_key_hash long, _copies long")
    )
    num_salts = F.coalesce("_copies", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*(spread_by or df.columns)), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of a field's value in bytes, erring on the high side."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name)) + _VALUE_BYTES
    if isinstance(field.dataType, ArrayType):
        return F.zeroifnull(F.array_size(field.name)) * _ELEMENT_BYTES + _VALUE_BYTES
    return F.lit(_VALUE_BYTES)
