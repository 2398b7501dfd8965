"""Shared helpers for deduplication operators: distinct texts, corpus-wide counts and result joins.

The operators all work on distinct texts, each identified by its digest and its minimum document
id. A group of exact duplicates, however large, therefore costs the same as one document.
"""

import hashlib
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    find_in_sorted,
    from_list_array,
    find_runs,
)
from skyledger.llm.columns import temp_column_name, utf8
from skyledger.operators.lookup import Lookup
from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

BLOCK_BYTES = 2**22
MAX_ID = 2**63 - 1

_DIGEST_BYTES = 16
_ROW_BYTES = 64
_PARTIAL_COUNTS_SCHEMA = "bucket long, block long, keys array<int>, counts array<long>"

CountLookup = Callable[[np.ndarray], np.ndarray]


def order_id() -> Column:
    """Return ``doc_id`` as a sort key, with null ids ordered last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(utf8("text"), 256), 1, 2 * _DIGEST_BYTES))


def join_results_by_digest(
    documents: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on text digest and add the columns returned by ``derive_columns``.

    ``results`` must be unique on ``digest``. ``derive_columns`` receives the matching row as a
    struct, or a struct of nulls for an unmatched text. If the measured size of ``results`` is
    small, the documents are not shuffled; otherwise hot keys are salted.
    """
    result_col = temp_column_name()
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        order_id().alias("row_id"),
        text_digest().alias("digest"),
    )
    joined_df = Lookup(results, ["digest"]).join(keyed_df, "left", spread_by=["row_id"])
    unpacked_df = joined_df.select(
        "row.*", F.struct(*results.columns).alias(result_col)
    )
    return unpacked_df.withColumns(derive_columns(F.col(result_col))).drop(result_col)


class Block(NamedTuple):
    """A hash partition of distinct texts, each with its minimum document id and row count."""

    number: int
    texts: list[bytes]
    first_ids: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        deduplicated = rows.group_by("text", use_threads=False).aggregate(
            [("first_id", "min"), ("copies", "sum")]
        )
        deduplicated = deduplicated.sort_by("text")
        ids = deduplicated["first_id_min"].to_numpy()
        copies = deduplicated["copies_sum"].to_numpy()
        return cls(
            rows["block"][0].as_py(), deduplicated["text"].to_pylist(), ids, copies
        )

    def digests(self) -> pa.Array:
        """Return the digest of each text, matching :func:`text_digest`."""
        digests = [hashlib.sha256(text).digest()[:_DIGEST_BYTES] for text in self.texts]
        return pa.array(digests, pa.binary())


class TextBlocks:
    """A corpus's distinct non-empty texts, hash-partitioned into ``count`` evenly sized blocks."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts = (
            documents.select(utf8("text").alias("text"), order_id().alias("first_id"))
            .filter(F.length("text") > 0)
            .withColumns({"copies": F.lit(1).cast("long"), "hash": F.xxhash64("text")})
        )
        row_bytes = F.length("text") + _ROW_BYTES
        sizes = materialize(
            texts.groupBy("hash").agg(
                F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
            )
        )
        # Duplicates hash to the same block. Pre-aggregate heavily duplicated texts to avoid skew.
        is_hot = F.col("all") - F.col("one") > block_bytes // 16
        total_bytes, n_hot_keys = sizes.agg(
            F.sum(F.when(is_hot, F.col("one")).otherwise(F.col("all"))),
            F.count_if(is_hot),
        ).first()
        if n_hot_keys:
            hot_keys = Lookup(sizes.filter(is_hot).select("hash"), ["hash"])
            aggregated_df = (
                hot_keys.join(texts, "left_semi")
                .groupBy("hash", "text")
                .agg(F.min("first_id").alias("first_id"), F.count("*").alias("copies"))
            )
            texts = hot_keys.join(texts, "left_anti").unionByName(aggregated_df)

        spark = documents.sparkSession
        self.count = max(
            get_shuffle_partitions(spark), math.ceil((total_bytes or 0) / block_bytes)
        )
        self._rows = texts.withColumn("block", F.pmod("hash", F.lit(self.count))).drop(
            "hash"
        )

    def map_with_counts(
        self,
        key_func: Callable[[Block], np.ndarray],
        map_func: Callable[[Block, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func`` across blocks, then apply ``map_func`` to each.

        ``map_func`` receives a block and a function that looks up its keys' corpus-wide counts.
        Keys are shuffled in packed arrays, once per block regardless of frequency, and only counts
        above one are sent back. Each key is truncated to its bucket plus 32 bits, so collisions
        inflate the count for a few in ten thousand keys. Counts are never underestimated and are
        consistent across blocks.
        """
        buckets = self.count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            return _count_keys_by_bucket(
                block.number, _pack_bucket_keys(key_func(block), buckets)
            )

        def map_block(rows: pa.Table, key_totals: pa.Table) -> pa.Table:
            keys, sizes = from_list_array(key_totals["keys"])
            packed = np.repeat(
                key_totals["bucket"].to_numpy() << 32, sizes
            ) | keys.view(np.uint32)
            order = np.argsort(packed)
            repeated = packed[order]
            counts = from_list_array(key_totals["counts"])[0][order]
            return map_func(
                Block.of(rows), partial(_lookup_counts, repeated, counts, buckets)
            )

        blocks = self._rows.groupBy("block")
        partial_counts = blocks.applyInArrow(count_block_keys, _PARTIAL_COUNTS_SCHEMA)
        totals = partial_counts.groupBy("bucket").applyInArrow(
            _merge_partial_counts, _PARTIAL_COUNTS_SCHEMA
        )
        return blocks.cogroup(totals.groupBy("block")).applyInArrow(map_block, schema)


def _pack_bucket_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its bucket id, keeping the low 32 bits."""
    low_mask = np.uint64(2**32 - 1)
    return ((keys >> 32) * np.uint64(buckets) & ~low_mask | keys & low_mask).view(
        np.int64
    )


def _count_keys_by_bucket(block_id: int, packed_keys: np.ndarray) -> pa.Table:
    """Return one row per bucket with the block's distinct keys in that bucket and their counts."""
    packed_keys = np.sort(packed_keys)
    key_starts, counts = find_runs(packed_keys)
    packed_keys = packed_keys[key_starts]
    bucket_starts, sizes = find_runs(packed_keys >> 32)
    return pa.table(
        {
            "bucket": packed_keys[bucket_starts] >> 32,
            "block": np.full(len(bucket_starts), block_id),
            "keys": to_list_array(packed_keys.astype(np.int32), sizes),
            "counts": to_list_array(counts, sizes),
        }
    )


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per block, the key totals greater than one."""
    keys, sizes = from_list_array(parcels["keys"])
    order = np.argsort(keys)
    starts, blocks_per_key = find_runs(keys[order])
    totals = np.empty(len(keys), np.int64)
    counts = from_list_array(parcels["counts"])[0]
    totals[order] = np.repeat(np.add.reduceat(counts[order], starts), blocks_per_key)
    repeated_indices = np.flatnonzero(totals > 1)
    sizes = np.diff(np.searchsorted(repeated_indices, np.cumsum(sizes)), prepend=0)
    columns = {
        "bucket": parcels["bucket"],
        "block": parcels["block"],
        "keys": to_list_array(keys[repeated_indices], sizes),
        "counts": to_list_array(totals[repeated_indices], sizes),
    }
    return pa.table(columns).filter(sizes > 0)


def _lookup_counts(
    repeated: np.ndarray, counts: np.ndarray, buckets: int, keys: np.ndarray
) -> np.ndarray:
    matched_indices, positions = find_in_sorted(
        repeated, _pack_bucket_keys(keys, buckets)
    )
    result = np.ones(len(keys), np.int64)
    result[matched_indices] = counts[positions]
    return result
