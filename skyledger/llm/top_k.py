"""Exact top-k inner product search using distributed histogram selection.

The full score matrix is never materialised or sorted. Each pass scores all candidates and keeps
only a histogram per query; the bin containing the k-th highest score becomes the range of the next
pass. Once that score is known, a final pass selects the candidates at or above it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    from_list_array,
    segment_ids_from_sizes,
    concat_ranges,
    find_runs,
)
from skyledger.scratch import new_scratch_path, written

SCALE = 1024
BINS = 512
QUERIES_PER_BLOCK = 4096
MAX_SCORE = 2**61

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_MAX_EXACT_INTEGER = 2**53
_TILE_VALUES = 2**20


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. ``reach[i]`` is an upper bound on the absolute score of query ``i``."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray

    def score(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ids and scores per tile. Self-matches score below any search range."""
        tile_size = max(1, _TILE_VALUES // max(self.vectors.shape))
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch.slice(start, tile_size)
                ids = tile["vec_id"].to_numpy()
                scores = self._inner_products(
                    _to_matrix(tile["vector"], self.vectors.shape[1])
                )
                scores[self.ids[:, None] == ids] = np.iinfo(np.int64).min
                yield ids, scores

    def _inner_products(self, candidates: np.ndarray) -> np.ndarray:
        """Compute the inner product of every query with every candidate.

        Multiplying doubles is much faster than integers, and is exact unless the norms are huge.
        """
        float_scores = self.vectors.astype(float) @ candidates.T.astype(float)
        if self.reach.max() < _MAX_EXACT_INTEGER:
            return float_scores.astype(np.int64)
        saturated = np.sign(float_scores).astype(np.int64) * MAX_SCORE
        int_scores = np.clip(self.vectors @ candidates.T, -MAX_SCORE, MAX_SCORE)
        return np.where(np.abs(float_scores) < 2 * MAX_SCORE, int_scores, saturated)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    bins: int = BINS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id,
    and a query never matches a row with its own id. Queries are sent to the tasks in blocks of
    bounded size, and candidates are never shuffled.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded, and scores are clipped to a magnitude of :data:`MAX_SCORE`. Neither
    queries nor candidates are deduplicated.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    spark = candidates.sparkSession
    candidates = written(_quantise_embeddings(candidates, scale))
    (max_norm,) = candidates.agg(F.max("norm")).first()
    path = new_scratch_path(spark)
    spark.createDataFrame([], _RESULT_SCHEMA).limit(0).write.parquet(path)
    for block in _query_blocks(
        _quantise_embeddings(queries, scale), queries_per_block, max_norm or 0.0
    ):
        floors = _find_kth_scores(block, candidates, k, bins)
        _select_top_k(block, candidates, floors, k).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(path)


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .withColumn("norm", norm)
    )


def _query_blocks(
    queries: DataFrame, max_rows: int, max_candidate_norm: float
) -> Iterator[_QueryBlock]:
    """Write the queries to files of bounded size and collect them one block at a time."""
    spark = queries.sparkSession
    (width,) = queries.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    rows_per_file = max(1, min(max_rows, _TILE_VALUES // width))
    path = new_scratch_path(spark)
    queries.hint("rebalance").write.option("maxRecordsPerFile", rows_per_file).parquet(
        path
    )
    reader = spark.read.schema(queries.schema)
    file_row_counts = reader.parquet(path).groupBy("_metadata.file_name").count()

    def load_block(file_names: list[str]) -> _QueryBlock:
        block = reader.parquet(*(f"{path}/{name}" for name in file_names)).toArrow()
        # The Cauchy-Schwarz bound, with a margin for rounding.
        bound = block["norm"].to_numpy() * max_candidate_norm * (1 + 1e-9) + 1
        max_abs_scores = np.minimum(bound, MAX_SCORE).astype(np.int64)
        return _QueryBlock(
            block["vec_id"].to_numpy(),
            _to_matrix(block["vector"], width),
            max_abs_scores,
        )

    file_names, n_rows = [], 0
    for name, count in file_row_counts.coalesce(1).toLocalIterator():
        if n_rows + count > rows_per_file:
            yield load_block(file_names)
            file_names, n_rows = [], 0
        file_names.append(name)
        n_rows += count
    if file_names:
        yield load_block(file_names)


def _find_kth_scores(
    queries: _QueryBlock, candidates: DataFrame, k: int, bins: int
) -> np.ndarray:
    """Return each query's k-th highest score, or a lower bound if it has fewer than k candidates."""
    low, width = -queries.reach, 2 * queries.reach + 1
    descending_bins = Window.partitionBy("query").orderBy(F.desc("bin"))
    while width.max() > 1:
        width = -(-width // bins)
        count_scores = partial(_compute_histograms, queries, low.copy(), width, bins, k)
        kth_bins = (
            candidates.mapInArrow(count_scores, "query long, bin long, scores long")
            .groupBy("query", "bin")
            .agg(F.sum("scores").alias("scores"))
            .withColumn("at_or_above", F.sum("scores").over(descending_bins))
            .filter(F.col("at_or_above") >= k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
            .toArrow()
        )
        query_idx = kth_bins["query"].to_numpy()
        low[query_idx] += kth_bins["bin"].to_numpy() * width[query_idx]
    return low


def _compute_histograms(
    queries: _QueryBlock,
    low: np.ndarray,
    width: np.ndarray,
    bins: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's scores per query and bin, with an overflow bin above the range."""
    counts = np.zeros((len(low), bins + 1), np.int64)
    for _, scores in queries.score(batches):
        query_idx, candidate_idx = np.nonzero(scores >= low[:, None])
        score_bins = np.minimum(
            (scores[query_idx, candidate_idx] - low[query_idx]) // width[query_idx],
            bins,
        )
        np.add.at(counts.reshape(-1), query_idx * (bins + 1) + score_bins, 1)
    # Prune bins with at least k local scores above them: they cannot hold the global k-th score.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    yield pa.record_batch(
        {"query": query_idx, "bin": bin_idx, "scores": counts[query_idx, bin_idx]}
    )


def _select_top_k(
    queries: _QueryBlock, candidates: DataFrame, floors: np.ndarray, k: int
) -> DataFrame:
    schema = "query long, query_id long, vec_id long, score long"
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.mapInArrow(partial(_partition_top_k, queries, floors, k), schema)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _partition_top_k(
    queries: _QueryBlock, floors: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's scores at or above ``floors``, at most k per query even with ties."""
    top_k = np.zeros((3, 0), np.int64)
    for ids, scores in queries.score(batches):
        query_idx, candidate_idx = np.nonzero(scores >= floors[:, None])
        top_k = np.hstack(
            (top_k, (ids[candidate_idx], -scores[query_idx, candidate_idx], query_idx))
        )
        top_k = top_k[:, np.lexsort(top_k)]
        starts, sizes = find_runs(top_k[2])
        top_k = top_k[:, concat_ranges(starts, np.minimum(sizes, k))]
    ids, negated_scores, query_idx = top_k
    yield pa.record_batch(
        {
            "query": query_idx,
            "query_id": queries.ids[query_idx],
            "vec_id": ids,
            "score": -negated_scores,
        }
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, sizes = from_list_array(vectors)
    if (sizes == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(sizes), width), np.int64)
    columns = concat_ranges(np.zeros_like(sizes), sizes)
    in_bounds = columns < width
    matrix[segment_ids_from_sizes(sizes)[in_bounds], columns[in_bounds]] = values[
        in_bounds
    ]
    return matrix
