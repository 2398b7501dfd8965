"""K-means clustering of approaches on standardised distance, velocity and magnitude.

Lloyd's algorithm takes dozens of iterations to converge, so Spark first aggregates the rows into a
bounded grid. Centroids are fitted on that grid, and only the last few iterations scan the rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import APPROACHES

_FEATURE_COLUMNS = ("distance_km", "velocity_kms", "magnitude")

# Cells are 0.25 standard deviations wide at the mean and grow exponentially outwards. With n rows,
# no z-score exceeds sqrt(n), so even 10 ** 12 rows span fewer than 120 cells per axis.
_CELLS_PER_DEVIATION = 4

_NUM_RESTARTS = 4
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01


def cluster_approaches(approaches: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each approach's cluster and centroid distance, skipping rows with missing features."""
    features_df = _standardise_features(approaches.dropna(subset=_FEATURE_COLUMNS))
    centroids, means = _refine_centroids(
        features_df, _init_centroids_from_grid(features_df, num_clusters), num_clusters
    )
    sq_distances = F.array(*map(_squared_distance, means))
    return features_df.withColumn("cluster", _nearest_centroid(centroids)).select(
        *APPROACHES.key,
        "cluster",
        F.sqrt(F.get(sq_distances, "cluster")).alias("centre_distance"),
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    features = {name: F.col(name).cast("double") for name in _FEATURE_COLUMNS}
    moments = df.agg(
        *(F.array(F.avg(v), F.stddev_pop(v)) for v in features.values())
    ).first()
    scaled = (
        ((value - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for (name, value), (mean, stddev) in zip(features.items(), moments)
    )
    return df.select(*APPROACHES.key, *scaled)


def _init_centroids_from_grid(features_df: DataFrame, num_clusters: int) -> np.ndarray:
    cell_key = [
        F.rint(F.asinh(name) * _CELLS_PER_DEVIATION) for name in _FEATURE_COLUMNS
    ]
    grid = np.column_stack(
        [c.to_numpy() for c in features_df.groupBy(*cell_key).count().toArrow().columns]
    )
    if not len(grid):
        return np.zeros((1, len(_FEATURE_COLUMNS)))
    grid = grid[np.lexsort(grid.T)]
    cells = np.sinh(grid[:, :-1] / _CELLS_PER_DEVIATION)
    weights = grid[:, -1]
    runs = (
        _weighted_k_means(cells, weights, min(num_clusters, len(cells)), seed)
        for seed in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialisation and return the cost and centroids."""

    def sq_distances_to(centroids: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centroids).sum(axis=2)

    rng = np.random.default_rng(seed)
    initial_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        initial_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * sq_distances_to(cells[initial_indices]).min(axis=1)

    centroids, cost = cells[initial_indices], np.inf
    for _ in range(_MAX_ITERATIONS):
        sq_distances = sq_distances_to(centroids)
        prev_cost = cost
        cost = weights @ sq_distances.min(axis=1)
        if cost >= prev_cost * (1 - 1e-4):
            break
        member_weights = np.eye(num_clusters)[sq_distances.argmin(axis=1)].T * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ cells, sizes, out=centroids, where=sizes > 0
        )
    return cost, centroids


def _refine_centroids(
    features_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until few rows change cluster; return the assignment centroids and cluster means."""
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else F.col("cluster") != _nearest_centroid(prev_centroids)
        )
        stats = sorted(
            features_df.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
                F.array(
                    *(F.max(name) - F.min(name) for name in _FEATURE_COLUMNS)
                ).alias("extent"),
            )
            .collect()
        )
        if not stats:
            return centroids, centroids
        if sum(s.moved for s in stats) <= _CONVERGENCE_TOLERANCE * sum(
            s.size for s in stats
        ):
            break
        means = np.array([s.mean for s in stats])
        extents = np.array([s.extent for s in stats])
        if len(stats) < num_clusters and extents.any():
            prev_centroids = None
            centroids = _split_widest_cluster(means, extents)
        else:
            prev_centroids = centroids[[s.cluster for s in stats]]
            centroids = means
    return centroids if prev_centroids is None else prev_centroids, centroids


def _split_widest_cluster(means: np.ndarray, extents: np.ndarray) -> np.ndarray:
    """Add a centroid by splitting the widest cluster in two at its mean."""
    cluster, axis = np.unravel_index(extents.argmax(), extents.shape)
    offset = np.eye(len(_FEATURE_COLUMNS))[axis] * extents[cluster, axis] / 1000
    return np.vstack(
        [
            np.delete(means, cluster, axis=0),
            means[cluster] - offset,
            means[cluster] + offset,
        ]
    )


def _squared_distance(centre: np.ndarray) -> Column:
    diffs = [
        f"({name} - {value!r}D)"
        for name, value in zip(_FEATURE_COLUMNS, centre.tolist())
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    sq_distances = F.array(*map(_squared_distance, centroids))
    return (F.array_position(sq_distances, F.array_min(sq_distances)) - 1).cast("int")
