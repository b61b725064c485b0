"""K-means on vectors normalized to unit length.

Centroids are initialized from a small sample (k-means++, Arthur and Vassilvitskii, 2007). Each iteration is
then one pass over all vectors, in which a task emits one partial sum per cell. Unlike MLlib's k-means, this
implementation measures convergence by how many vectors are reassigned, and reseeds empty cells.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from storelens.functions.vectors import (
    sum_rows_by_group,
    to_list_array,
    to_matrix,
    normalize_rows,
    vector_sum,
)

log = logging.getLogger(__name__)

# Vectors closer than this are equal within float32 precision.
_SAME_VECTOR_TOLERANCE = 1e-6
_LOCAL_ITERATIONS = 8
_DISTANCE_BATCH_SIZE = 4_000_000


class VoronoiCells(NamedTuple):
    """A fitted k-means model. Vectors are assigned to the nearest ``sites`` row; ``centres`` are the cell means."""

    sites: np.ndarray
    centres: np.ndarray
    iterations: int

    def place(self, vector_col: str) -> Column:
        """Assign each vector to a cell and return ``struct<cell, centre_distance>``."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = normalize_rows(to_matrix(vectors))
            cells = find_nearest_centroids(points, self.sites)
            distances = np.linalg.norm(points - self.centres[cells], axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(cells, pa.int32()), distances], ["cell", "centre_distance"]
            )

        return arrow_udf(assign_cells, "cell int, centre_distance double")(vector_col)


def sample_points(df: DataFrame, vector_col: str, sample_size: int) -> np.ndarray:
    """Return the distinct unit vectors in a deterministic sample of rows, for initialization or trial runs."""
    sample = (
        df.orderBy(xxhash64(df.columns[0]))
        .limit(sample_size)
        .select(vector_col)
        .toArrow()
    )
    return np.unique(normalize_rows(to_matrix(sample[vector_col])), axis=0)


def fit_kmeans(
    df: DataFrame,
    vector_col: str,
    sample: np.ndarray,
    k: int,
    settled: float,
    max_iterations: int = 100,
) -> VoronoiCells:
    """Fit ``k`` cells, iterating until the fraction ``settled`` of vectors are nearest to their own cell's mean.

    Returns fewer than ``k`` cells only if there are fewer distinct vectors. ``df`` is read once per iteration,
    so it should be materialized.
    """
    centroids = fit_local_kmeans(sample, np.ones(len(sample)), k)[0]
    sites = None
    for iteration in range(1, max_iterations + 1):
        stats = _compute_cell_stats(df, vector_col, centroids, sites)
        sizes = stats["members"].to_numpy()
        if (
            sites is not None
            and stats["stayed"].to_numpy().sum() >= settled * sizes.sum()
        ):
            log.info("%d cells settled after %d iterations", len(centroids), iteration)
            return VoronoiCells(sites, centroids, iteration)
        means = to_matrix(stats["total"]) / sizes[:, None]
        radii = stats["radius"].to_numpy()
        cells_to_split = [
            cell for cell in np.argsort(-radii) if radii[cell] > _SAME_VECTOR_TOLERANCE
        ][: k - len(means)]
        sites = None if cells_to_split else centroids[stats["cell"].to_numpy()]
        centroids = np.vstack([means, to_matrix(stats["outlier"])[cells_to_split]])
    raise RuntimeError(f"The cells did not settle within {max_iterations} iterations")


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means in memory and return up to ``k`` centroids and the total weight of each."""
    rng = np.random.default_rng(0)
    sq_norms = (points**2).sum(axis=1)
    seeds, min_sq_dist = [], np.full(len(points), 4.0)
    while len(seeds) < k and min_sq_dist.max() > _SAME_VECTOR_TOLERANCE**2:
        seeds.append(
            rng.choice(len(points), p=weights * min_sq_dist / (weights @ min_sq_dist))
        )
        min_sq_dist = np.clip(
            sq_norms + sq_norms[seeds[-1]] - 2 * (points @ points[seeds[-1]]),
            0,
            min_sq_dist,
        )
    centroids = points[seeds]
    weighted = np.column_stack([points * weights[:, None], weights])
    for _ in range(_LOCAL_ITERATIONS):
        _, _, totals = sum_rows_by_group(
            find_nearest_centroids(points, centroids), weighted
        )
        centroids = totals[:, :-1] / totals[:, -1:]
    return centroids, totals[:, -1]


def _compute_cell_stats(
    df: DataFrame, vector_col: str, centroids: np.ndarray, sites: np.ndarray | None
) -> pa.Table:
    """Return the size, vector sum, radius and farthest member of each non-empty cell.

    ``stayed`` counts the members that ``sites`` assigns to the same cell.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes, unchanged = np.zeros((2, len(centroids)), np.int64)
        totals, outliers = np.zeros((2, *centroids.shape))
        radii = np.zeros(len(centroids))
        for batch in batches:
            points = normalize_rows(to_matrix(batch[vector_col]))
            cells = find_nearest_centroids(points, centroids)
            batch_cells, counts, sums = sum_rows_by_group(cells, points)
            sizes[batch_cells] += counts
            totals[batch_cells] += sums
            if sites is not None:
                unchanged += np.bincount(
                    cells[cells == find_nearest_centroids(points, sites)],
                    minlength=len(centroids),
                )
            distances = np.linalg.norm(points - centroids[cells], axis=1)
            np.maximum.at(radii, cells, distances)
            is_farthest = distances == radii[cells]
            outliers[cells[is_farthest]] = points[is_farthest]
        columns = [
            np.arange(len(centroids)),
            sizes,
            unchanged,
            to_list_array(totals),
            radii,
            to_list_array(outliers),
        ]
        yield pa.record_batch(
            columns, ["cell", "members", "stayed", "total", "radius", "outlier"]
        ).filter(sizes > 0)

    schema = "cell bigint, members bigint, stayed bigint, total array<double>, radius double, outlier array<double>"
    return (
        df.select(vector_col)
        .mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .agg(
            expr("sum(members) AS members"),
            expr("sum(stayed) AS stayed"),
            vector_sum("total", centroids.shape[1]).alias("total"),
            expr("max(radius) AS radius"),
            expr("max_by(outlier, radius) AS outlier"),
        )
        .toArrow()
        .sort_by("cell")
    )
