"""Clusters of embedding vectors around centroids, computed in whole numbers.

Vectors are scaled and cut to integers, so distances, ties and means are exact and don't depend on how Spark
deals out the rows. The nearest of k centroids is the winner of a tournament. For every pair of centroids the
bisecting plane is computed beforehand, as an integer normal and a threshold. Each of the k - 1 rounds tests on which
side of one plane a vector lies, which eliminates one centroid; only the winner's distance is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Scaled components beyond this are set aside like infinite ones: up to it, all sums here fit 64 bits.
MAX_COMPONENT = 2**25
_EXACT_FLOAT = 2**53
_ROWS = 2048


def integer_vectors(column: pa.Array, dimensions: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as rows of integers ``floor(scale * x)``.

    Usable vectors have exactly ``dimensions`` components, none NULL, non-finite or beyond ``MAX_COMPONENT``.
    """
    usable = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == dimensions
    parts = column.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = parts.reshape(-1, dimensions)
    fine = (np.abs(rows) <= MAX_COMPONENT / scale).all(axis=1)  # false for NaN, which NULL has become, and infinity
    usable[usable] = fine
    return usable, np.floor(scale * rows[fine]).astype(np.int64)


class Tournament:
    """Finds the nearest of a few hundred centroids, the one with the smaller number on a tie."""

    def __init__(self, centroids: Sequence[Sequence[int]]):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids**2).sum(axis=1)
        # A vector x is nearer to centroid j than to i if normals[i, j] . x > thresholds[i, j].
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]
        self._as_floats = self.normals.astype(np.float64), self.thresholds.astype(np.float64)
        self._largest = int(np.abs(self.normals).max(initial=1)) * self.centroids.shape[1]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        winner, normals, thresholds, rows = np.zeros(len(vectors), np.int64), self.normals, self.thresholds, vectors
        if self._largest * int(np.abs(vectors).max(initial=1)) < _EXACT_FLOAT:
            (normals, thresholds), rows = self._as_floats, vectors.astype(np.float64)  # exact as well, and faster
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", rows, normals[winner, rival]) - thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _pieces(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            piece = batch.slice(start, _ROWS)
            usable, vectors = integer_vectors(piece.column(1), dimensions, scale)
            if len(vectors):
                yield piece.column(0).filter(pa.array(usable)), vectors


def _sums(centroids: list[list[int]], dimensions: int, scale: int) -> Callable:
    """A task's part of the new means: per cluster its size, and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, k = Tournament(centroids), len(centroids)
        sizes, totals = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, vectors in _pieces(batches, dimensions, scale):
            cluster, _ = field.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            totals[found] += np.add.reduceat(vectors[order], starts, axis=0)
            sizes += np.bincount(cluster, minlength=k)
        yield pa.record_batch([pa.array(np.repeat(np.arange(k), dimensions)), pa.array(np.tile(np.arange(dimensions), k)),
                               pa.array(np.repeat(sizes, dimensions)), pa.array(totals.ravel())], ["cluster", "component", "size", "total"])
    return run


def _assigned(centroids: list[list[int]], dimensions: int, scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Tournament(centroids)
        for ids, vectors in _pieces(batches, dimensions, scale):
            cluster, distance = field.nearest(vectors)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def first_centroids(vectors: DataFrame, k: int, dimensions: int, seed: int = 0, scale: int = SCALE) -> list[list[int]]:
    """The k usable vectors with the smallest hashes of seed and vec_id, in the order of their hashes."""
    x = F.col("embedding")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) <= MAX_COMPONENT / scale, F.lit(False)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    drawn = vectors.where(usable).select(order.alias("place"), scaled.alias("vector")).orderBy("place", "vector").limit(k)
    return [list(r.vector) for r in drawn.collect()]


def cluster_vectors(vectors: DataFrame, k: int, dimensions: int, rounds: int = 5, seed: int = 0,
                    scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """Every usable vector's ``(vec_id, cluster, distance)``, and the final centroids, scaled by ``scale``.

    ``vectors`` has the columns vec_id and embedding. Each round moves every centroid to the component-wise mean of its
    vectors, rounded down; one without vectors stays. Only k centroids pass through the driver. Vectors of another length,
    or with a NULL, non-finite or huge component, are left out. Equal vectors land in the same cluster, repeated rows give
    repeated results, and with fewer than k vectors there are fewer clusters. Without any there are no rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    centroids = first_centroids(vectors, k, dimensions, seed, scale)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], schema), []
    for _ in range(rounds):
        parts = vectors.mapInArrow(_sums(centroids, dimensions, scale), "cluster long, component long, size long, total long")
        means = parts.groupBy("cluster", "component").agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
        for r in means.where("size > 0").collect():  # k * dimensions rows
            centroids[r.cluster][r.component] = r.total // r.size
    return vectors.mapInArrow(_assigned(centroids, dimensions, scale), schema), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with the distances summed over each cluster (cluster_inertia) and over all (inertia)."""
    assigned = assigned.checkpoint()
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = per_cluster.agg(F.sum("cluster_inertia")).first()[0]
    # One row per centroid, so the broadcast is small.
    return assigned.join(F.broadcast(per_cluster), "cluster").withColumn("inertia", F.lit(total).cast("long"))
