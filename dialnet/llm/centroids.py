"""Cluster vectors around centroids, finding each nearest centroid by the threshold algorithm.

For every dimension the centroids are kept in a list sorted by their component.
A vector walks all lists outward from its own values at once.  The distances at
the frontiers add up to a bound for every centroid not met yet, so the walk ends
when that bound is strictly above the best exact distance.

Vectors are turned into integers first, so that sums, means and distances are
exact and do not depend on the order of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import stored
from dialnet.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
# Components are multiplied by this before they are rounded down.
SCALE = 64
# Stands after the ends of the sorted lists, further away than any centroid.
BEYOND = 1 << 32
# Vectors compared at once; bounds the memory of a task.
VECTORS_AT_ONCE = 2048


class SortedCentroids:
    """Centroids (rows of ``values``) with a sorted list for each dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.k, self.d = values.shape
        self.order = np.argsort(values, axis=0, kind="stable")
        end = np.full((1, self.d), BEYOND)
        self.sorted = np.concatenate([-end, np.take_along_axis(values, self.order, axis=0), end])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid and the squared distance.

        The smaller number wins a tie.
        """
        n = len(vectors)
        best, label = np.full(n, np.iinfo(np.int64).max), np.full(n, self.k)
        seen = np.zeros((n, self.k), dtype=bool)
        dims = np.arange(self.d)
        # Positions in the padded lists of the next centroid on either side.
        above = np.stack([np.searchsorted(self.sorted[1:-1, j], vectors[:, j]) for j in dims], axis=1) + 1
        below = above - 1
        walking = np.arange(n)
        while len(walking):
            x, up, down = vectors[walking], above[walking], below[walking]
            rise, fall = self.sorted[up, dims] - x, x - self.sorted[down, dims]
            go_up = rise <= fall
            frontier = np.where(go_up, rise, fall)
            met = self.order[np.where(go_up, up, down) - 1, dims]
            before = seen[walking]
            now = before.copy()
            now[np.arange(len(walking))[:, None], met] = True
            row, centroid = np.nonzero(now & ~before)
            exact = ((x[row] - self.values[centroid]) ** 2).sum(axis=1)
            # Farthest first, then the largest number, so that the last entry of a vector is its best.
            ranked = np.lexsort((-centroid, -exact))
            found, number = np.full(len(walking), np.iinfo(np.int64).max), np.full(len(walking), self.k)
            found[row[ranked]], number[row[ranked]] = exact[ranked], centroid[ranked]
            old, old_label = best[walking], label[walking]
            better = (found < old) | ((found == old) & (number < old_label))
            best[walking], label[walking] = np.where(better, found, old), np.where(better, number, old_label)
            seen[walking] = now
            above[walking], below[walking] = up + go_up, down - ~go_up
            # With every centroid met, no bound is needed.
            walking = walking[((frontier ** 2).sum(axis=1) <= best[walking]) & ~now.all(axis=1)]
        return label, best


def largest_component(dimensions: int) -> int:
    """The size up to which rounded components give squared distances of at most 62 bits."""
    return min(1 << 30, math.isqrt((1 << 62) // dimensions) // 2)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, components): floor(scale * x) of each component, for all usable vectors.

    Vectors that are null, have another number of components, or a component that
    is null, not finite or beyond ``largest_component`` after scaling are left out.
    """
    limit = largest_component(dimensions)
    # Not-a-number compares as larger than any number, so one range test covers it.
    usable: Column = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < limit))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("components")))


def first_centroids(vectors: DataFrame, k: int = CLUSTERS) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``1:<vec_id>``, in that order."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "components").limit(k).collect()
    return np.array([r["components"] for r in rows], dtype=np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of an array column as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            yield batch.slice(start, VECTORS_AT_ONCE)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every vector."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for block in _blocks(batches):
            label, distance = lists.nearest(_matrix(block.column(1)))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(label, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "components").mapInArrow(nearest, f"vec_id {id_type}, cluster int, distance long")


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay.

    Every task adds up its own vectors, so only k rows of sums leave it.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for block in _blocks(batches):
            x = _matrix(block.column(0))
            label, _ = lists.nearest(x)
            np.add.at(total, label, x)
            n += np.bincount(label, minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    moved = centroids.copy()
    parts = vectors.select("components").mapInArrow(sums, "cluster int, n long, total array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("total").alias("dimension", "part")).groupBy("cluster", "dimension")
              .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    for r in totals.collect():  # k times the number of dimensions
        moved[r["cluster"], r["dimension"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    The centroids move ``rounds`` times; then the vectors are assigned once more.
    Distances are squared Euclidean, the inertias their sums over the vector's
    cluster and over all vectors.  Unusable vectors (see ``whole_vectors``) have
    no row, repeated rows each have theirs, and equal vectors can start several
    centroids, of which the first gets them all.  With fewer than ``k`` vectors
    there are fewer centroids.  Other columns of ``vectors`` are not read.
    """
    whole = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    centroids = first_centroids(whole, k)
    if not len(centroids):
        return (whole.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                             F.col("components").alias("centroid")))
    for _ in range(rounds):
        centroids = move_centroids(whole, centroids)
    assigned = stored(assign(whole, centroids), "assigned-vectors")
    inertias = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = [(c, n, sum(inertias.values()), centroids[c].tolist()) for c, n in inertias.items()]
    clusters = vectors.sparkSession.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and cluster figures of every document embedding."""
    clusters = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return (clusters.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256))
            .drop("centroid"))
