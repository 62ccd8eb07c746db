"""Clusters against plain comparison with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from dialnet.llm import centroids as C
from tests.llm.folders import data_folder


@pytest.mark.parametrize("spread, k, d", [(3, 16, 4), (60, 16, 64), (60, 1, 5), (2, 40, 1)])
def test_walk_finds_the_nearest_centroid(spread, k, d):
    rng = np.random.default_rng(5)
    centroids, vectors = rng.integers(-spread, spread, (k, d)), rng.integers(-2 * spread, 2 * spread, (500, d))
    label, distance = C.SortedCentroids(centroids).nearest(vectors)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (distance == exact.min(axis=1)).all() and (label == exact.argmin(axis=1)).all()


def plain_clusters(rows, k=16, rounds=3):
    """{vec_id: figures} by Python integers alone."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    start = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = {i: nearest(v) for i, v in kept.items()}
    own = {n: sum(d for d, m in found.values() if m == n) for _, n in found.values()}
    digest = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return {i: (n, d, own[n], sum(own.values()), digest(n)) for i, (d, n) in found.items()}


def test_registered_clusters_match_plain_ones(spark, tmp_path):
    rng = np.random.default_rng(7)
    middles = rng.normal(0, 0.3, (9, 64))
    rows = [(i, (middles[i % 9] + rng.normal(0, 0.05, 64)).astype("float32").tolist()) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # copies of one vector
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] + [0.1] * 63, [-math.inf] + [0.1] * 63]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 7, 0.5) for i, v in rows], "vec_id long, embedding array<float>, cluster int, distance double")
    result = C.embedding_clusters(spark, data_folder(spark, tmp_path / "rows", embeddings=table)).collect()
    assert len(result) == 360
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid_sha256"]) for r in result} == plain_clusters(rows)
    assert C.cluster_vectors(table.limit(0)).count() == 0


def test_few_repeated_vectors_each_keep_their_row(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0]), (3, [1e30, 0.0])], "vec_id long, embedding array<double>")
    rows = C.cluster_vectors(table, dimensions=2).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in rows), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
