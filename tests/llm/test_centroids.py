import hashlib
import math

import numpy as np

from hopwatch.llm.centroids import CentroidTree, cluster_vectors


def by_hand(rows, clusters, rounds, scale=64, dims=8):
    """The same clustering with every distance worked out."""
    kept = [(k, [math.floor(x * scale) for x in v]) for k, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    lot = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in lot[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, vs in groups.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return {k: nearest(v)[::-1] for k, v in kept}, centroids


def test_equals_all_distances(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 8)), 1).astype(float).tolist()
    # Equal vectors, and some that cannot be clustered.
    vectors += vectors[:40] + [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(k, v) for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found, about = cluster_vectors(frame, clusters=12, dims=8)
    want, centroids = by_hand(rows, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    got = {r.cluster: r for r in about.collect()}
    assert [got[k].centroid for k in range(12)] == centroids
    for k in range(12):
        assert got[k].inertia == sum(d for c, d in want.values() if c == k)


def test_tree_finds_ties_and_equal_centroids():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-2, 3, size=(60, 3))
    vectors = rng.integers(-3, 4, size=(500, 3))
    number, distance = CentroidTree(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, cluster string"
    found, about = cluster_vectors(spark.createDataFrame([], kind))
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == about.count() == 0
    found, about = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64, "a"), (1, [0.5] * 64, "a")], kind))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] * 2 and about.count() == 2
