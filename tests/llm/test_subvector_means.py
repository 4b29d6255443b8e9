"""Clusters of small vectors against plain k-means over Python's integers."""

import hashlib
import random
from math import floor

import pytest

from tablescope.llm.subvector_means import cluster_embeddings, encode


def plain_clusters(vectors, k, rounds):
    whole = [(i, [int(x) * 64 if abs(x) > 2**52 else floor(64 * x) for x in v]) for i, v in vectors]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else old
                     for c, old in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in whole}, centroids


@pytest.mark.parametrize("largest", [1.0, 1e6, 1e200])
def test_equals_plain_clustering(spark, largest):
    source = random.Random(3)
    vectors = [(i, [source.choice([1, -1, 0.3, 0]) * source.random() * (largest if i % 9 == 0 else 1) for _ in range(5)])
               for i in range(300)]
    want, centroids = plain_clusters(vectors, k=4, rounds=3)
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = cluster_embeddings(rows, k=4, size=5).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == {
        i: (c, d if d < 2**63 else None) for i, (c, d) in want.items()}
    for r in got:
        inertia = sum(d for c, d in want.values() if c == r.cluster)
        assert r.cluster_inertia == (inertia if inertia < 2**63 else None)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, -0.0], 7), (1, [1.0, 0.0], 7), (2, None, 7), (3, [1.0, None], 7), (4, [nan, 1.0], 7), (5, [-inf, 1.0], 7),
            (6, [1.0], 7), (7, [], 7), (None, [2.0, 2.0], 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    got = cluster_embeddings(vectors, size=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_embeddings(vectors.limit(0), size=2).count() == 0


def test_codes_lose_nothing():
    import numpy as np
    vectors = np.random.default_rng(1).integers(-3, 3, (500, 7)) / 64
    entries, codes = encode(vectors, 64)
    assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == vectors).all()
    assert all(len(e) <= 36 for e in entries)
