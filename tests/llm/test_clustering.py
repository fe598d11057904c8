"""Clusters of whole-number vectors against plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from starwell.llm import clustering


def _expected(rows, k, dimensions, rounds, seed):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and abs(x) <= 2**17 for x in v)]
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    centroids = [v for _, _, v in sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), n, v) for n, (i, v) in enumerate(points))[:k]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (distance(v, centroids[j]), j))
    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v), []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    return Counter((i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in points), centroids


@pytest.mark.parametrize("size", [0.5, 100_000.0])
def test_clusters_equal_plain_python(spark, size):
    draw = random.Random(7)
    rows = [(i, [draw.choice([-size, 0.0, size, draw.uniform(-size, size)]) for _ in range(5)]) for i in range(300)]
    rows += [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [math.nan] * 5), (905, [math.inf] * 5),
             (906, [1e300] * 5), (907, [0.0] * 5), (908, [0.0] * 5), rows[3]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found, centroids = clustering.cluster_vectors(frame, k=8, dimensions=5, rounds=3, seed=2)
    assigned, means = _expected(rows, 8, 5, 3, 2)
    assert Counter(map(tuple, found.collect())) == assigned and centroids == means
    total = sum(d * n for (_, _, d), n in assigned.items())
    with_sums = clustering.with_inertia(found).collect()
    assert {r.inertia for r in with_sums} == {total} and sum({r.cluster: r.cluster_inertia for r in with_sums}.values()) == total


def test_ties_go_to_the_smaller_number():
    field = clustering.Tournament([[0, 2], [2, 0], [0, 0], [0, 2]])
    winners, distances = field.nearest(clustering.np.array([[1, 1], [0, 2], [0, 1], [9, 0]]))
    assert winners.tolist() == [0, 0, 0, 1] and distances.tolist() == [2, 0, 1, 49]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.1, 0.2]), (2, None)], "vec_id long, embedding array<float>")
    found, centroids = clustering.cluster_vectors(frame, k=4, dimensions=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and centroids == [[25, 51]]
    nothing, centroids = clustering.cluster_vectors(frame.where("vec_id > 1"), k=4, dimensions=2)
    assert centroids == [] and clustering.with_inertia(nothing).count() == 0
