"""Clusters against Lloyd's iterations in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.clustering import cluster, nearest


def by_hand(rows, clusters, rounds, width, seed=3):
    kept = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    chance = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=chance)[:clusters]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((away(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            if mine := [v for (_, v), (_, c) in zip(kept, own) if c == k]:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    own = assign()
    inertia = [sum(d for d, c in own if c == k) for k in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia)) for (i, _), (d, c) in zip(kept, own)), centroids


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 9), st.integers(1, 4), st.data())
def test_nearest_centroid_and_ties(k, width, data):
    values = st.lists(st.lists(st.integers(-4, 4), min_size=width, max_size=width), min_size=k, max_size=k)
    centroids, vectors = np.array(data.draw(values), np.int64), np.array(data.draw(values), np.int64)
    away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    best, distance = nearest(vectors, centroids)
    assert (best == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_equals_plain_iterations(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 3, 0.7) for _ in range(4)]) for i in range(200)]
    rows += [(7, rows[7][1]), (300, None), (301, []), (302, [0.0] * 3), (303, [0.0, None, 1.0, 1.0]), (304, [math.nan] * 4), (305, [math.inf] * 4)]
    rows += [(400 + i, [0.5] * 4) for i in range(60)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, cluster string")
    for clusters in (8, 500):
        found, centroids = cluster(frame, clusters, rounds=4, width=4)
        want, want_centroids = by_hand(rows, clusters, 4, 4)
        assert sorted(map(tuple, found.collect())) == want
        assert centroids.tolist() == want_centroids


def test_no_vector_is_kept(spark):
    frame = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>")
    found, centroids = cluster(frame)
    assert found.count() == 0 and centroids.shape == (0, 64)
