import math
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm.centroids import Cells, cluster_vectors


def plain_clusters(rows, clusters, rounds, dims, seed=2):
    """All distances, in Python's whole numbers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centroids)):
            mine = [kept[i] for i in kept if of[i] == n]
            if mine:
                centroids[n] = [sum(c) // len(mine) for c in zip(*mine)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for n in range(len(centroids))}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, (d, n) in found.items())


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * (0.02 if i % 3 else 0.7)).tolist()) for i in range(500)]
    rows += [(500 + i, [0.25] * 8) for i in range(150)] + [(700 + i, [0.0] * 8) for i in range(3)]
    rows += [(800, None), (801, [1.0] * 7), (802, [None] + [1.0] * 7), (803, [math.nan] * 8), (804, [math.inf] * 8), (805, []),
             (806, [90000.0] * 8)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(df, clusters=7, rounds=4, dims=8)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 7, 4, 8)
    assert not [t.name for t in spark.catalog.listTables() if "approximations" in t.name]


def test_repeated_rows_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    got = cluster_vectors(df, clusters=40, rounds=2, dims=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(df.limit(0), dims=2).count() == 0
    assert cluster_vectors(df.where(F.lit(False)), dims=2).columns[:3] == ["vec_id", "cluster", "distance"]


def test_a_certain_centroid_is_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-300, 300, (400, 5))
    marks = [sorted(rng.choice(range(-250, 250), 15, replace=False).tolist()) for _ in range(5)]
    cells = Cells.between(x.min(axis=0).tolist(), marks, x.max(axis=0).tolist())
    centroids = rng.integers(-300, 300, (6, 5))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "i int, v array<int>")
    packed = df.select("i", cells.pack()("v").alias("c")).select("i", cells.certain_centroid(centroids)("c").alias("n"))
    nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    sure = [(r.i, r.n) for r in packed.collect() if r.n >= 0]
    assert len(sure) > 100 and all(nearest[i] == n for i, n in sure)
