import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm.vector_links import vector_groups
from vaultline.llm.vector_search import build_index, nearest_vectors, search

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    out = []
    for i in range(900):
        centre = centres[i % 12] if i % 3 else rng.normal(size=16)
        v = centre + rng.normal(size=16) * (0.02 if i % 2 else 0.12)
        out.append((i, v.astype(np.float32).tolist(), i % 2 if i % 7 else 0, "x"))
    copy = out[5][1]
    out += [(2000 + i, copy, out[5][2], None) for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    out += [(3000 + i, v, 0, "x") for i, v in enumerate(odd)]
    return out + [(3100, copy, None, "x"), (3101, [1.0, 2.0], 0, "x"), (3102, [2.0, 4.0], 0, "x")]


def cosines(data):
    usable = [r for r in data if r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    pad = np.array([r[1] + [0.0] * (16 - len(r[1])) for r in usable], np.float64)
    pad /= np.linalg.norm(pad, axis=1, keepdims=True)
    same = np.array([len(r[1]) for r in usable])
    return usable, np.where(same[:, None] == same, pad @ pad.T, -2)


@pytest.mark.parametrize("cell_rows", [60, 4096])
def test_groups_match_pairwise_comparison(spark, cell_rows, monkeypatch):
    if cell_rows == 60:  # many cells, cut into several blocks
        monkeypatch.setattr("vaultline.llm.vector_links.HOME_BLOCK", 20)
        monkeypatch.setattr("vaultline.llm.vector_links.GUEST_BLOCK", 50)
    data = rows()
    usable, cosine = cosines(data)
    labels = np.array([-1 if r[2] is None else r[2] for r in usable])
    linked = (cosine >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in usable])
    group = ids.copy()
    while (new := np.minimum(group, np.where(linked, group, 1 << 40).min(axis=1))).tolist() != group.tolist():
        group = new
    want = {r[0]: (0, r[0], True) for r in data}
    want |= {int(i): (int(n), int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    got = vector_groups(spark.createDataFrame(data, SCHEMA), cell_rows=cell_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert len(got) == len(data)


def test_search_finds_nearest(spark):
    data = rows()
    usable, cosine = cosines(data)
    ids = np.array([r[0] for r in usable])
    df = spark.createDataFrame(data, SCHEMA)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    asked = [i for i, r in enumerate(usable) if r[0] % 10 == 0]
    assert set(got) == {r[0] for r in usable if r[0] % 10 == 0}
    hits = total = 0
    for i in asked:
        cosine[i, i] = -3
        order = np.lexsort((ids, -cosine[i]))[:5]
        order = order[cosine[i][order] > -2]
        found = got[int(ids[i])]
        assert len(found) == len(order) and found == sorted(found, key=lambda x: (-x[1], x[0]))
        for vec_id, score in found:
            assert score == pytest.approx(cosine[i, np.flatnonzero(ids == vec_id)[0]], abs=1e-12)
        hits += len({f[0] for f in found} & set(ids[order].tolist()))
        total += len(order)
    assert hits / total > 0.9


@pytest.mark.parametrize("spread", [0, 1e-3])
def test_search_with_a_third_of_the_rows_alike(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 64))
    vectors[:500] = vectors[0] + rng.normal(size=(500, 64)) * spread
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(i, (v * 2 ** (i % 3)).tolist(), 0, "x") for i, v in enumerate(vectors)], SCHEMA)
    points = vectors.astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    hits = {True: [], False: []}
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, 1500, 10):
        cosine = np.round(points @ points[i], 12)
        cosine[i] = -3
        want = np.lexsort((np.arange(1500), -cosine))[:5].tolist()
        hits[i < 500].append(len(set(found[i]) & set(want)) / 5)
        assert spread or i >= 500 or found[i] == want
    assert np.mean(hits[True]) > 0.9 and np.mean(hits[False]) > 0.9


def test_several_shards_and_empty_tables(spark):
    df = spark.createDataFrame(rows()[:300], SCHEMA)
    index = build_index(df, "vec_id", "embedding", shard_rows=100)
    assert index.graph.select("shard").distinct().count() == 3
    queries = df.where("vec_id < 5").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    assert search(index, queries).count() == 25
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0
    assert vector_groups(df.limit(0)).count() == 0
