import collections
import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from vaultline.plans import analytics, graph, sketches
from vaultline.plans.current import Current


def test_actor_components_match_union_find(spark, sf001):
    pairs = Current(spark, sf001).cast().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_film = collections.defaultdict(list)
    for p in pairs:
        by_film[p.film_id].append(p.actor_id)
        find(p.actor_id)
    for actors in by_film.values():
        for a in actors[1:]:
            ra, rb = find(actors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.actor_id: (r.component, r.size) for r in graph.actor_components(spark, sf001).collect()}
    assert got == want


def test_corental_pagerank_matches_dense(spark, sf0001):
    cur = Current(spark, sf0001)
    b = (cur.rentals_with_copies().where(F.col("film_id").isNotNull())
         .select("customer_id", "film_id").distinct().collect())
    films = sorted({r.film_id for r in b})
    idx = {f: i for i, f in enumerate(films)}
    by_c = collections.defaultdict(set)
    for r in b:
        by_c[r.customer_id].add(idx[r.film_id])
    w = np.zeros((len(films), len(films)))
    for fs in by_c.values():
        for f in fs:
            for g in fs:
                if f != g:
                    w[f, g] += 1
    keep = w.sum(axis=1) > 0
    w = w[keep][:, keep]
    kept = [f for f, k in zip(films, keep) if k]
    n = len(kept)
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        r = 0.15 / n + 0.85 * (p.T @ r)
    got = {x.film_id: x.score for x in graph.film_corental_rank(spark, sf0001).collect()}
    assert set(got) == set(kept)
    for f, v in zip(kept, r):
        assert abs(got[f] - v) < 1e-9


def test_distinct_renters_sketch_within_bound(spark):
    # Group 1 has 5000 distinct values, beyond a sketch of k = 256.
    rows = [(1, i) for i in range(5000)] + [(2, i % 7) for i in range(100)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    got = {r.g: r.estimate for r in sketches.sketched_distinct(df, "g", "v", lg_k=8).collect()}
    assert got[2] == 7
    assert abs(got[1] - 5000) / 5000 < 4 / np.sqrt(256)


def test_rental_gaps_against_window(spark, sf001):
    from pyspark.sql import Window
    got = analytics.rental_gaps(spark, sf001)
    r = Current(spark, sf001).rentals().where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("rental_date", "rental_id")
    want = (r.withColumn("p", F.lag("rental_id").over(w)).withColumn("pd", F.lag("rental_date").over(w))
            .where(F.col("p").isNotNull())
            .select("customer_id", "rental_id", F.col("p").alias("previous_rental_id"),
                    F.floor((F.unix_micros("rental_date") - F.unix_micros("pd")) / 1_000_000).cast("bigint")
                    .alias("gap_seconds")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_open_rentals_brute_force(spark, sf0001):
    got = {(r.day, r.store_id): r.out_count for r in analytics.open_rentals_at_day_end(spark, sf0001).collect()}
    cur = Current(spark, sf0001)
    rentals = cur.raw("raw_rental").collect()
    inv = cur.raw("raw_inventory").collect()

    def latest(rows, key, day):
        best = {}
        for r in rows:
            if r.ingest_date <= day:
                k = getattr(r, key)
                cand = (r.ingest_date, tuple((v is not None, v) for v in r[:-2]))
                cand = (cand[0], tuple((0 if v is None else 1, v if v is not None else 0) for v in r[:-2]))
                if k not in best or (cand[0] > best[k][0]) or (cand[0] == best[k][0] and cand[1] < best[k][1]):
                    best[k] = (cand[0], cand[1], r)
        return {k: v[2] for k, v in best.items()}
    want = collections.Counter()
    day = dt.date(2024, 3, 1)
    while day <= dt.date(2024, 5, 31):
        nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        stores = {k: r.store_id for k, r in latest(inv, "inventory_id", day).items()}
        for r in latest(rentals, "rental_id", day).values():
            rd = r.rental_date.replace(tzinfo=None)
            ret = r.return_date.replace(tzinfo=None) if r.return_date else None
            if rd < nxt and (ret is None or ret >= nxt):
                want[(day, stores.get(r.inventory_id))] += 1
        day += dt.timedelta(days=1)
    assert got == dict(want)
