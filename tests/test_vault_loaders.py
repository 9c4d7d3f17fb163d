import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.operators.vault import insert_only_delta, satellite_delta, satellite_history
from vaultline.plans.model import VAULT_TABLES, InsertOnly, Satellite, col, hashed
from vaultline.sources.feeds import read_raw

SAT = Satellite("sat_test", "raw_test", ("id",), hashed("id", "k"), (col("v"),))
HUB = InsertOnly("hub_test", "hub", "raw_test", ("id",), hashed("id", "k"), (col("v"),))
SCHEMA = "id bigint, v string, ingest_date date, src_file string"


def batch(spark, day, rows):
    d = dt.date.fromisoformat(day)
    name = f"test_{d:%Y%m%d}.csv"
    return spark.createDataFrame([(i, v, d, name) for i, v in rows], SCHEMA)


def load_in_order(spark, decl, batches):
    """Load batches one at a time, appending each delta to the stored rows."""
    stored = None
    for b in batches:
        if isinstance(decl, Satellite):
            delta = satellite_delta(decl, b, stored)
        else:
            delta = insert_only_delta(decl, b, stored)
        rows = delta.collect()
        new = spark.createDataFrame(rows, delta.schema)
        stored = new if stored is None else stored.unionByName(new)
        stored = spark.createDataFrame(stored.collect(), delta.schema)
    return stored


def test_satellite_history_example(spark):
    t1 = batch(spark, "2024-01-01", [(1, "A"), (2, None), (3, "C")])
    t2 = batch(spark, "2024-01-02", [(1, "B"), (2, None), (4, "D")])
    t3 = batch(spark, "2024-01-03", [(1, "A")])
    stored = load_in_order(spark, SAT, [t1, t2, t2, t3])
    hist = satellite_history(SAT, stored)
    got = sorted((r.k, r.v, str(r.start_date.date()), r.end_date and str(r.end_date.date()))
                 for r in hist.collect())
    from hashlib import sha256
    h = {i: sha256(str(i).encode()).hexdigest() for i in range(1, 5)}
    want = sorted([
        (h[1], "A", "2024-01-01", "2024-01-02"),
        (h[1], "B", "2024-01-02", "2024-01-03"),
        (h[1], "A", "2024-01-03", None),
        (h[2], None, "2024-01-01", None),
        (h[3], "C", "2024-01-01", None),
        (h[4], "D", "2024-01-02", None),
    ])
    assert got == want


def test_bulk_equals_sequential_for_satellite(spark):
    t1 = batch(spark, "2024-01-01", [(1, "A"), (2, None), (3, "C"), (1, "Z")])
    t2 = batch(spark, "2024-01-02", [(1, "B"), (2, None), (4, "D")])
    t3 = batch(spark, "2024-01-03", [(1, "A"), (4, "D")])
    seq = load_in_order(spark, SAT, [t1, t2, t3])
    bulk = satellite_delta(SAT, t1.unionByName(t2).unionByName(t3))
    assert sorted(seq.collect()) == sorted(bulk.collect())


def test_stale_change_fails(spark):
    t1 = batch(spark, "2024-01-01", [(1, "A")])
    t2 = batch(spark, "2024-01-02", [(1, "B")])
    stored = load_in_order(spark, SAT, [t1, t2])
    old = batch(spark, "2024-01-01", [(1, "C")])
    with pytest.raises(Exception, match="older than"):
        satellite_delta(SAT, old, stored).collect()
    with pytest.raises(Exception, match="older than"):  # even if it repeats the latest values
        satellite_delta(SAT, batch(spark, "2024-01-01", [(1, "B")]), stored).collect()
    # Replaying the latest day is allowed and adds nothing.
    assert satellite_delta(SAT, t2, stored).count() == 0


def test_duplicate_key_in_batch_keeps_smallest_row(spark):
    t1 = batch(spark, "2024-01-01", [(1, "b"), (1, "a"), (1, None)])
    rows = insert_only_delta(HUB, t1).collect()
    assert len(rows) == 1 and rows[0].v is None
    again = load_in_order(spark, HUB, [t1, t1])
    assert again.count() == 1


def test_hub_keeps_first_batch(spark):
    t1 = batch(spark, "2024-01-01", [(1, "first")])
    t2 = batch(spark, "2024-01-02", [(1, "renamed"), (2, "new")])
    stored = load_in_order(spark, HUB, [t1, t2])
    got = {r.v for r in stored.collect()}
    assert got == {"first", "new"}
    assert sorted(stored.collect()) == sorted(insert_only_delta(HUB, t1.unionByName(t2)).collect())


def test_null_own_key_fails(spark):
    t1 = batch(spark, "2024-01-01", [(None, "x"), (1, "y")])
    with pytest.raises(Exception, match="NULL own key"):
        insert_only_delta(HUB, t1).collect()
    with pytest.raises(Exception, match="NULL own key"):
        satellite_delta(SAT, t1).collect()


@pytest.mark.parametrize("name", ["sat_store", "sat_staff", "link_country__city", "hub_staff"])
def test_daily_loads_equal_backfill(spark, sf0001, name):
    decl = VAULT_TABLES[name]
    raw = read_raw(spark, sf0001, decl.feed)
    days = sorted(r.ingest_date for r in raw.select("ingest_date").distinct().collect())
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    stored = None
    for d in days:
        b = raw.where(F.col("ingest_date") == F.lit(d))
        delta = (satellite_delta if isinstance(decl, Satellite) else insert_only_delta)(decl, b, stored)
        new = spark.createDataFrame(delta.collect(), delta.schema)
        stored = new if stored is None else spark.createDataFrame(stored.unionByName(new).collect(), delta.schema)
    bulk = (satellite_delta if isinstance(decl, Satellite) else insert_only_delta)(decl, raw)
    assert sorted(stored.collect()) == sorted(bulk.collect())
