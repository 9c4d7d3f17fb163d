import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from vaultline.operators.dedup import first_batch_row, latest_batch_row
from vaultline.operators.sequence import with_previous
from vaultline.operators.upsert import merge_latest
from vaultline.operators.vault import satellite_delta
from vaultline.plans.model import VAULT_TABLES
from vaultline.sources.feeds import read_raw


def test_latest_batch_row_takes_newest_then_smallest(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    df = spark.createDataFrame([(1, "z", d1), (1, "b", d2), (1, None, d2), (2, "a", d1)],
                               "id bigint, v string, ingest_date date")
    got = {r.id: r.v for r in latest_batch_row(df, ["id"]).collect()}
    assert got == {1: None, 2: "a"}
    first = {r.id: r.v for r in first_batch_row(df, ["id"]).collect()}
    assert first == {1: "z", 2: "a"}


def test_previous_row_matches_window_with_hot_group(spark):
    # One group holds most rows, as a hot customer would.
    rows = [(1, t, 1000 + t) for t in range(400)] + [(g, t, g * 10 + t) for g in range(2, 30) for t in range(3)]
    df = spark.createDataFrame(rows, "g bigint, t bigint, id bigint").repartition(7)
    got = (with_previous(df.withColumn("slot", F.floor(F.col("t") / 50)), "g", "slot", ["t", "id"])
           .withColumn("prev_id", F.col("previous.id")))
    want = df.withColumn("prev_id", F.lag("id").over(Window.partitionBy("g").orderBy("t", "id")))
    assert sorted(map(tuple, got.select("g", "t", "id", "prev_id").collect()), key=str) == \
        sorted(map(tuple, want.select("g", "t", "id", "prev_id").collect()), key=str)


def test_merge_latest_is_idempotent(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    b1 = spark.createDataFrame([(1, "a", d1, "f1"), (2, "b", d1, "f1")], "id bigint, v string, ingest_date date, src_file string")
    b2 = spark.createDataFrame([(1, "c", d2, "f2")], "id bigint, v string, ingest_date date, src_file string")
    t1 = merge_latest(None, b1, "id")
    t2 = merge_latest(t1, b2, "id")
    t3 = merge_latest(t2, b2, "id")
    t4 = merge_latest(t3, b1, "id")
    want = {(1, "c", d2), (2, "b", d1)}
    for t in (t2, t3, t4):
        assert {(r.id, r.v, r.updated_on) for r in t.collect()} == want


def test_versions_are_compared_before_they_are_hashed(spark, sf0001):
    """Hashes of all batches would make up most of what moves between tasks."""
    plan = satellite_delta(VAULT_TABLES["sat_rental"], read_raw(spark, sf0001, "raw_rental"))._jdf.queryExecution().executedPlan().toString()
    assert "sha2" in plan[:plan.index("Window")] and "sha2" not in plan[plan.index("Window"):]
