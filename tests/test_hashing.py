from pyspark.sql import functions as F

from vaultline.functions.hashing import composite_hash, hash_diff, hash_key


def test_hash_key_of_one(spark):
    row = spark.range(1).select(hash_key(F.lit(1).cast("bigint")).alias("k")).first()
    assert row.k == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"


def test_hash_key_null_is_null(spark):
    row = spark.range(1).select(hash_key(F.lit(None).cast("bigint")).alias("k")).first()
    assert row.k is None


def test_pair_order_matters(spark):
    df = spark.createDataFrame([(1, 11), (11, 1)], "a bigint, b bigint")
    keys = {r.k for r in df.select(composite_hash("a", "b").alias("k")).collect()}
    assert len(keys) == 2


def test_null_empty_and_N_fingerprints_differ(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("", "a"), ("N", "a")], "x string, y string")
    fps = {r.h for r in df.select(hash_diff("x", "y").alias("h")).collect()}
    assert len(fps) == 4


def test_fingerprint_matches_encoding(spark):
    import hashlib
    row = spark.range(1).select(composite_hash(F.lit(1).cast("bigint"), F.lit(11).cast("bigint")).alias("k")).first()
    assert row.k == hashlib.sha256(b"1:1|2:11").hexdigest()
