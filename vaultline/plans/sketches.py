"""Approximate and sampled reports: fixed-size sketches instead of exact state.

* distinct renters per film: a theta sketch, exact up to its size and within
  about 1/sqrt(size) relative error beyond;
* rental-duration quantiles: Greenwald-Khanna (``percentile_approx``);
* heavy hitters: a frequent-items pass proposes at most 1/support
  candidates, which one more pass counts exactly;
* stratified sample: a hash of (rental_id, seed) decides each row, so a
  sample is reproducible and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.current import Current
from vaultline.session import stored
from vaultline.sources.feeds import daily_batch, read_raw

# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def sketched_distinct(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` by a theta sketch of 2**lg_k hashes.

    Each map task sends one sketch per group, however many rows the group has.
    Counts below the sketch size are exact; the standard error is 1/sqrt(2**lg_k).
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_k))
    return df.groupBy(group).agg(estimate.cast("bigint").alias("estimate"))


def approx_distinct_renters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers who rented each film."""
    r = Current(spark, root).rentals_with_copies().where(F.col("film_id").isNotNull())
    return sketched_distinct(r, "film_id", "customer_id").select("film_id", F.col("estimate").alias("renters"))


def approx_rental_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile rental duration (hours) per category."""
    cur = Current(spark, root)
    r = cur.rentals_with_copies().where(F.col("return_date") >= F.col("rental_date"))
    hours = (F.unix_micros("return_date") - F.unix_micros("rental_date")) / F.lit(3_600_000_000.0)
    d = r.select("film_id", hours.alias("hours")).join(cur.film_categories(), "film_id", "inner")
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (d.groupBy("category_id").agg(q.alias("q"))
            .select("category_id", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def heavy_hitter_customers(spark: SparkSession, root: str, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Customers renting more than ``share`` of all rentals, with their counts.

    Misra-Gries style frequent items (Spark's ``freqItems``) at support
    ``share * slack`` cannot miss a customer above ``share``; its candidate
    list holds at most 1/support ids, which are then counted exactly.
    """
    rentals = Current(spark, root).rentals().select("customer_id")
    rentals = stored(rentals, "heavy-hitters")
    total = rentals.count()
    row = rentals.stat.freqItems(["customer_id"], support=share * slack).first()
    candidates = [c for c in (row[0] if row else []) if c is not None]
    if not candidates or total == 0:
        return spark.createDataFrame([], "customer_id bigint, est_rentals bigint")
    counts = (rentals.where(F.col("customer_id").isin(candidates))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_rentals")))
    return (counts.where(F.col("est_rentals") > F.lit(total * share * slack))
            .select("customer_id", F.col("est_rentals").cast("bigint")))


def stratified_rental_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible per-store sample: each rental kept when hash(rental_id, seed) falls below ``fraction``."""
    r = Current(spark, root).rentals_with_copies()
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(buckets))
    return r.where(u < F.lit(int(fraction * buckets))).select("rental_id", "store_id")


def daily_batch_scan(spark: SparkSession, root: str, day: str = "2024-04-16") -> DataFrame:
    """Every raw_customer row of one day's batch, unchanged, repeats kept."""
    return daily_batch(read_raw(spark, root, "raw_customer"), day)
