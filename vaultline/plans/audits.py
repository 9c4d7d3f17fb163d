"""Integrity audits of the raw feeds, run before a day's load.

Keys and references are declared once here (the storage format cannot
enforce them) and checked with aggregates and anti joins.  Every check
aggregates before it joins, so a hot reference value is counted map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.scalars import feed_of
from vaultline.session import run_dir, settings
from vaultline.sources.feeds import FEED_KEYS, FEED_SCHEMAS, feed_columns, read_raw


@dataclass(frozen=True)
class Reference:
    """child.column points at parent.parent_column (optionally one code list)."""
    child: str
    column: str
    parent: str
    parent_column: str
    child_list: str | None = None
    parent_list: str | None = None

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}"


REFERENCES: tuple[Reference, ...] = (
    Reference("raw_film", "language_id", "raw_codes", "code_id", parent_list="language"),
    Reference("raw_film_category", "category_id", "raw_codes", "code_id", parent_list="category"),
    Reference("raw_address", "city_id", "raw_codes", "code_id", parent_list="city"),
    Reference("raw_codes", "parent_id", "raw_codes", "code_id", child_list="city", parent_list="country"),
    Reference("raw_film_actor", "film_id", "raw_film", "film_id"),
    Reference("raw_film_category", "film_id", "raw_film", "film_id"),
    Reference("raw_inventory", "film_id", "raw_film", "film_id"),
    Reference("raw_film_actor", "actor_id", "raw_actor", "actor_id"),
    Reference("raw_customer", "address_id", "raw_address", "address_id"),
    Reference("raw_customer", "store_id", "raw_store", "store_id"),
    Reference("raw_staff", "address_id", "raw_address", "address_id"),
    Reference("raw_staff", "store_id", "raw_store", "store_id"),
    Reference("raw_store", "manager_staff_id", "raw_staff", "staff_id"),
    Reference("raw_store", "address_id", "raw_address", "address_id"),
    Reference("raw_inventory", "store_id", "raw_store", "store_id"),
    Reference("raw_rental", "inventory_id", "raw_inventory", "inventory_id"),
    Reference("raw_rental", "customer_id", "raw_customer", "customer_id"),
    Reference("raw_payment", "customer_id", "raw_customer", "customer_id"),
    Reference("raw_rental", "staff_id", "raw_staff", "staff_id"),
    Reference("raw_payment", "staff_id", "raw_staff", "staff_id"),
    Reference("raw_payment", "rental_id", "raw_rental", "rental_id"),
)

PAIR_FEEDS = ("raw_film_actor", "raw_film_category")


def _feed_rows(spark: SparkSession, root: str, feed: str, code_list: str | None = None) -> DataFrame:
    df = read_raw(spark, root, feed)
    return df.where(F.col("feed") == code_list) if code_list else df


def parent_ids(spark: SparkSession, root: str, ref: Reference) -> DataFrame:
    """Distinct ids of the parent feed over all batches."""
    p = _feed_rows(spark, root, ref.parent, ref.parent_list)
    return p.select(F.col(ref.parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()


def orphan_values(spark: SparkSession, root: str, ref: Reference) -> DataFrame:
    """Non-NULL child values with no parent row in any batch, with their row counts."""
    child = _feed_rows(spark, root, ref.child, ref.child_list)
    counts = (child.where(F.col(ref.column).isNotNull())
              .groupBy(F.col(ref.column).alias("value")).agg(F.count(F.lit(1)).alias("child_rows")))
    return counts.join(parent_ids(spark, root, ref), "value", "left_anti")


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared reference and orphan value, with the child rows holding it."""
    parts = [orphan_values(spark, root, r).select(F.lit(r.label).alias("reference"),
                                                  F.col("value").cast("bigint").alias("value"),
                                                  F.col("child_rows").cast("bigint").alias("child_rows"))
             for r in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, key values that are NULL or occur in more than one row."""
    parts = []
    for feed, key in FEED_KEYS.items():
        df = read_raw(spark, root, feed)
        # A fingerprint, so that long texts and pictures stay where they are; it skips NULLs, hence their places.
        full = F.xxhash64(*feed_columns(feed), *[F.col(c).isNull() for c in feed_columns(feed)])
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
        g = (df.groupBy("ingest_date", *key)
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(full).alias("versions"),
                  F.min(feed_of("src_file")).alias("_feed_name"),
                  F.max(any_null.cast("int")).alias("_null")))
        parts.append(g.where((F.col("rows") > 1) | (F.col("_null") == 1))
                     .select(F.col("_feed_name").alias("feed"), "ingest_date", _key_text(list(key)).alias("key_text"),
                             F.col("rows").cast("bigint"), F.col("versions").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def _violations(df: DataFrame, rule: str, flag) -> DataFrame:
    return (df.where(flag).groupBy(feed_of("src_file").alias("_feed_name"), "ingest_date")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.col("_feed_name").alias("feed"), "ingest_date", F.lit(rule).alias("rule"), F.col("violations").cast("bigint")))


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw rows breaking each landing rule, per feed, batch and rule."""
    parts = []
    for feed, key in FEED_KEYS.items():
        cols = feed_columns(feed)
        df = read_raw(spark, root, feed)
        id_col = "code_id" if feed == "raw_codes" else key[0]
        parts.append(_violations(df, "null_key", F.col(id_col).isNull()))
        copies = (df.groupBy("ingest_date", "src_file", *cols).agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1))
        parts.append(copies.groupBy(feed_of("src_file").alias("_feed_name"), "ingest_date")
                     .agg(F.sum(F.col("n") - 1).alias("violations"))
                     .select(F.col("_feed_name").alias("feed"), "ingest_date", F.lit("duplicate_row").alias("rule"),
                             F.col("violations").cast("bigint")))
        if feed not in PAIR_FEEDS:
            ids = list(key)
            conflicts = (df.where(F.col(id_col).isNotNull())
                         .groupBy("ingest_date", "src_file", *ids)
                         .agg(F.count(F.lit(1)).alias("n"),
                              F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("v"))
                         .where(F.col("v") > 1))
            parts.append(conflicts.groupBy(feed_of("src_file").alias("_feed_name"), "ingest_date")
                         .agg(F.sum("n").alias("violations"))
                         .select(F.col("_feed_name").alias("feed"), "ingest_date", F.lit("conflicting_key").alias("rule"),
                                 F.col("violations").cast("bigint")))
        refs = [r for r in REFERENCES if r.child == feed]
        if refs:
            flagged = df
            bad = None
            for i, r in enumerate(refs):
                orphans = (orphan_values(spark, root, r).select(F.col("value").alias(f"_v{i}"))
                           .withColumn(f"_bad{i}", F.lit(True)))
                cond = F.col(r.column) == F.col(f"_v{i}")
                if r.child_list:
                    cond = cond & (F.col("feed") == r.child_list)
                flagged = flagged.join(orphans, cond, "left")
                b = F.coalesce(F.col(f"_bad{i}"), F.lit(False))
                bad = b if bad is None else (bad | b)
            parts.append(_violations(flagged, "unknown_reference", bad))
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("inventory_null", "inventory_unknown", "customer_unknown", "staff_unknown",
                      "return_before_rental")


def flag_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Every raw rental row with the list of reasons it is unfit to load."""
    rentals = read_raw(spark, root, "raw_rental")
    checks = {"inventory_unknown": ("inventory_id", "raw_inventory"),
              "customer_unknown": ("customer_id", "raw_customer"),
              "staff_unknown": ("staff_id", "raw_staff")}
    flagged = rentals
    for reason, (column, parent) in checks.items():
        ref = Reference("raw_rental", column, parent, column)
        orphans = orphan_values(spark, root, ref).select(F.col("value").alias(f"_{reason}"))
        flagged = flagged.join(orphans, F.col(column) == F.col(f"_{reason}"), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("inventory_id").isNull(), F.lit("inventory_null")),
        F.when(F.col("_inventory_unknown").isNotNull(), F.lit("inventory_unknown")),
        F.when(F.col("_customer_unknown").isNotNull(), F.lit("customer_unknown")),
        F.when(F.col("_staff_unknown").isNotNull(), F.lit("staff_unknown")),
        F.when(F.col("return_date") < F.col("rental_date"), F.lit("return_before_rental")),
    ))
    cols = feed_columns("raw_rental") + ["ingest_date", "src_file"]
    return flagged.select(*cols, reasons.alias("reasons"))


def split_rentals(flagged: DataFrame, out_dir: str) -> None:
    """Write loadable rows and quarantined rows (with reasons) in one pass, split by ``status``."""
    status = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("loadable"))
    # A task keeps one file of each status open; otherwise it would sort all its rows by status first.
    with settings(flagged.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        (flagged.withColumn("status", status)
         .write.mode("overwrite").partitionBy("status").parquet(out_dir))


def rental_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rental rows, one row per row and reason; loadable rows go to their own table."""
    out = run_dir(spark, "rental_split")
    flagged = flag_rentals(spark, root)
    split_rentals(flagged, out)
    # A feed without faults has no quarantine folder, so both parts are read and told apart by status.
    schema = flagged.schema.add("status", "string")
    return spark.read.schema(schema).parquet(out).where("status = 'quarantine'").select("rental_id", "ingest_date", F.explode("reasons").alias("reason"))
