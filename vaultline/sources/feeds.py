"""The twelve raw feeds of the rental chain and how to read them.

Each feed arrives once a day as one landing file ``<feed>_YYYYMMDD.csv``.  In
the raw layer every row carries the landing columns ``ingest_date`` (batch
day) and ``src_file`` (landing file name).  ``raw_codes`` carries four code
lists (language, category, country, city) in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANDING_COLUMNS = "ingest_date date, src_file string"

# Declared payload columns of each raw feed, in feed order.
FEED_SCHEMAS: dict[str, str] = {
    "raw_codes": "feed string, code_id bigint, name string, parent_id bigint",
    "raw_film": ("film_id bigint, title string, description string, release_year int, "
                 "language_id bigint, rental_duration int, rental_rate double, length int, "
                 "replacement_cost double, rating string, special_features string, fulltext string"),
    "raw_actor": "actor_id bigint, first_name string, last_name string",
    "raw_film_actor": "film_id bigint, actor_id bigint",
    "raw_film_category": "film_id bigint, category_id bigint",
    "raw_inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "raw_address": ("address_id bigint, address string, address2 string, district string, "
                    "city_id bigint, postal_code int, phone bigint"),
    "raw_customer": ("customer_id bigint, store_id bigint, first_name string, last_name string, "
                     "email string, address_id bigint, activebool string, create_date date, active int"),
    "raw_staff": ("staff_id bigint, first_name string, last_name string, address_id bigint, "
                  "email string, store_id bigint, active string, username string, password string, "
                  "picture string"),
    "raw_store": "store_id bigint, manager_staff_id bigint, address_id bigint",
    "raw_rental": ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
                   "return_date timestamp, staff_id bigint"),
    "raw_payment": ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                    "amount double, payment_date timestamp"),
}

# Declared key of each feed: its first id column, or the pair for pair feeds.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "raw_codes": ("feed", "code_id"),
    "raw_film": ("film_id",),
    "raw_actor": ("actor_id",),
    "raw_film_actor": ("film_id", "actor_id"),
    "raw_film_category": ("film_id", "category_id"),
    "raw_inventory": ("inventory_id",),
    "raw_address": ("address_id",),
    "raw_customer": ("customer_id",),
    "raw_staff": ("staff_id",),
    "raw_store": ("store_id",),
    "raw_rental": ("rental_id",),
    "raw_payment": ("payment_id",),
}

# The four code lists carried by raw_codes.
CODE_LISTS = ("language", "category", "country", "city")


def feed_schema(name: str, with_landing: bool = True) -> StructType:
    ddl = FEED_SCHEMAS[name] + (", " + LANDING_COLUMNS if with_landing else "")
    return StructType.fromDDL(ddl)


def feed_columns(name: str) -> list[str]:
    return [f.name for f in feed_schema(name, with_landing=False).fields]


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw feed table (all batches) stored as Parquet under ``root``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = feed_columns(name) + ["ingest_date", "src_file"]
    return df.select(*cols)


def daily_batch(df: DataFrame, day) -> DataFrame:
    """One day's batch of a feed; on a date-partitioned layer this prunes partitions."""
    return df.where(F.col("ingest_date") == F.lit(day).cast("date"))
