"""Current state of each entity, reduced from all raw batches.

"Current" means the row of the latest batch holding the id; several rows of
one id in that batch resolve to the smallest row (feed column order, NULLs
first).  Each reduction is one partially-aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.dedup import first_batch_row, latest_batch_row
from vaultline.sources.feeds import feed_columns, read_raw

END_OF_DATA = "2024-06-01 00:00:00"
FIRST_DAY = "2024-03-01"
LAST_DAY = "2024-05-31"


class Current:
    """Accessors for the current rows of each feed, built lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def raw(self, feed: str) -> DataFrame:
        return read_raw(self.spark, self.root, feed)

    def latest(self, feed: str, key: str, *needed: str) -> DataFrame:
        """Current rows of a feed, with all columns or the ``needed`` ones.

        Rows compare column by column, so those behind the last one needed are
        neither read nor shuffled and the result is the same.
        """
        columns = feed_columns(feed)
        if needed:
            columns = columns[:max(map(columns.index, (key, *needed))) + 1]
        rows = self.raw(feed).select(*columns, "ingest_date")
        return latest_batch_row(rows, [key]).select(*(needed or columns))

    def rentals(self, *needed: str) -> DataFrame:
        return self.latest("raw_rental", "rental_id", *needed)

    def copies(self, *needed: str) -> DataFrame:
        return self.latest("raw_inventory", "inventory_id", *needed)

    def films(self, *needed: str) -> DataFrame:
        return self.latest("raw_film", "film_id", *needed)

    def customers(self, *needed: str) -> DataFrame:
        return self.latest("raw_customer", "customer_id", *needed)

    def staff(self, *needed: str) -> DataFrame:
        return self.latest("raw_staff", "staff_id", *needed)

    def actors(self, *needed: str) -> DataFrame:
        return self.latest("raw_actor", "actor_id", *needed)

    def payments(self) -> DataFrame:
        """One row per payment_id (its repeats are exact copies)."""
        df = self.raw("raw_payment").drop("src_file")
        return first_batch_row(df, ["payment_id"]).select(*feed_columns("raw_payment"))

    def cast(self) -> DataFrame:
        """Distinct (film_id, actor_id) pairs of any batch."""
        return self.raw("raw_film_actor").select("film_id", "actor_id").distinct()

    def film_categories(self) -> DataFrame:
        """Distinct (film_id, category_id) pairs of any batch."""
        return self.raw("raw_film_category").select("film_id", "category_id").distinct()

    def category_names(self) -> DataFrame:
        codes = self.raw("raw_codes").where(F.col("feed") == "category").drop("src_file")
        latest = latest_batch_row(codes, ["code_id"])
        return latest.select(F.col("code_id").alias("category_id"), F.col("name").alias("category"))

    def rentals_with_copies(self) -> DataFrame:
        """Current rentals with their copy's current film and store (NULL when unknown)."""
        copies = self.copies("inventory_id", "film_id", "store_id")
        return self.rentals().join(copies, "inventory_id", "left")
