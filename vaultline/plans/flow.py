"""Reports on how rentals flow: customers' visits, empty shelves, and finding films by word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.scalars import MONEY
from vaultline.operators.dedup import first_batch_row
from vaultline.plans.current import END_OF_DATA, Current


def customer_visit_revenue(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Rentals, payments and revenue per visit; a visit ends when the next rental is ``gap_minutes`` or more later.

    Payments are summed per rental before the join, so a rental counts once however often it was paid for.
    """
    cur = Current(spark, root)
    rentals = first_batch_row(cur.raw("raw_rental").select("rental_id", "rental_date", "inventory_id", "customer_id",
                                                           "ingest_date"), ["rental_id"])
    paid = (cur.payments().where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast(MONEY)).alias("amount")))
    # A session window still takes a row that comes exactly at its end.
    visit = F.session_window("rental_date", f"{gap_minutes * 60_000_000 - 1} microseconds")
    return (rentals.join(paid, "rental_id", "left").groupBy("customer_id", visit.alias("visit"))
            .agg(F.min("rental_date").alias("visit_start"), F.max("rental_date").alias("visit_end"),
                 F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("payments"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
            .drop("visit"))


def _copy_periods(rentals: DataFrame) -> DataFrame:
    """Each copy's unbroken periods out of the store; rentals that overlap or touch make one."""
    before = Window.partitionBy("inventory_id").orderBy("out_from", "out_until").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("inventory_id").orderBy("out_from", "out_until").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("out_from") > F.max("out_until").over(before), F.lit(True))
    return (rentals.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(until_now))
            .groupBy("inventory_id", "period").agg(F.min("out_from").alias("out_from"), F.max("out_until").alias("out_until")))


def film_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which every copy of a film in a store was out.

    Copies leaving and coming back are +1 and -1 on the film's shelf; a stockout lasts while the
    running sum equals the number of copies.
    """
    cur = Current(spark, root)
    copies = cur.copies("inventory_id", "film_id", "store_id")
    back = F.coalesce(F.col("return_date"), F.lit(END_OF_DATA).cast("timestamp"))
    out = (cur.rentals("rental_id", "inventory_id", "rental_date", "return_date")
           .select("inventory_id", F.col("rental_date").alias("out_from"), back.alias("out_until"))
           .where(F.col("inventory_id").isNotNull() & (F.col("out_from") < F.col("out_until"))))
    shelf = ["film_id", "store_id"]
    moves = (_copy_periods(out).join(copies, "inventory_id")
             .select(*shelf, F.explode(F.array(F.struct(F.col("out_from").alias("at"), F.lit(1).alias("change")),
                                               F.struct(F.col("out_until").alias("at"), F.lit(-1).alias("change")))).alias("m"))
             .groupBy(*shelf, F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change")).where("change != 0"))
    in_time = Window.partitionBy(*shelf).orderBy("at")
    levels = moves.select(*shelf, F.sum("change").over(in_time).alias("copies"), F.col("at").alias("out_from"),
                          F.lead("at").over(in_time).alias("out_until"))
    stock = copies.groupBy(*shelf).agg(F.count(F.lit(1)).alias("copies"))
    return levels.join(stock, [*shelf, "copies"]).select(*shelf, "copies", "out_from", "out_until")


# An entry of a film's search document: a word in single quotes and its positions, such as 'robot':3,17
SEARCH_ENTRY = r"(?<!\S)'(\S+?)':([0-9]+(?:,[0-9]+)*)(?!\S)"


def film_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the films' search documents with the films and positions that hold it."""
    films = Current(spark, root).films("film_id", "fulltext")
    words, places = (F.regexp_extract_all("fulltext", F.lit(SEARCH_ENTRY), F.lit(i)) for i in (1, 2))
    entries = films.select("film_id", F.explode(F.arrays_zip(words.alias("word"), places.alias("places"))).alias("e"))
    return (entries.select("film_id", F.col("e.word").alias("word"), F.explode(F.split("e.places", ",")).alias("place"))
            .groupBy("word", "film_id").agg(F.array_sort(F.collect_set(F.col("place").cast("int"))).alias("positions")))
