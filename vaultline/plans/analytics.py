"""Reports over the rental chain's current and historical state.

Each function takes ``(spark, root)`` with ``root`` holding the raw feeds and
returns a DataFrame.  Aggregations run before joins wherever the result
allows, so per-customer or per-film hot spots are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.scalars import MONEY, month_bucket
from vaultline.operators.ranking import global_dense_rank, global_ntile
from vaultline.plans.current import END_OF_DATA, FIRST_DAY, LAST_DAY, Current
from vaultline.session import run_dir


def _end() -> F.Column:
    return F.lit(END_OF_DATA).cast("timestamp")


def film_rental_counts(cur: Current) -> DataFrame:
    """Rentals per film over copies whose film is known (NULL or unknown copies skipped)."""
    per_copy = (cur.rentals().where(F.col("inventory_id").isNotNull())
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals")))
    copies = cur.copies("inventory_id", "film_id")
    return (per_copy.join(copies, "inventory_id", "inner")
            .groupBy("film_id").agg(F.sum("rentals").cast("bigint").alias("rentals")))


def film_rental_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Films by how often they were rented, dense-ranked (1 = most)."""
    cur = Current(spark, root)
    counts = film_rental_counts(cur).join(cur.films("film_id", "title"), "film_id", "left")
    ranked = global_dense_rank(counts, "rentals", descending=True, name="rank")
    return ranked.select("film_id", "title", "rentals", "rank")


def top_films_per_category(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most rented films of each category, ties at the edge kept (rank() <= top).

    The ``rank() <= top`` filter plans as a per-partition group limit before
    the shuffle, so only a category's leading films move between tasks.
    """
    cur = Current(spark, root)
    counts = film_rental_counts(cur).join(cur.film_categories(), "film_id", "inner")
    w = Window.partitionBy("category_id").orderBy(F.col("rentals").desc())
    ranked = counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return (ranked.join(cur.category_names(), "category_id", "left")
            .select("category_id", "category", "film_id", "rentals", F.col("rank").cast("int")))


def store_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments per current store of the rented copy and payment month."""
    cur = Current(spark, root)
    pay = cur.payments().select("rental_id", F.col("amount").cast(MONEY).alias("amount"),
                                month_bucket("payment_date").alias("month"))
    # Sum per rental and month first: payments per rental collapse before the joins.
    per_rental = pay.groupBy("rental_id", "month").agg(F.sum("amount").alias("amount"),
                                                       F.count(F.lit(1)).alias("payments"))
    stores = cur.rentals_with_copies().select("rental_id", "store_id")
    out = (per_rental.join(stores, "rental_id", "left")
           .groupBy("store_id", "month")
           .agg(F.sum("amount").cast("double").alias("revenue"), F.sum("payments").cast("bigint").alias("payments")))
    return out.select("store_id", "month", "revenue", "payments")


def staff_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals handled and payments taken per clerk and month, with the clerk's name."""
    cur = Current(spark, root)
    rentals = (cur.rentals().groupBy("staff_id", month_bucket("rental_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("rentals")))
    payments = (cur.payments().groupBy("staff_id", month_bucket("payment_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast(MONEY)).alias("amount")))
    names = cur.staff("staff_id", "first_name", "last_name")
    both = rentals.join(payments, ["staff_id", "month"], "full_outer")
    return (both.join(names, "staff_id", "left")
            .select("staff_id", "month", "first_name", "last_name",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("amount", F.lit(0).cast(MONEY)).cast("double").alias("amount")))


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals kept past their film's allowed days, as of the end of the data."""
    cur = Current(spark, root)
    films = cur.films("film_id", "rental_duration")
    r = (cur.rentals().join(cur.copies("inventory_id", "film_id"), "inventory_id", "inner")
         .join(films, "film_id", "inner"))
    due = F.col("rental_date") + F.make_interval(days=F.col("rental_duration"))
    until = F.coalesce(F.col("return_date"), _end())
    late_s = F.unix_micros(until) - F.unix_micros(F.col("due"))
    return (r.withColumn("due", due)
            .where(until > F.col("due"))
            .select("rental_id", "customer_id", "film_id", "due",
                    F.col("return_date").isNotNull().alias("returned"),
                    F.floor(late_s / F.lit(86_400_000_000)).cast("int").alias("days_late")))


def _per_batch_states(df: DataFrame, key: str, end_day: str) -> DataFrame:
    """Per key and batch the smallest row, valid from its batch day to the key's next batch day."""
    from vaultline.operators.dedup import per_batch_smallest
    cols = [c for c in df.columns if c not in (key, "ingest_date", "src_file")]
    states = per_batch_smallest(df.drop("src_file"), [key], order=cols)
    w = Window.partitionBy(key).orderBy("ingest_date")
    return (states.withColumn("_from", F.col("ingest_date"))
            .withColumn("_to", F.coalesce(F.lead("ingest_date").over(w), F.lit(end_day).cast("date"))))


def open_rentals_at_day_end(spark: SparkSession, root: str, first_day: str = FIRST_DAY,
                            last_day: str = LAST_DAY) -> DataFrame:
    """Copies out on rental at the end of each day, per store.

    Each rental state (valid between its batch and the rental's next batch) is
    out on a range of days; intersected with the copy's store versions, the
    ranges become +1/-1 events per store and day, summed in day order.
    Nothing multiplies rentals by days.
    """
    cur = Current(spark, root)
    import datetime as dt
    end_day = (dt.date.fromisoformat(last_day) + dt.timedelta(days=1)).isoformat()
    stop = F.lit(end_day).cast("date")
    r = _per_batch_states(cur.raw("raw_rental"), "rental_id", end_day)
    lo = F.greatest(F.col("_from"), F.to_date("rental_date"), F.lit(first_day).cast("date"))
    hi = F.least(F.col("_to"), F.coalesce(F.to_date("return_date"), stop), stop)
    out = (r.select("inventory_id", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi")))
    c = _per_batch_states(cur.raw("raw_inventory"), "inventory_id", end_day).select(
        "inventory_id", "store_id", F.col("_from").alias("c_from"), F.col("_to").alias("c_to"))
    covered = (out.join(c, "inventory_id", "inner")
               .select("store_id", F.greatest("lo", "c_from").alias("lo"), F.least("hi", "c_to").alias("hi"))
               .where(F.col("lo") < F.col("hi")))
    first_seen = c.groupBy("inventory_id").agg(F.min("c_from").alias("c_first"))
    uncovered = (out.join(first_seen, "inventory_id", "left")
                 .select(F.lit(None).cast("bigint").alias("store_id"), "lo",
                         F.least("hi", F.coalesce("c_first", "hi")).alias("hi"))
                 .where(F.col("lo") < F.col("hi")))
    segments = covered.unionByName(uncovered)
    events = (segments.select("store_id", F.col("lo").alias("day"), F.lit(1).alias("d"))
              .unionByName(segments.select("store_id", F.col("hi").alias("day"), F.lit(-1).alias("d")))
              .groupBy("store_id", "day").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("store_id").orderBy("day")
    running = (events.withColumn("out_count", F.sum("d").over(w))
               .withColumn("next_day", F.lead("day").over(w)))
    spans = running.where((F.col("out_count") > 0) & F.col("next_day").isNotNull())
    days = spans.select("store_id", "out_count",
                        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"))
    return (days.where(F.col("day") < stop)
            .select("day", "store_id", F.col("out_count").cast("bigint")))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: total paid, payments, rentals and first and last rental dates."""
    cur = Current(spark, root)
    paid = (cur.payments().groupBy("customer_id")
            .agg(F.sum(F.col("amount").cast(MONEY)).alias("total"), F.count(F.lit(1)).alias("payments")))
    rented = (cur.rentals().groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
                   F.max("rental_date").alias("last_rental")))
    both = paid.join(rented, "customer_id", "full_outer")
    return both.select("customer_id",
                       F.coalesce("total", F.lit(0).cast(MONEY)).cast("double").alias("total"),
                       F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                       F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                       "first_rental", "last_rental")


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort of first-rental month: customers active in each later month."""
    cur = Current(spark, root)
    active = cur.rentals().select("customer_id", month_bucket("rental_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    def m(c):
        return F.to_date(F.concat(F.col(c), F.lit("-01")))

    joined = active.join(cohorts, "customer_id")
    since = (F.year(m("month")) * 12 + F.month(m("month")) - F.year(m("cohort")) * 12 - F.month(m("cohort")))
    counts = (joined.groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort")
            .select("cohort", F.col("months_since").cast("int"), F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint")))


def actor_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Actors ranked by the rentals of films they appear in."""
    cur = Current(spark, root)
    per_film = film_rental_counts(cur)
    per_actor = (cur.cast().join(per_film, "film_id", "inner")
                 .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("rentals"),
                                          F.count(F.lit(1)).cast("bigint").alias("films")))
    named = per_actor.join(cur.actors("actor_id", "first_name", "last_name"), "actor_id", "left")
    ranked = global_dense_rank(named, "rentals", descending=True, name="rank")
    return ranked.select("actor_id", "first_name", "last_name", "rentals", "films", "rank")


def film_payback(spark: SparkSession, root: str) -> DataFrame:
    """Each film's payment revenue against the replacement cost of its copies."""
    cur = Current(spark, root)
    copies = cur.copies("inventory_id", "film_id")
    pay = (cur.payments().groupBy("rental_id").agg(F.sum(F.col("amount").cast(MONEY)).alias("amount")))
    revenue = (pay.join(cur.rentals("rental_id", "inventory_id"), "rental_id", "inner")
               .join(copies, "inventory_id", "inner")
               .groupBy("film_id").agg(F.sum("amount").alias("revenue")))
    n_copies = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    films = cur.films("film_id", "replacement_cost").select("film_id", F.col("replacement_cost").cast(MONEY).alias("cost"))
    out = films.join(revenue, "film_id", "left").join(n_copies, "film_id", "left")
    rev = F.coalesce("revenue", F.lit(0).cast(MONEY))
    n = F.coalesce("copies", F.lit(0)).cast("bigint")
    stock = (n.cast(MONEY) * F.col("cost")).cast(MONEY)
    return out.select("film_id", rev.cast("double").alias("revenue"), n.alias("copies"),
                      stock.cast("double").alias("stock_cost"), (rev >= stock).alias("paid_back"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and payments that do not reconcile, with the reason."""
    cur = Current(spark, root)
    pays = cur.payments().select("payment_id", "rental_id", "customer_id", "amount")
    rentals = cur.rentals("rental_id", "customer_id").withColumnRenamed("customer_id", "renter_id")
    per_rental = (pays.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast(MONEY)).alias("total")))
    # Each rental and each payment has one fault at most, so one pass over either finds them all.
    of_rentals = rentals.join(per_rental, "rental_id", "left").selectExpr(
        "case when n is null then 'unpaid_rental' when n >= 2 then 'multiple_payments' end as kind",
        "rental_id as id", "cast(total as double) as amount")
    of_payments = pays.join(rentals, "rental_id", "left").selectExpr(
        "case when renter_id is null then 'orphan_payment' when not customer_id <=> renter_id then 'payer_differs' end as kind",
        "payment_id as id", "amount")
    return of_rentals.unionByName(of_payments).where("kind is not null")


def never_rented_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies that no current rental references, with their film and store."""
    cur = Current(spark, root)
    rented = cur.rentals().where(F.col("inventory_id").isNotNull()).select("inventory_id")
    return cur.copies().join(rented, "inventory_id", "left_anti").select("inventory_id", "film_id", "store_id")


def normalise_email(c) -> F.Column:
    """Trim surrounding blanks and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose normalised email is shared with another customer."""
    cur = Current(spark, root)
    emails = cur.customers().select("customer_id", normalise_email(F.col("email")).alias("email_norm")) \
        .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    sizes = emails.groupBy("email_norm").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return emails.join(sizes, "email_norm", "inner").select("email_norm", "customer_id",
                                                             F.col("group_size").cast("bigint"))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per paying customer, scored 1-5 (5 best)."""
    cur = Current(spark, root)
    per = (cur.payments().groupBy("customer_id")
           .agg(F.max("payment_date").alias("last"), F.count(F.lit(1)).alias("frequency"),
                F.sum(F.col("amount").cast(MONEY)).alias("monetary")))
    days = F.floor((F.unix_micros(_end()) - F.unix_micros("last")) / F.lit(86_400_000_000)).cast("int")
    base = per.select("customer_id", days.alias("recency_days"), F.col("frequency").cast("bigint"),
                      F.col("monetary"))
    cid = F.col("customer_id").asc()
    scored = global_ntile(base, 5, [F.col("recency_days").desc(), cid], "r_score")
    scored = global_ntile(scored, 5, [F.col("frequency").asc(), cid], "f_score")
    scored = global_ntile(scored, 5, [F.col("monetary").asc(), cid], "m_score")
    return scored.select("customer_id", "recency_days", "frequency", F.col("monetary").cast("double"),
                         "r_score", "f_score", "m_score")


def rental_store_at_rental_time(spark: SparkSession, root: str) -> DataFrame:
    """Each rental with the store holding its copy when rented, and today's store."""
    cur = Current(spark, root)
    from vaultline.operators.dedup import per_batch_smallest
    inv = cur.raw("raw_inventory").drop("src_file")
    versions = per_batch_smallest(inv, ["inventory_id"], order=["film_id", "store_id"]).select(
        "inventory_id", F.to_timestamp("ingest_date").alias("v_from"), "store_id")
    rentals = cur.rentals("rental_id", "inventory_id", "rental_date")
    # A copy has at most one version per batch, so each rental meets a bounded number of versions.
    j = rentals.join(versions, "inventory_id", "left")
    valid = F.when(F.col("v_from") <= F.col("rental_date"), F.struct("v_from", "store_id"))
    agg = j.groupBy("rental_id", "inventory_id").agg(
        F.max(valid).alias("at"), F.min(F.struct("v_from", "store_id")).alias("first"),
        F.max(F.struct("v_from", "store_id")).alias("now"))
    return agg.select("rental_id", "inventory_id",
                      F.coalesce(F.col("at.store_id"), F.col("first.store_id")).alias("store_at_rental"),
                      F.col("now.store_id").alias("store_now"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their event day rental and payment rows first arrive."""
    cur = Current(spark, root)
    from vaultline.operators.dedup import first_batch_row
    r = first_batch_row(cur.raw("raw_rental").drop("src_file"), ["rental_id"])
    p = first_batch_row(cur.raw("raw_payment").drop("src_file"), ["payment_id"])
    lag_r = r.select(F.lit("rental").alias("feed"),
                     F.datediff("ingest_date", F.to_date("rental_date")).alias("lag_days"))
    lag_p = p.select(F.lit("payment").alias("feed"),
                     F.datediff("ingest_date", F.to_date("payment_date")).alias("lag_days"))
    return (lag_r.unionByName(lag_p).groupBy("feed", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
            .select("feed", F.col("lag_days").cast("int"), F.col("rows").cast("bigint")))


def write_rentals_by_month(rentals: DataFrame, path: str) -> None:
    """Write rentals partitioned by rental month; only the months present are replaced."""
    (rentals.withColumn("month", month_bucket("rental_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def rentals_by_month_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated rental table written by rental month and read back."""
    cur = Current(spark, root)
    path = run_dir(spark, "rentals_by_month")
    write_rentals_by_month(cur.rentals(), path)
    return spark.read.parquet(path).select("rental_id", "rental_date", "inventory_id", "customer_id",
                                           "return_date", "staff_id", "month")


def store_rolling_rentals(spark: SparkSession, root: str, first_day: str = FIRST_DAY,
                          last_day: str = LAST_DAY) -> DataFrame:
    """Each store's daily rentals and their trailing seven-day average."""
    cur = Current(spark, root)
    r = cur.rentals_with_copies().where(F.col("store_id").isNotNull())
    daily = r.groupBy("store_id", F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("rentals"))
    # A calendar per store, generated beside each store row (stores x days, no join).
    calendar = daily.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    full = calendar.join(daily, ["store_id", "day"], "left").withColumn("rentals", F.coalesce("rentals", F.lit(0)))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return full.select("store_id", "day", F.col("rentals").cast("bigint"),
                       F.avg("rentals").over(w).alias("avg_7d"))


def customer_versions(cur: Current, tracked: list[str]) -> DataFrame:
    """Versions of customer attributes: a new one whenever a tracked value changes."""
    from vaultline.operators.dedup import per_batch_smallest
    from vaultline.sources.feeds import feed_columns
    raw = cur.raw("raw_customer").drop("src_file")
    cols = [c for c in feed_columns("raw_customer") if c != "customer_id"]
    per_batch = per_batch_smallest(raw, ["customer_id"], order=cols)
    w = Window.partitionBy("customer_id").orderBy("ingest_date")
    prev = F.lag(F.struct(*tracked)).over(w)
    changed = prev.isNull() | ~prev.eqNullSafe(F.struct(*tracked))
    return (per_batch.withColumn("_changed", changed).where("_changed")
            .withColumn("start_date", F.to_timestamp("ingest_date")).drop("_changed"))


CUSTOMER_TRACKED = ["store_id", "email", "address_id", "activebool", "active"]


def _latest_version(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("customer_id").agg(F.max(F.struct("start_date", *CUSTOMER_TRACKED)).alias("v"))
    return latest.select("customer_id", *[F.col(f"v.{c}").alias(c) for c in CUSTOMER_TRACKED],
                         F.col("v.start_date").alias("start_date"))


def customer_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's attribute values in force after the latest batch, with their start."""
    return _latest_version(customer_versions(Current(spark, root), CUSTOMER_TRACKED))


def customer_state_as_of(spark: SparkSession, root: str, moment: str = "2024-04-01 12:00:00") -> DataFrame:
    """Each customer's attribute values as they stood at ``moment``."""
    versions = customer_versions(Current(spark, root), CUSTOMER_TRACKED)
    return _latest_version(versions.where(F.col("start_date") <= F.lit(moment).cast("timestamp")))


def customer_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates (with the changed columns) from successive customer batches."""
    from vaultline.operators.dedup import per_batch_smallest
    from vaultline.sources.feeds import feed_columns
    cur = Current(spark, root)
    cols = [c for c in feed_columns("raw_customer") if c != "customer_id"]
    per_batch = per_batch_smallest(cur.raw("raw_customer").drop("src_file"), ["customer_id"], order=cols)
    w = Window.partitionBy("customer_id").orderBy("ingest_date")
    with_prev = per_batch.withColumn("_prev", F.lag(F.struct(*cols)).over(w))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in cols]
    changed = F.concat_ws(",", *diffs)
    events = with_prev.select(
        "customer_id", "ingest_date",
        F.when(F.col("_prev").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("event"),
        F.when(F.col("_prev").isNull(), F.lit(None).cast("string")).otherwise(changed).alias("changed"))
    return events.where((F.col("event") == "insert") | (F.col("changed") != ""))


def customer_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups and cancellations from the history of each customer's active flag."""
    from vaultline.operators.dedup import per_batch_smallest
    from vaultline.sources.feeds import feed_columns
    cur = Current(spark, root)
    cols = [c for c in feed_columns("raw_customer") if c != "customer_id"]
    per_batch = per_batch_smallest(cur.raw("raw_customer").drop("src_file"), ["customer_id"], order=cols)
    flag = F.coalesce(F.col("active") == 1, F.lit(False))
    w = Window.partitionBy("customer_id").orderBy("ingest_date")
    f = per_batch.select("customer_id", "ingest_date", flag.alias("flag"))
    prev = F.lag("flag").over(w)
    event = (F.when(prev.isNull(), F.when(F.col("flag"), "signup").otherwise("inactive_at_start"))
             .when(prev & ~F.col("flag"), "cancel")
             .when(~prev & F.col("flag"), "reactivate"))
    return (f.select("customer_id", F.col("ingest_date").alias("event_date"), event.alias("event"))
            .where(F.col("event").isNotNull()))


def customer_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current customer table after merging every batch in date order."""
    from vaultline.operators.upsert import merge_latest
    cur = Current(spark, root)
    return merge_latest(None, cur.raw("raw_customer"), key="customer_id")


def rental_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time between each rental and the customer's previous one (by rental_date, then rental_id)."""
    from vaultline.operators.sequence import with_previous
    rentals = (Current(spark, root).rentals("rental_id", "rental_date", "customer_id")
               .where(F.col("customer_id").isNotNull()).withColumn("day", F.to_date("rental_date")))
    gap = F.unix_micros("rental_date") - F.unix_micros("previous.rental_date")
    return (with_previous(rentals, "customer_id", "day", ["rental_date", "rental_id"])
            .where(F.col("previous").isNotNull())
            .select("customer_id", "rental_id", F.col("previous.rental_id").alias("previous_rental_id"),
                    F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")))
