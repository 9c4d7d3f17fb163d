"""Reporting marts built from the vault.

Each builder takes ``vault``, a callable from a vault table name to its
DataFrame (satellites as their version rows), so the same code runs on stored
tables in the daily run and on tables derived from raw feeds in reports.
``load_ts`` stamps the rows; by default it is the run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.scalars import active_flag, month_bucket
from vaultline.operators.vault import current_versions
from vaultline.plans.model import VAULT_TABLES

Vault = Callable[[str], DataFrame]

def _stamp(load_ts) -> Column:
    return F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")


def _current(vault: Vault, name: str) -> DataFrame:
    return current_versions(VAULT_TABLES[name], vault(name))


def _copy_dimension(vault: Vault) -> DataFrame:
    """One row per copy: its film, today's store and today's store manager."""
    inv = vault("link_inventory").select("inventory_key", "film_key")
    film = vault("link_film").select("film_key", "film")
    at_store = _current(vault, "sat_inventory").select("inventory_key", "store_key")
    store = vault("hub_store").select("store_key", "store_id")
    manager = _current(vault, "sat_store").select("store_key", "manager_staff_key")
    staff = vault("hub_staff").selectExpr("staff_key as manager_staff_key", "first_name as manager_first_name",
                                          "last_name as manager_last_name")
    return (inv.join(film, "film_key", "left")
            .join(at_store, "inventory_key", "left")
            .join(store, "store_key", "left")
            .join(manager, "store_key", "left")
            .join(staff, "manager_staff_key", "left")
            .select("inventory_key", "film_key", "film", "store_id", "manager_first_name", "manager_last_name"))


MOVIES_COLUMNS = ["category", "film", "rental_date", "staff_first_name", "staff_last_name", "store_id",
                  "manager_first_name", "manager_last_name"]


def most_rented_movies_mart(vault: Vault, load_ts=None) -> DataFrame:
    """Each rental once per category of its film (one row with NULLs if none).

    Categories join the copies, so rentals are joined once, by copy, and never
    by film, where a popular title would gather them.
    """
    categories = (vault("link_film__category").select("film_key", "category_key")
                  .join(vault("hub_category").select("category_key", "category"), "category_key", "left")
                  .select("film_key", "category"))
    copies = _copy_dimension(vault).join(categories, "film_key", "left")
    clerk = vault("hub_staff").selectExpr("staff_key", "first_name as staff_first_name", "last_name as staff_last_name")
    out = (vault("link_rental").select("rental_date", "inventory_key", "staff_key")
           .join(copies, "inventory_key", "left").join(clerk, "staff_key", "left"))
    return out.select(*MOVIES_COLUMNS, _stamp(load_ts).alias("load_date"))


VIP_COLUMNS = ["first_name", "last_name", "amount_per_month", "date", "email", "country", "city", "address",
               "address2", "postal_code", "load_date"]
VIP_GROUP = ["first_name", "last_name", "email", "country", "city", "address", "address2", "postal_code", "date"]


def vip_clients_mart(vault: Vault, load_ts=None, ordered: bool = True) -> DataFrame:
    """Total paid per customer and rental month, with current contact details.

    Spend is summed per customer key and month first (a partial aggregate,
    so a customer with a huge share of payments is combined map-side), then
    enriched and regrouped by the descriptive columns.
    """
    pay = vault("link_payment").selectExpr("customer_key", "rental_key", "cast(amount as decimal(18, 2)) as amount")
    rent = vault("link_rental").select("rental_key", month_bucket("rental_date").alias("date"))
    spend = (pay.join(rent, "rental_key", "inner")
             .groupBy("customer_key", "date").agg(F.sum("amount").alias("amount")))
    customers = vault("link_customer").select("customer_key", "first_name", "last_name")
    contact = (_current(vault, "sat_customer").select("customer_key", "email", "address_key")
               .join(vault("link_address").select("address_key", "address", "address2", "postal_code", "city_key"),
                     "address_key", "left")
               .join(vault("hub_city").select("city_key", "city"), "city_key", "left")
               .join(vault("link_country__city").select("city_key", "country_key"), "city_key", "left")
               .join(vault("hub_country").select("country_key", "country"), "country_key", "left")
               .select("customer_key", "email", "country", "city", "address", "address2", "postal_code"))
    per_customer = customers.join(spend, "customer_key", "inner").join(contact, "customer_key", "left")
    out = (per_customer.groupBy(*VIP_GROUP).agg(F.sum("amount").alias("amount"))
           .withColumn("amount_per_month", F.col("amount").cast("double"))
           .withColumn("load_date", _stamp(load_ts))
           .select(*VIP_COLUMNS))
    if ordered:
        out = out.orderBy(F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first(),
                          F.col("date").asc_nulls_first())
    return out


def subscribed_unsubscribed_mart(vault: Vault, load_ts=None) -> DataFrame:
    """Each customer's name and whether the current record says active (active = 1)."""
    status = _current(vault, "sat_customer").select("customer_key", "active")
    return (vault("link_customer").select("customer_key", "first_name", "last_name")
            .join(status, "customer_key", "left")
            .select("first_name", "last_name", active_flag("active").alias("active"),
                    _stamp(load_ts).alias("load_date")))


MARTS = {
    "most_rented_movies": most_rented_movies_mart,
    "vip_clients": vip_clients_mart,
    "subscribed_unsubscribed_clients": subscribed_unsubscribed_mart,
}
