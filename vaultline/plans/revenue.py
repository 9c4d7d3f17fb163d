"""Revenue of all payments by place and month, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.vault import current_versions
from vaultline.plans.marts import Vault
from vaultline.plans.model import VAULT_TABLES
from vaultline.plans.vault_tables import RawVault

PLACES = [["country_key", "country"], ["city_key", "city"], ["store_id"]]


def _stores(vault: Vault) -> DataFrame:
    """Each store with the city and country of its current address."""
    at = current_versions(VAULT_TABLES["sat_store"], vault("sat_store")).select("store_key", "address_key")
    countries = (vault("link_country__city").selectExpr("city_key", "country_key as k")
                 .join(vault("hub_country").select("country_key", "country"), F.col("k") == F.col("country_key")).drop("k"))
    cities = vault("hub_city").select("city_key", "city").join(countries, "city_key", "left")
    addresses = vault("link_address").selectExpr("address_key", "city_key as k").join(cities, F.col("k") == F.col("city_key"), "left").drop("k")
    return vault("hub_store").select("store_key", "store_id").join(at, "store_key", "left").join(addresses, "address_key", "left")


def revenue_by_place(vault: Vault) -> DataFrame:
    """Payments and revenue in total and per country, city and store, each per month and over all months.

    Sums per store and month are taken before places are looked up; all levels then come from one pass over them.
    An unknown place or month is NULL like that of a subtotal; ``level`` and ``all_months`` tell them apart.
    """
    rentals = vault("link_rental").selectExpr("rental_key", "inventory_key", "date_format(rental_date, 'yyyy-MM') as month")
    copies = current_versions(VAULT_TABLES["sat_inventory"], vault("sat_inventory")).select("inventory_key", "store_key")
    sums = (vault("link_payment").selectExpr("rental_key", "cast(amount as decimal(18, 2)) as amount")
            .join(rentals, "rental_key", "left").join(copies, "inventory_key", "left")
            .groupBy("store_key", "month").agg(F.expr("count(*) as n"), F.expr("sum(amount) as amount")))
    places = [sum(PLACES[:depth], []) for depth in range(len(PLACES) + 1)]
    level = F.expr("case when grouping(store_id) = 0 then 'store' when grouping(city_key) = 0 then 'city' "
                   "when grouping(country_key) = 0 then 'country' else 'total' end as level")
    return (sums.join(_stores(vault), "store_key", "left")
            .groupingSets([p + m for p in places for m in ([], ["month"])], *places[-1], "month")
            .agg(level, F.expr("grouping(month) = 1 as all_months"), F.expr("sum(n) as payments"),
                 F.expr("cast(sum(amount) as double) as revenue"))
            .select("level", "all_months", *places[-1], "month", "payments", "revenue"))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_place(RawVault(spark, root))
