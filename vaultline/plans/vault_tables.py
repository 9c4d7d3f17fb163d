"""Build each vault table from all daily batches of its feed.

Every function takes ``(spark, root)``, where ``root`` holds the raw feed
tables, and returns the table as it stands after loading every batch in date
order into an empty table.  Because the loaders are set-based, this is one
Spark job per table instead of one per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators.vault import insert_only_delta, satellite_delta, satellite_history
from vaultline.plans.model import VAULT_TABLES, InsertOnly
from vaultline.sources.feeds import read_raw


def build_vault_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    decl = VAULT_TABLES[name]
    raw = read_raw(spark, root, decl.feed)
    if isinstance(decl, InsertOnly):
        return insert_only_delta(decl, raw)
    return satellite_history(decl, satellite_delta(decl, raw))


class RawVault:
    """Vault tables derived on the fly from raw feeds, for marts and reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            decl = VAULT_TABLES[name]
            raw = read_raw(self.spark, self.root, decl.feed)
            if isinstance(decl, InsertOnly):
                self._cache[name] = insert_only_delta(decl, raw)
            else:
                self._cache[name] = satellite_delta(decl, raw)
        return self._cache[name]


def hub_language(spark, root): return build_vault_table(spark, root, "hub_language")
def hub_category(spark, root): return build_vault_table(spark, root, "hub_category")
def hub_country(spark, root): return build_vault_table(spark, root, "hub_country")
def hub_city(spark, root): return build_vault_table(spark, root, "hub_city")
def hub_actor(spark, root): return build_vault_table(spark, root, "hub_actor")
def hub_store(spark, root): return build_vault_table(spark, root, "hub_store")
def hub_staff(spark, root): return build_vault_table(spark, root, "hub_staff")
def hub_rating(spark, root): return build_vault_table(spark, root, "hub_rating")
def link_film(spark, root): return build_vault_table(spark, root, "link_film")
def link_film__actor(spark, root): return build_vault_table(spark, root, "link_film__actor")
def link_film__category(spark, root): return build_vault_table(spark, root, "link_film__category")
def link_address(spark, root): return build_vault_table(spark, root, "link_address")
def link_customer(spark, root): return build_vault_table(spark, root, "link_customer")
def link_inventory(spark, root): return build_vault_table(spark, root, "link_inventory")
def link_rental(spark, root): return build_vault_table(spark, root, "link_rental")
def link_payment(spark, root): return build_vault_table(spark, root, "link_payment")
def link_country__city(spark, root): return build_vault_table(spark, root, "link_country__city")
def sat_film(spark, root): return build_vault_table(spark, root, "sat_film")
def sat_customer(spark, root): return build_vault_table(spark, root, "sat_customer")
def sat_store(spark, root): return build_vault_table(spark, root, "sat_store")
def sat_staff(spark, root): return build_vault_table(spark, root, "sat_staff")
def sat_inventory(spark, root): return build_vault_table(spark, root, "sat_inventory")
def sat_rental(spark, root): return build_vault_table(spark, root, "sat_rental")
