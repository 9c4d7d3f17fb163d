"""Declarations of the rental chain's 23 vault tables.

The loaders in ``vaultline.operators.vault`` know nothing about films or
customers; everything specific to the model is stated here.  Keys hash the
source ids (``H(x)`` is the SHA-256 of the id's decimal text); pair keys use
the length-prefixed encoding of ``composite_hash``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import fingerprint_sql, key_sql


@dataclass(frozen=True)
class Attr:
    """One output column: its name, the SQL text that computes it from the feed, its type."""
    name: str
    sql: str
    dtype: str = "string"
    money: bool = False

    @property
    def compared_sql(self) -> str:
        """The value as compared and fingerprinted (money at two decimals)."""
        return f"cast({self.sql} as {'decimal(18, 2)' if self.money else self.dtype})"


def col(name: str, out: str | None = None, dtype: str = "string", money: bool = False) -> Attr:
    return Attr(out or name, name, dtype, money)


def hashed(src: str, out: str) -> Attr:
    return Attr(out, key_sql(src))


def pair_hash(a: str, b: str, out: str) -> Attr:
    return Attr(out, fingerprint_sql([(a, "bigint"), (b, "bigint")]))


def _ddl(attrs) -> str:
    return ", ".join(f"{a.name} {a.dtype}" for a in attrs)


@dataclass(frozen=True)
class InsertOnly:
    """A hub or link: one frozen row per match key, from the first batch holding it."""
    name: str
    kind: str
    feed: str
    match: tuple[str, ...]
    key: Attr
    payload: tuple[Attr, ...]
    code_list: str | None = None
    order: tuple[str, ...] | None = None
    match_key: str | None = None
    fail_on_null_key: bool = True
    skip_null_match: bool = False

    def __post_init__(self):
        if self.match_key is None:
            object.__setattr__(self, "match_key", self.key.name)

    def source(self, batches: DataFrame) -> DataFrame:
        return batches.where(F.col("feed") == self.code_list) if self.code_list else batches

    @property
    def schema(self) -> str:
        return f"{self.key.name} string, {_ddl(self.payload)}, rec_src string, load_date timestamp"


@dataclass(frozen=True)
class Satellite:
    """Versioned attributes of a key; a new version whenever they change.

    Of a key's rows in one batch the smallest counts: by its tracked values as
    stored or, where ``order`` names feed columns, by these.
    """
    name: str
    feed: str
    match: tuple[str, ...]
    key: Attr
    tracked: tuple[Attr, ...]
    order: tuple[str, ...] | None = None
    code_list: str | None = None
    fail_on_null_key: bool = True
    kind: str = "sat"

    def source(self, batches: DataFrame) -> DataFrame:
        return batches.where(F.col("feed") == self.code_list) if self.code_list else batches

    @property
    def version_schema(self) -> str:
        return (f"{self.key.name} string, {_ddl(self.tracked)}, hash_diff string, "
                f"rec_src string, start_date timestamp")

    @property
    def schema(self) -> str:
        return self.version_schema + ", end_date timestamp"


def _code_hub(name: str, code_list: str, payload: tuple[Attr, ...]) -> InsertOnly:
    return InsertOnly(name, "hub", "raw_codes", ("code_id",), hashed("code_id", f"{code_list}_key"),
                      payload, code_list=code_list)


HUBS: tuple[InsertOnly, ...] = (
    _code_hub("hub_language", "language", (col("name", "language"),)),
    _code_hub("hub_category", "category", (col("name", "category"),)),
    _code_hub("hub_country", "country", (col("name", "country"),)),
    _code_hub("hub_city", "city", (col("name", "city"), col("parent_id", "country_id", "bigint"))),
    InsertOnly("hub_actor", "hub", "raw_actor", ("actor_id",), hashed("actor_id", "actor_key"),
               (col("first_name"), col("last_name"))),
    InsertOnly("hub_store", "hub", "raw_store", ("store_id",), hashed("store_id", "store_key"),
               (col("store_id", dtype="bigint"),)),
    InsertOnly("hub_staff", "hub", "raw_staff", ("staff_id",), hashed("staff_id", "staff_key"),
               (col("first_name"), col("last_name"))),
    # Ratings are keyed by their exact text; NULL ratings give no row.
    InsertOnly("hub_rating", "hub", "raw_film", ("rating",), hashed("rating", "rating_key"),
               (col("rating"),), fail_on_null_key=False, skip_null_match=True),
)

LINKS: tuple[InsertOnly, ...] = (
    InsertOnly("link_film", "link", "raw_film", ("film_id",), hashed("film_id", "film_key"),
               (col("title", "film"), col("description"), col("release_year", dtype="int"),
                hashed("language_id", "language_key"), col("length", dtype="int"))),
    InsertOnly("link_film__actor", "link", "raw_film_actor", ("film_id", "actor_id"),
               pair_hash("film_id", "actor_id", "film__actor_key"),
               (hashed("film_id", "film_key"), hashed("actor_id", "actor_key"),
                Attr("hash_diff", "null"))),
    InsertOnly("link_film__category", "link", "raw_film_category", ("film_id", "category_id"),
               pair_hash("film_id", "category_id", "film__category_key"),
               (hashed("film_id", "film_key"), hashed("category_id", "category_key"))),
    InsertOnly("link_address", "link", "raw_address", ("address_id",), hashed("address_id", "address_key"),
               (col("address"), col("address2"), col("district"), hashed("city_id", "city_key"),
                col("postal_code", dtype="int"), col("phone", dtype="bigint"))),
    InsertOnly("link_customer", "link", "raw_customer", ("customer_id",), hashed("customer_id", "customer_key"),
               (col("first_name"), col("last_name"), col("create_date", dtype="date"))),
    InsertOnly("link_inventory", "link", "raw_inventory", ("inventory_id",),
               hashed("inventory_id", "inventory_key"),
               (col("inventory_id", dtype="bigint"), hashed("film_id", "film_key"))),
    InsertOnly("link_rental", "link", "raw_rental", ("rental_id",), hashed("rental_id", "rental_key"),
               (col("rental_date", dtype="timestamp"), hashed("inventory_id", "inventory_key"),
                hashed("customer_id", "customer_key"), hashed("staff_id", "staff_key"))),
    InsertOnly("link_payment", "link", "raw_payment", ("payment_id",), hashed("payment_id", "payment_key"),
               (hashed("customer_id", "customer_key"), hashed("staff_id", "staff_key"),
                hashed("rental_id", "rental_key"), col("amount", dtype="double"))),
    # A city keeps the country of the first batch holding it: the match key is
    # the city, not the pair, so each city counts once in every join.
    InsertOnly("link_country__city", "link", "raw_codes", ("code_id",),
               pair_hash("parent_id", "code_id", "country__city_key"),
               (hashed("parent_id", "country_key"), hashed("code_id", "city_key")),
               code_list="city", order=("parent_id", "name"), match_key="city_key"),
)

SATELLITES: tuple[Satellite, ...] = (
    Satellite("sat_film", "raw_film", ("film_id",), hashed("film_id", "film_key"),
              (col("rental_duration", dtype="int"), col("rental_rate", dtype="double", money=True),
               col("replacement_cost", dtype="double", money=True), hashed("rating", "rating_key"),
               col("special_features"), col("fulltext", "full_text"))),
    Satellite("sat_customer", "raw_customer", ("customer_id",), hashed("customer_id", "customer_key"),
              (hashed("store_id", "store_key"), col("email"), hashed("address_id", "address_key"),
               col("activebool", "active_bool"), col("active", dtype="int")),
              order=("store_id", "first_name", "last_name", "email", "address_id", "activebool", "create_date", "active")),
    Satellite("sat_store", "raw_store", ("store_id",), hashed("store_id", "store_key"),
              (hashed("manager_staff_id", "manager_staff_key"), hashed("address_id", "address_key"))),
    Satellite("sat_staff", "raw_staff", ("staff_id",), hashed("staff_id", "staff_key"),
              (hashed("address_id", "address_key"), col("email"), hashed("store_id", "store_key"),
               col("active"), col("username"), col("password"), col("picture"))),
    Satellite("sat_inventory", "raw_inventory", ("inventory_id",), hashed("inventory_id", "inventory_key"),
              (hashed("store_id", "store_key"),)),
    Satellite("sat_rental", "raw_rental", ("rental_id",), hashed("rental_id", "rental_key"),
              (col("return_date", dtype="timestamp"),)),
)

VAULT_TABLES = {t.name: t for t in (*HUBS, *LINKS, *SATELLITES)}
