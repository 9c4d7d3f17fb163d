import datetime as dt

from vaultline.plans.marts import most_rented_movies_mart, subscribed_unsubscribed_mart, vip_clients_mart

DAY = dt.datetime(2024, 3, 5, 12)


def vault(spark):
    """A small vault made up for the test: two films, three copies, three customers."""
    tables = {
        "link_film": ("film_key string, film string", [("f1", "ONE"), ("f2", "TWO")]),
        "link_film__category": ("film_key string, category_key string", [("f1", "c1"), ("f1", "c2")]),
        "hub_category": ("category_key string, category string", [("c1", "Action"), ("c2", None)]),
        "link_inventory": ("inventory_key string, film_key string", [("i1", "f1"), ("i2", "f2")]),
        "sat_inventory": ("inventory_key string, store_key string, start_date timestamp",
                          [("i1", "s1", DAY), ("i1", "s2", DAY + dt.timedelta(1)), ("i2", "s1", DAY)]),
        "hub_store": ("store_key string, store_id long", [("s1", 1), ("s2", 2)]),
        "sat_store": ("store_key string, manager_staff_key string, start_date timestamp", [("s1", "p1", DAY), ("s2", "p2", DAY)]),
        "hub_staff": ("staff_key string, first_name string, last_name string", [("p1", "Ana", "A"), ("p2", "Bo", "B")]),
        "link_rental": ("rental_key string, rental_date timestamp, inventory_key string, staff_key string",
                        [("r1", DAY, "i1", "p1"), ("r2", DAY, "i2", "p2"), ("r3", DAY, None, "p1")]),
        "link_payment": ("customer_key string, rental_key string, amount double",
                         [("k1", "r1", 5.0), ("k1", "r1", -1.5), ("k2", "r1", 2.0), ("k1", None, 9.0)]),
        "link_customer": ("customer_key string, first_name string, last_name string",
                          [("k1", "Cy", "C"), ("k2", "Di", "D"), ("k3", "Ed", "E"), ("k4", "Flo", "F")]),
        "sat_customer": ("customer_key string, email string, address_key string, active int, start_date timestamp",
                         [("k1", "old", "a1", 1, DAY), ("k1", "new", "a1", 0, DAY + dt.timedelta(1)), ("k2", None, None, 1, DAY),
                          ("k3", None, None, 2, DAY), ("k4", None, None, None, DAY)]),
        "link_address": ("address_key string, address string, address2 string, postal_code int, city_key string",
                         [("a1", "Street 1", None, 123, "t1")]),
        "hub_city": ("city_key string, city string", [("t1", "Town")]),
        "link_country__city": ("city_key string, country_key string", [("t1", "n1")]),
        "hub_country": ("country_key string, country string", [("n1", "Land")]),
    }
    return lambda name: spark.createDataFrame(tables[name][1], tables[name][0])


def test_rentals_have_a_row_per_category(spark):
    rows = most_rented_movies_mart(vault(spark), load_ts=DAY).collect()
    got = sorted(((r.category, r.film, r.staff_first_name, r.store_id, r.manager_first_name) for r in rows), key=str)
    assert got == sorted([("Action", "ONE", "Ana", 2, "Bo"), (None, "ONE", "Ana", 2, "Bo"), (None, "TWO", "Bo", 1, "Ana"),
                          (None, None, "Ana", None, None)], key=str)


def test_spend_counts_refunds_and_belongs_to_the_payer(spark):
    rows = vip_clients_mart(vault(spark), load_ts=DAY).collect()
    assert [(r.first_name, r.amount_per_month, r.email, r.country, r.postal_code) for r in rows] == [
        ("Cy", 3.5, "new", "Land", 123), ("Di", 2.0, None, None, None)]


def test_only_an_active_flag_of_one_counts(spark):
    got = {r.first_name: r.active for r in subscribed_unsubscribed_mart(vault(spark), load_ts=DAY).collect()}
    assert [bool(got[n]) for n in ("Cy", "Di", "Ed", "Flo")] == [False, True, False, False]
