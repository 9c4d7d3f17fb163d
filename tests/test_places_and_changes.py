from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.plans.analytics import customer_change_events
from vaultline.plans.current import Current
from vaultline.plans.documents import customer_change_documents
from vaultline.plans.management import management_chains
from vaultline.plans.revenue import revenue_by_place
from vaultline.plans.vault_tables import RawVault

PLACE = {"total": (), "country": ("country_key",), "city": ("country_key", "city_key"), "store": ("country_key", "city_key", "store_id")}


def test_every_subtotal_is_the_sum_of_its_parts(spark, sf0001):
    vault = RawVault(spark, sf0001)
    rows = revenue_by_place(vault).collect()
    assert len({(r.level, r.all_months, r.country_key, r.city_key, r.store_id, r.month) for r in rows}) == len(rows)
    stores = [r for r in rows if r.level == "store" and not r.all_months]
    assert sum(r.payments for r in stores) == vault("link_payment").count()
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in stores:
        for level, keys in PLACE.items():
            for month in ((False, r.month), (True, None)):
                part = want[level, *month, *[r[k] for k in keys]]
                part[0] += r.payments
                part[1] += Decimal(str(r.revenue))
    got = {(r.level, r.all_months, r.month, *[r[k] for k in PLACE[r.level]]): [r.payments, Decimal(str(r.revenue))] for r in rows}
    assert got == want
    assert any(r.month is None for r in stores) and any(r.store_id is None for r in stores)


def test_chains_end_at_a_circle_or_at_the_top(spark):
    """Stores made up for the test: 1 -> 2 -> 3 -> 4 -> 2 is a circle, 5 -> 6 ends, 7 manages itself, 8's manager is unknown."""
    stores = spark.createDataFrame([(i, i * 10) for i in range(1, 10)], "store_id long, manager_staff_id long")
    works = {10: 2, 20: 3, 30: 4, 40: 2, 50: 6, 60: 99, 70: 7, 90: None}
    staff = spark.createDataFrame(list(works.items()), "staff_id long, store_id long")
    got = {r.store_id: (r.chain, r.depth, r.top_store_id) for r in management_chains(stores, staff).collect()}
    assert got == {1: ([1, 2, 3, 4], 1, 2), 2: ([2, 3, 4], 0, 2), 3: ([3, 4, 2], 0, 2), 4: ([4, 2, 3], 0, 2), 5: ([5, 6], 1, 6),
                   6: ([6], 0, 6), 7: ([7], 0, 7), 8: ([8], 0, 8), 9: ([9], 0, 9)}


def test_documents_tell_every_change(spark, sf0001):
    rows = customer_change_documents(spark, sf0001).collect()
    fields, latest = defaultdict(list), defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.ingest_date):
        fields[r.customer_id, r.ingest_date, r.event].append(r.field)
        assert latest[r.customer_id].get(r.field) == r.old_value
        latest[r.customer_id][r.field] = r.new_value
    events = customer_change_events(spark, sf0001).collect()
    assert {(e.customer_id, e.ingest_date, e.event) for e in events} == fields.keys()
    assert all(sorted(e.changed.split(",")) == sorted(fields[e.customer_id, e.ingest_date, e.event]) for e in events if e.changed)
    current = Current(spark, sf0001).customers()
    want = {r.customer_id: r.asDict() for r in current.select(*[F.col(c).cast("string" if c != "customer_id" else "long") for c in current.columns]).collect()}
    assert {i: {"customer_id": i, **v} for i, v in latest.items()} == want
