import pytest

from tests.compare import duck, duck_rows, spark_rows
from vaultline.plans import analytics, audits
from vaultline.plans import sql as ref_sql

QUERIES = {
    "film_rental_ranking": analytics.film_rental_ranking,
    "store_monthly_revenue": analytics.store_monthly_revenue,
    "customer_lifetime_value": analytics.customer_lifetime_value,
    "never_rented_copies": analytics.never_rented_copies,
    "late_arrival_report": analytics.late_arrival_report,
    "foreign_key_audit": audits.foreign_key_audit,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_reference_sql(spark, sf001, con, name):
    df = QUERIES[name](spark, sf001)
    want = duck_rows(con, ref_sql.load(name), columns=df.columns)
    got = spark_rows(df)
    assert len(got) == len(want)
    assert got == want
