import datetime as dt

from vaultline.plans.analytics import payment_reconciliation
from vaultline.sources.feeds import feed_schema


def test_reconciliation_names_each_fault_and_reads_only_its_columns(spark, tmp_dir):
    """Rentals and payments made up for the test."""
    day = dt.date(2024, 3, 1)
    at = dt.datetime(2024, 3, 1, 10)
    renters = {1: 7, 2: 7, 3: 8, 4: 9, 5: None}
    rentals = [(i, at, 1, renter, None, 2, day, "rental.csv") for i, renter in renters.items()]
    payments = [(11, 7, 2, 1, 2.5, at), (12, 7, 2, 2, 1.1, at), (13, 7, 2, 2, 2.2, at), (14, 5, 2, 3, 4.0, at),
                (15, 7, 2, 99, 5.0, at), (16, 7, 2, None, 6.0, at), (17, 7, 2, 5, 7.0, at), (11, 7, 2, 1, 2.5, at)]
    spark.createDataFrame(rentals, feed_schema("raw_rental")).write.parquet(f"{tmp_dir}/raw_rental.parquet")
    (spark.createDataFrame([(*p, day, "payment.csv") for p in payments], feed_schema("raw_payment"))
     .write.parquet(f"{tmp_dir}/raw_payment.parquet"))
    found = payment_reconciliation(spark, tmp_dir)
    assert sorted((r.kind, r.id, r.amount) for r in found.collect()) == [
        ("multiple_payments", 2, 3.3), ("orphan_payment", 15, 5.0), ("orphan_payment", 16, 6.0),
        ("orphan_payment", 17, 7.0), ("payer_differs", 14, 4.0), ("unpaid_rental", 4, None)]
    assert "return_date" not in found._jdf.queryExecution().sparkPlan().toString()
