import datetime as dt
from vaultline.plans.model import VAULT_TABLES
from vaultline.session import daily_batches

DAYS = ["2024-03-01", "2024-03-02", "2024-03-03"]


def counts(spark, wh):
    return {n: spark.table(wh.name(n)).count() for n in VAULT_TABLES}


def test_small_tables_are_read_in_few_tasks(spark, tmp_dir):
    spark.range(1000).repartition(40).write.parquet(f"{tmp_dir}/small")
    partitions = lambda: spark.read.parquet(f"{tmp_dir}/small").rdd.getNumPartitions()
    with daily_batches(spark, compiled=False):
        assert partitions() == 1
    assert partitions() > 1
