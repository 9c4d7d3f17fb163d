"""Customer changes as JSON documents for systems outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators.dedup import per_batch_smallest
from vaultline.session import run_dir
from vaultline.sources.feeds import feed_columns, read_raw

DOCUMENT = ("customer_id long, ingest_date date, event string, "
            "changes array<struct<field: string, old_value: string, new_value: string>>")


def change_documents(batches: DataFrame) -> DataFrame:
    """One document per customer and batch that brought the customer or changed a column, with old and new values."""
    columns = [c for c in feed_columns("raw_customer") if c != "customer_id"]
    rows = per_batch_smallest(batches.select("customer_id", *columns, "ingest_date"), ["customer_id"], order=columns)
    before = F.lag(F.struct(*columns)).over(Window.partitionBy("customer_id").orderBy("ingest_date"))
    fields = ", ".join(f"if(before is null or not {c} <=> before.{c}, named_struct('field', '{c}', 'old_value', "
                       f"cast(before.{c} as string), 'new_value', cast({c} as string)), null)" for c in columns)
    return (rows.withColumn("before", before)
            .selectExpr("customer_id", "ingest_date", "if(before is null, 'insert', 'update') as event",
                        f"array_compact(array({fields})) as changes").where("size(changes) > 0"))


def customer_change_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents, read them back, and give a row per changed column."""
    path = run_dir(spark, "change-documents")
    change_documents(read_raw(spark, root, "raw_customer")).write.json(path)
    return spark.read.schema(DOCUMENT).json(path).selectExpr("customer_id", "ingest_date", "event", "inline(changes)")
