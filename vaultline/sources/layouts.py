"""Feeds whose files change their layout over time, loaded into one typed table.

Every file says in its header which columns it holds.  They are matched by
name, so their order doesn't matter; a column that a file lacks is NULL, and
one that the table doesn't have is reported with the files that hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.operators.vault import conform
from vaultline.sources.landing import FILE_NAME, READ_TEXT_OPTIONS


def file_headers(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """``file`` and its first line's ``columns``."""
    start = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_block_start").alias("block"))
             .where("block = 0").withColumn("line", F.monotonically_increasing_id()))
    first = start.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return first.select("file", F.split("header", f"\\Q{sep}\\E").alias("columns"))


def read_layouts(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """(rows in the declared ``schema``, unknown columns) of delimited files.

    ``ingest_date`` and ``src_file`` come from the file's name.  Each layout is read once, with all files that share
    it; text that doesn't fit its column's type fails the load.  The unknown columns are ``column_name`` and ``src_file``.
    """
    headers = file_headers(spark, path, sep).withColumn("src_file", F.regexp_extract("file", FILE_NAME, 1))
    known = [f.name for f in schema.fields]
    unknown = headers.select(F.explode(F.array_except("columns", F.array(*map(F.lit, known)))).alias("column_name"), "src_file")
    options = READ_TEXT_OPTIONS | {"sep": sep, "header": "true", "enforceSchema": "false"}
    parts = []
    for layout in headers.groupBy("columns").agg(F.collect_list("file").alias("files")).collect():
        text = StructType()
        for name in layout["columns"]:
            text.add(name, "string")
        name = F.regexp_extract("_metadata.file_path", FILE_NAME, 1)
        rows = (spark.read.options(**options).schema(text).csv(layout["files"])
                .select(*[F.col(f"`{c}`") for c in layout["columns"] if c in known], name.alias("src_file"),
                        F.to_date(F.regexp_extract("_metadata.file_path", FILE_NAME, 2), "yyyyMMdd").alias("ingest_date")))
        parts.append(conform(rows, schema))
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    return rows, unknown


def load_layouts(spark: SparkSession, path: str, table: str, schema: StructType, location: str, sep: str = "|") -> None:
    """Append the files to ``table`` and their unknown columns to ``<table>_unknown_columns``; both are created if absent."""
    rows, unknown = read_layouts(spark, path, schema, sep)
    for name, df in ((table, rows), (f"{table}_unknown_columns", unknown)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({df.schema.toDDL()}) USING parquet LOCATION '{location}/{name}'")
        df.write.insertInto(name)
