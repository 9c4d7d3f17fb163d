"""Typed reading of delimited feed files with quarantine of bad lines.

Files are read as lines, so every line that fails keeps its exact text.  Each
file's header line names its columns (in any order); fields are matched to
the declared schema by name and converted with ``try_`` casts.  A line whose
non-empty field fails its declared type, or that has more or fewer fields than
the header, goes to quarantine with its file
name and text, never to the main output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from vaultline.sources.feeds import feed_schema

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _typed(text: Column, dtype) -> Column:
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_TEXT))
    if isinstance(dtype, DateType):
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return text.try_cast(dtype)


def _once(value: Column) -> Column:
    """``value`` as a column that is computed once per row.

    Spark copies an ordinary column into every filter and column that uses
    it, so parsing a line would be repeated for each of its fields.
    """
    return F.explode(F.array(value))


def scan_feed_csv(spark: SparkSession, path: str, table: str, sep: str = "|",
                  schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the delimited files under ``path``."""
    schema = schema or feed_schema(table)
    names = [f.name for f in schema.fields]
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.col("_metadata.file_path").alias("file"))
    cells = F.split(F.col("line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    # Any order of the names has the same length, so few other lines are split to tell.
    is_header = ((F.length("line") == len(sep.join(names)))
                 & (F.sort_array(cells) == F.array(*[F.lit(n) for n in sorted(names)])))
    headers = lines.where(is_header).groupBy("file").agg(F.first(cells).alias("header"))
    data = lines.where(~is_header & (F.length("line") > 0))
    positional = ", ".join(f"c{i} string" for i in range(len(names))) + ", wrong_length string"
    opts = {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "wrong_length"}
    # One short row per file: broadcast, or all lines of a file would be gathered in one task.
    parsed = (data.join(F.broadcast(headers), "file", "left")
              .select("file", "line", "header", _once(F.from_csv("line", positional, opts)).alias("_f")))
    fields = F.array(*[F.col(f"_f.c{i}") for i in range(len(names))])
    named = parsed.select("file", "line", F.col("_f.wrong_length").isNull().alias("_whole"),
                          _once(F.map_from_arrays("header", fields)).alias("_text"))
    text = {n: F.nullif(F.col("_text")[n], F.lit("")) for n in names}
    typed = F.struct(*[_typed(text[f.name], f.dataType).alias(f.name) for f in schema.fields])
    rows = named.select("file", "line", "_whole", "_text", _once(typed).alias("_row"))
    fits = F.col("_text").isNotNull() & F.col("_whole")
    for n in names:
        fits = fits & (F.col(f"_row.{n}").isNotNull() | text[n].isNull())
    good = rows.where(fits).select("_row.*")
    quarantine = rows.where(~fits).select(F.regexp_extract("file", r"([^/]+)$", 1).alias("file_name"), "file", "line")
    return good, quarantine
