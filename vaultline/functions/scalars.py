"""Small scalar helpers shared by loads, marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Money at two decimals, exact for sums and comparisons."""
    return _col(c).cast(MONEY)


def month_bucket(c) -> Column:
    """A timestamp's month as 'yyyy-MM' in the session time zone (UTC)."""
    return F.date_format(_col(c), "yyyy-MM")


def active_flag(c) -> Column:
    """1 gives true; anything else, NULL included, gives false."""
    return F.coalesce(_col(c) == 1, F.lit(False))


def batch_load_time(c="ingest_date") -> Column:
    """A batch's load time: its date at 00:00 UTC."""
    return F.to_timestamp(_col(c))


def feed_of(c="src_file") -> Column:
    """Feed name of a landing file: the text before the trailing _YYYYMMDD.csv."""
    return F.regexp_extract(_col(c), r"^(.*)_\d{8}\.csv$", 1)
