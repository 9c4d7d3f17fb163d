"""Hash keys and change fingerprints, computed by Spark's built-in sha2.

* ``hash_key(c)``: SHA-256 (lower-case hex) of one value's text, no trimming
  or case folding; NULL gives NULL.
* ``composite_hash(a, b, ...)`` and ``hash_diff(...)``: SHA-256 of the fields
  written as ``<character count>:<text>`` (``N`` for NULL) joined by ``|``,
  so (1, 11) and (11, 1) differ and a NULL is never confused with text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, DoubleType, FloatType,
                               TimestampNTZType, TimestampType)

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c) -> Column:
    """Lower-case hex SHA-256 of the value's text; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def as_text(c, dtype: DataType | None = None) -> Column:
    """Canonical text of a value: decimal text for numbers, fixed formats for times."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.cast(DecimalType(18, 2)).cast("string")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, TS_FORMAT)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def encode_field(c, dtype: DataType | None = None) -> Column:
    """``<length>:<text>`` or ``N`` for NULL."""
    t = as_text(c, dtype)
    return F.when(t.isNull(), F.lit("N")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t))


def composite_hash(*cols, dtypes: list[DataType | None] | None = None) -> Column:
    """SHA-256 over the encoded fields, in the given order."""
    dtypes = dtypes or [None] * len(cols)
    parts = [encode_field(c, t) for c, t in zip(cols, dtypes)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def hash_diff(*cols, dtypes: list[DataType | None] | None = None) -> Column:
    """Fingerprint of tracked attributes: equal exactly when the values are equal."""
    return composite_hash(*cols, dtypes=dtypes)


def key_sql(expr: str) -> str:
    """``hash_key`` as SQL text."""
    return f"sha2(cast({expr} as string), 256)"


def fingerprint_sql(fields: list[tuple[str, str]]) -> str:
    """``composite_hash`` of (expression, type) pairs as SQL text."""
    texts = {"double": "cast(cast({} as decimal(18, 2)) as string)", "timestamp": f"date_format({{}}, '{TS_FORMAT}')",
             "date": "date_format({}, 'yyyy-MM-dd')"}
    parts = [texts.get(kind, "cast({} as string)").format(expr) for expr, kind in fields]
    encoded = ", ".join(f"if({t} is null, 'N', concat(char_length({t}), ':', {t}))" for t in parts)
    return f"sha2(concat_ws('|', {encoded}), 256)"
