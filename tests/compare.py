"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

RAW_TABLES = ["raw_codes", "raw_film", "raw_actor", "raw_film_actor", "raw_film_category", "raw_inventory",
              "raw_address", "raw_customer", "raw_staff", "raw_store", "raw_rental", "raw_payment"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    return v


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns=None):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return norm_rows(rows)
