"""Deterministic one-row-per-key reductions.

All of them are a single ``groupBy().agg(min(struct(...)))``: the partial
aggregate runs before the shuffle, so a key that holds a large share of the
rows is reduced on every map task and never gathered into one task.
Struct ordering compares fields left to right with NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``order`` holds column names or other SQL expressions over them."""
    rest = [c for c in df.columns if c not in keys]
    named = [c for c in dict.fromkeys(order) if c in rest]
    fields = [f"`{o}`" if o in named else f"{o} as _o{i}" for i, o in enumerate(dict.fromkeys(order))]
    fields += [f"`{c}`" for c in rest if c not in named]
    return (df.groupBy(*keys).agg(F.expr(f"min(struct({', '.join(fields)}))").alias("_w"))
            .selectExpr(*[f"`{k}`" for k in keys], *[f"_w.`{c}` as `{c}`" for c in rest]))


def smallest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (default: all other columns in order)."""
    rest = [c for c in df.columns if c not in keys]
    cols = list(order) if order is not None else rest
    return _pick(df, keys, list(cols))


def first_batch_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                    batch_col: str = "ingest_date") -> DataFrame:
    """One row per key from the earliest batch holding it; ties go to the smallest row."""
    rest = [c for c in df.columns if c not in keys and c != batch_col]
    cols = list(order) if order is not None else rest
    return _pick(df, keys, [batch_col, *cols])


def latest_batch_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                     batch_col: str = "ingest_date") -> DataFrame:
    """One row per key from the latest batch holding it; ties go to the smallest row."""
    rest = [c for c in df.columns if c not in keys and c != batch_col]
    cols = list(order) if order is not None else rest
    newest_first = f"-unix_date(`{batch_col}`)"
    return _pick(df, keys, [newest_first, *cols])


def per_batch_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                       batch_col: str = "ingest_date") -> DataFrame:
    """One row per key and batch: the smallest row of that batch."""
    return smallest_row(df, [*keys, batch_col], order)
