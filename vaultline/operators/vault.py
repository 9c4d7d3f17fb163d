"""The three incremental vault loaders, as set-based DataFrame functions.

Each loader takes the staged rows of one or more daily batches plus the rows
already stored, and returns exactly the rows to append.  Loading many
batches in one call gives the same table as loading them one at a time in
date order, so a backfill and a daily load share one plan:

* insert-only tables (hubs and links): a key gets one row, from the first
  batch holding it; within that batch the smallest source row wins;
* satellites: per key and batch one row counts, and a version is appended
  when its tracked values differ from the key's latest version.

Failures are raised inside the plan with ``raise_error`` so that a bad batch
fails the write job and nothing of it is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.functions.hashing import fingerprint_sql
from vaultline.operators.dedup import first_batch_row, smallest_row
from vaultline.plans.model import InsertOnly, Satellite


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """The declared columns in order and in their declared types; a column that ``df`` lacks is NULL."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    return df.selectExpr(*[f"cast({f'`{f.name}`' if f.name in present else 'null'} as {f.dataType.simpleString()}) as `{f.name}`"
                           for f in schema.fields])


def _own_key(decl: InsertOnly | Satellite) -> str:
    """The key column as SQL text; a NULL own key fails the load."""
    if not decl.fail_on_null_key:
        return f"{decl.key.sql} as {decl.key.name}"
    null = " or ".join(f"{c} is null" for c in decl.match)
    message = f"concat('{decl.name}: NULL own key in batch ', coalesce(src_file, '?'))"
    return f"if({null}, raise_error({message}), {decl.key.sql}) as {decl.key.name}"


def _past_stored(staged: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Every staged row with the stored rows of its key, or with NULLs if there are none.

    The stored rows are only read past the staged ones, which are held in memory by bucket.  They are never sorted,
    gathered or moved, so a load needs memory for its own batches, however much is stored.
    """
    return staged.hint("shuffle_hash").join(stored, key, "left")


def insert_only_delta(decl: InsertOnly, batches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Rows to append to a hub or link from one or more batches of its feed."""
    src = decl.source(batches)
    if decl.skip_null_match:
        src = src.where(" and ".join(f"{c} is not null" for c in decl.match))
    staged = first_batch_row(src, decl.match, order=decl.order).selectExpr(
        _own_key(decl), *[f"{a.sql} as {a.name}" for a in decl.payload],
        "src_file as rec_src", "to_timestamp(ingest_date) as load_date")
    if stored is not None:
        held = stored.select(decl.match_key, F.lit(True).alias("_held"))
        staged = _past_stored(staged, held, decl.match_key).where("_held is null")
    return conform(staged, decl.schema)


def _batch_rows(decl: Satellite, batches: DataFrame) -> DataFrame:
    """The row that counts of each key and batch, with the tracked values as compared."""
    src = decl.source(batches)
    key = [*decl.match, "ingest_date"]
    if decl.order:
        src = smallest_row(src.select(*key, *decl.order, "src_file"), key, order=decl.order)
    per_batch = src.selectExpr(*key, "src_file", *[f"{a.compared_sql} as {a.name}" for a in decl.tracked])
    if not decl.order:
        per_batch = smallest_row(per_batch, key, order=[a.name for a in decl.tracked])
    return per_batch


def _changed_rows(decl: Satellite, rows: DataFrame) -> DataFrame:
    """The rows whose tracked values differ from those of the key's batch before.

    They are compared as they came: hashes would make most rows several times as wide on their way to the others of a key.
    """
    by_key = Window.partitionBy(*decl.match).orderBy("ingest_date")
    before = {f"_before_{c}": F.lag(c).over(by_key) for c in ("ingest_date", *[a.name for a in decl.tracked])}
    changed = " or ".join(f"not {a.name} <=> _before_{a.name}" for a in decl.tracked)
    return rows.withColumns(before).where(f"_before_ingest_date is null or {changed}").select(*rows.columns)


def _as_versions(decl: Satellite, rows: DataFrame) -> DataFrame:
    """Candidate versions: the rows with key and fingerprint."""
    return rows.selectExpr(
        _own_key(decl), *[a.name for a in decl.tracked],
        fingerprint_sql([(a.name, "string" if a.money else a.dtype) for a in decl.tracked]) + " as hash_diff",
        "src_file as rec_src", "to_timestamp(ingest_date) as start_date")


def satellite_delta(decl: Satellite, batches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Version rows to append to a satellite (stored without end_date)."""
    key, rows = decl.key.name, _batch_rows(decl, batches)
    if stored is None:
        return conform(_as_versions(decl, _changed_rows(decl, rows)), decl.version_schema)
    cand = _as_versions(decl, rows)
    by_key = Window.partitionBy(key).orderBy("start_date")
    versions = stored.selectExpr(key, "start_date as _start", "hash_diff as _hash")
    rest = [c for c in cand.columns if c not in (key, "start_date")]
    known = (_past_stored(cand, versions, key).groupBy(key, "start_date")
             .agg(F.expr(f"any_value(struct({', '.join(rest)}))").alias("_c"), F.expr("max(struct(_start, _hash))").alias("_l"))
             .selectExpr(key, "start_date", *[f"_c.{c} as {c}" for c in rest], "_l._start as _last_start", "_l._hash as _last_hash"))
    message = f"concat('{decl.name}: batch ', rec_src, ' is older than the key\\'s latest version')"
    fresh = known.where(f"""case
        when start_date < _last_start or start_date = _last_start and hash_diff != _last_hash then raise_error({message})
        else not start_date <=> _last_start end""")
    prev = F.coalesce(F.lag("hash_diff").over(by_key), F.col("_last_hash"))
    out = fresh.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
    return conform(out, decl.version_schema)


def satellite_history(decl: Satellite, versions: DataFrame) -> DataFrame:
    """The satellite with validity intervals: end_date is the key's next start_date."""
    by_key = Window.partitionBy(decl.key.name).orderBy("start_date")
    out = versions.withColumn("end_date", F.lead("start_date").over(by_key))
    return conform(out, decl.schema)


def current_versions(decl: Satellite, versions: DataFrame) -> DataFrame:
    """Each key's open version (largest start_date), by a partial-aggregating max."""
    key = decl.key.name
    rest = [c for c in versions.columns if c not in (key, "start_date", "end_date")]
    latest = versions.groupBy(key).agg(F.expr(f"max(struct(start_date, {', '.join(rest)}))").alias("_v"))
    return latest.selectExpr(key, *[f"_v.{c} as {c}" for c in (*rest, "start_date")])
