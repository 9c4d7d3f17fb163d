"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors whose cosine is at least ``c`` are at most ``r = sqrt(2 - 2c)``
apart.  Pivots cut the space: each vector's home cell is that of its nearest
pivot.  If ``y`` lives with pivot ``q`` and ``x``, within ``r`` of ``y``, with
pivot ``p``, the triangle inequality gives ``d(x, q) <= d(x, p) + 2r``.  So a
vector is copied to every cell whose pivot is no further than that, and each
cell finds all links of its own vectors without looking at another cell.

Any choice of pivots gives the same links; more of them make smaller cells.
Cells are cut into blocks of bounded size, equal vectors are compared once,
and a block gives counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function
from vaultline.llm.vectors import is_usable, unit
from vaultline.operators.components import connected_components
from vaultline.session import stored

CELL_ROWS = 4096
MAX_PIVOTS = 65_536
HOME_BLOCK = 4096
GUEST_BLOCK = 16_384
STRIP = 512


def _pivots(classes: DataFrame, cell_rows: int) -> dict[tuple, np.ndarray]:
    """Pivots per label and dimension, about one for each ``cell_rows`` vectors and ``MAX_PIVOTS`` in all."""
    sizes = classes.groupBy("label", "dim").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    share = min(1 / cell_rows, MAX_PIVOTS / max(1, total))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = classes.where(drawn).join(sizes, ["label", "dim"], "left_semi").select("label", "dim", "vector").collect()
    found: dict[tuple, list] = {}
    for r in rows:
        found.setdefault((r.label, r.dim), []).append(r.vector)
    return {k: unit(np.array(v)) for k, v in found.items() if len(v) > 1}


def _cells(pivots: dict[tuple, np.ndarray], radius: float):
    """For each vector its home cell, then the other cells that may hold vectors within ``radius``."""
    def near(label, dim: int, vectors: np.ndarray) -> list[list[int]]:
        own = pivots.get((label, dim))
        if own is None:
            return [[0]] * len(vectors)
        apart = np.sqrt(np.maximum(0, 2 - 2 * unit(vectors) @ own.T))
        home = apart.argmin(axis=1)
        reach = apart <= apart.min(axis=1, keepdims=True) + 2 * radius + 1e-6
        return [[h, *(c for c in np.flatnonzero(row) if c != h)] for h, row in zip(home.tolist(), reach)]

    def run(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(labels)
        rows = pd.DataFrame({"label": labels.to_pylist(), "dim": vectors.value_lengths().to_pylist()})
        values = vectors.to_numpy(zero_copy_only=False)
        for (label, dim), at in rows.groupby(["label", "dim"]).indices.items():
            for start in range(0, len(at), STRIP):
                part = at[start:start + STRIP]
                for i, cells in zip(part, near(label, dim, np.stack(values[part]))):
                    out[i] = cells
        return pa.array(out, pa.list_(pa.int32()))
    return column_function(run, "array<int>")


def _block_links(least_cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the block's own vectors: a count for each, and joining links that connect what is linked."""
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        own, others = np.flatnonzero(rows["is_own"]), np.flatnonzero(rows["is_other"])
        points = unit(np.stack(rows["vector"]))
        against = points[others].T
        group = np.arange(len(ids))
        counts, joins = np.zeros(len(own), np.int64), []
        for at in range(0, len(own), STRIP):
            part = own[at:at + STRIP]
            near = points[part] @ against >= least_cosine
            near &= part[:, None] != others[None, :]
            counts[at:at + STRIP] = near @ copies[others]
            for i in np.flatnonzero(near.any(axis=1)):
                linked = np.unique(group[np.append(others[near[i]], part[i])])
                if len(linked) > 1:
                    joins += [(ids[linked[0]], 0, ids[g]) for g in linked[1:]]
                    group[np.isin(group, linked)] = linked[0]
        found = pd.DataFrame({"id": ids[own], "links": counts, "other": pd.array([None] * len(own), "Int64")})
        joined = pd.DataFrame(joins, columns=["id", "links", "other"]).astype({"other": "Int64"})
        return pd.concat([found[found["links"] > 0], joined]) if joins else found[found["links"] > 0]
    return run


def _links(classes: DataFrame, least_cosine: float, cell_rows: int) -> DataFrame:
    radius = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    cells = _cells(_pivots(classes, cell_rows), radius)
    placed = stored(classes.select("*", F.posexplode(cells("label", "vector")).alias("rank", "cell")), "vector-cells")
    key = ["label", "dim", "cell"]
    is_home = F.col("rank") == 0
    blocks = placed.groupBy(*key).agg(
        F.ceil(F.sum(is_home.cast("int")) / HOME_BLOCK).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / GUEST_BLOCK).cast("int").alias("guests")).where("homes > 0")
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    as_other = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda a: pair(a, F.col("as_guest")))
    as_own = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda b: pair(F.col("as_home"), b))
    dealt = (placed.join(blocks, key)
             .withColumns({"as_home": F.when(is_home, spread("homes", 1)), "as_guest": spread("guests", 2)})
             .withColumn("at", F.explode(F.when(is_home, F.array_union(as_other, as_own)).otherwise(as_other)))
             .select(*key, "at.a", "at.b", "id", "copies", "vector",
                     F.coalesce(F.col("at.a") == F.col("as_home"), F.lit(False)).alias("is_own"),
                     (F.col("at.b") == F.col("as_guest")).alias("is_other")))
    return stored(dealt.groupBy(*key, "a", "b").applyInPandas(_block_links(least_cosine),
                                                              "id long, links long, other long"), "vector-links")


def vector_groups(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label", cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``, and group what is linked.

    Returns a row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether it is that smallest one).  Vectors that
    are NULL, zero or hold NULL or non-finite components, vectors of another
    length and rows without a label link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & is_usable(F.col("vector")))
    classes = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .select("label", "vector", F.size("vector").alias("dim"), F.col("first").alias("id"), "copies"),
                     "vector-classes")
    found = _links(classes, least_cosine, cell_rows)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.where("other is not null"), "id", "other")
    known = (classes.select("id", "copies").join(counts, "id", "left")
             .join(grouped.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    repeated = classes.where("copies > 1").select("label", "vector", F.col("id").alias("first"))
    copies = usable.join(repeated, ["label", "vector"]).where("id != first").select("id", "first")
    return (rows.select("id").join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))
            .join(known, "first", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    (F.col("id") == F.coalesce("component_id", "id")).alias("kept")))
