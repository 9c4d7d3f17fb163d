"""Clusters of vectors around centroids, with most distances judged from a few bits per component.

Vectors become whole numbers (``floor(256 * x)``), so that all sums and distances are exact.  Beside the table of
vectors stands a much smaller one, the vector approximations: each component is only known by its cell, one of 16
between quantiles of that component.  Per round

* lookup tables say how near and how far the parts of a cell lie from each centroid's component; adding them up gives
  an interval for every distance, and where one centroid is nearer than all others for certain, it is taken;
* only where intervals overlap is the vector fetched and measured;
* only the vectors that changed their cluster are fetched to bring the sums of the clusters up to date.

Both tables lie in equal buckets, so a fetch is a join that moves no rows.  Only centroids and sums of clusters reach
the driver.

Vectors that are NULL, of another length, or with NULL, non-finite or huge components (2**19 and more, whose distances
would not fit into 64 bits) take no part.  Every other row gives one row, repeated ones too.
"""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function
from vaultline.session import bucketed, stored

SCALE = 256
LARGEST = float(1 << 19)
CELL_BITS = 4
BUCKET_ROWS = 250_000


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def _fits(vector: Column, dims: int) -> Column:
    # A NULL or NaN component fails the comparison too: NaN counts as larger than any number.
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))),
                      F.lit(False))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    return ((vectors * vectors).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
            - 2 * (vectors @ centroids.T))


def nearest_centroid(centroids: np.ndarray):
    """A Spark function from a vector to its nearest centroid (ties: the first) and squared distance; NULL gives NULL."""
    kind = pa.struct([("cluster", pa.int32()), ("distance", pa.int64())])

    def run(vectors: pa.Array) -> pa.Array:
        found = _distances(_matrix(vectors, centroids.shape[1]), centroids)
        rows = iter(zip(found.argmin(axis=1).tolist(), found.min(axis=1, initial=np.iinfo(np.int64).max).tolist()))
        return pa.array([dict(zip(("cluster", "distance"), next(rows))) if v else None
                         for v in vectors.is_valid().to_pylist()], kind)
    return column_function(run, "struct<cluster: int, distance: long>")


class Cells:
    """The cells of each component: ``low`` and ``high`` hold their smallest and largest values."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high

    @classmethod
    def between(cls, smallest: list[int], marks: list[list[int]], largest: list[int]) -> Cells:
        low = np.column_stack([np.array(smallest), np.array(marks)]).astype(np.int64)
        high = np.column_stack([np.array(marks) - 1, np.array(largest)]).astype(np.int64)
        return cls(low, high)

    def pack(self):
        """A Spark function from a vector to the numbers of its cells, CELL_BITS each."""
        def run(vectors: pa.Array) -> pa.Array:
            x = _matrix(vectors, len(self.low))
            cells = np.column_stack([np.searchsorted(low[1:], x[:, j], side="right") for j, low in enumerate(self.low)])
            bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[:, :, -CELL_BITS:]
            return pa.array([row.tobytes() for row in np.packbits(bits.reshape(len(x), -1), axis=1)], pa.binary())
        return column_function(run, "binary")

    def unpack(self, packed: pa.Array) -> np.ndarray:
        dims = len(self.low)
        rows = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -1)
        bits = np.unpackbits(rows, axis=1, count=dims * CELL_BITS).reshape(len(rows), dims, CELL_BITS)
        return np.packbits(bits, axis=2)[:, :, 0] >> (8 - CELL_BITS)

    def certain_centroid(self, centroids: np.ndarray):
        """A Spark function from packed cells to the centroid that is nearest wherever the vector lies in them, else -1."""
        c = centroids.T[:, None, :]
        low, high = self.low[:, :, None], self.high[:, :, None]
        nearest = np.maximum(np.maximum(low - c, c - high), 0) ** 2
        farthest = np.maximum(abs(c - low), abs(c - high)) ** 2

        def run(packed: pa.Array) -> pa.Array:
            cells = self.unpack(packed)
            least = sum(part[cells[:, j]] for j, part in enumerate(nearest))
            most = sum(part[cells[:, j]] for j, part in enumerate(farthest))
            in_reach = least <= most.min(axis=1, keepdims=True)
            return pa.array(np.where(in_reach.sum(axis=1) == 1, in_reach.argmax(axis=1), -1).astype(np.int32))
        return column_function(run, "int")


def _cells_of(vectors: DataFrame, dims: int) -> Cells:
    """Cells between quantiles of each component, so that each holds about as many vectors."""
    shares = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    x = [F.col("vector")[j] for j in range(dims)]
    found = vectors.agg(F.array(*map(F.min, x)), F.array(*[F.percentile_approx(c, shares, 500) for c in x]),
                        F.array(*map(F.max, x))).first()
    return Cells.between(*found)


def _cluster_sums(moved: DataFrame, clusters: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """What vectors that moved from ``was`` (-1: nowhere) to ``cluster`` add to each cluster's size and sum."""
    def run(batches):
        sizes, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dims), np.int64)
        for batch in batches:
            x = _matrix(batch.column("vector"), dims)
            for name, sign in (("was", -1), ("cluster", 1)):
                of = batch.column(name).to_numpy()
                np.add.at(sizes, of[of >= 0], sign)
                np.add.at(sums, of[of >= 0], sign * x[of >= 0])
        used = np.flatnonzero((sizes != 0) | sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sizes[used]),
                                          pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "total"])

    parts = moved.select("was", "cluster", "vector").mapInArrow(run, "cluster int, size long, total array<long>")
    sizes, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dims), np.int64)
    for r in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(
            *[F.sum(F.col("total")[j]) for j in range(dims)]).alias("total")).collect():
        sizes[r["cluster"]], sums[r["cluster"]] = r["size"], r["total"]
    return sizes, sums


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    by_hash = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(by_hash, "vector").limit(clusters).select("vector").collect()],
                    np.int64)


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64,
                    seed: int = 2) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) in a fixed number of rounds.

    A round gives every vector to its nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its vectors' mean; a centroid without vectors stays.  Returns, per vector, ``vec_id``, ``cluster``, the
    squared ``distance``, its sum over the cluster (``cluster_inertia``) and over all vectors (``inertia``), and the
    SHA-256 of the final centroid's comma-joined components (``centroid_sha256``).
    """
    spark = embeddings.sparkSession
    vectors = stored(embeddings.where(_fits(F.col("embedding"), dims))
                     .select(F.col("vec_id").cast("long"), _whole(F.col("embedding")).alias("vector")), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), vectors.count() // BUCKET_ROWS)
    run = uuid4().hex
    names = [f"vectors_{run}", *[f"approximations_{run}_{i}" for i in range(rounds + 1)]]
    rows = vectors.select("vector", F.monotonically_increasing_id().alias("row"))
    full = bucketed(rows.repartition(buckets, "row"), names[0], "row", buckets)
    cells = _cells_of(vectors, dims)
    near = bucketed(full.select("row", cells.pack()("vector").alias("cells"), F.lit(-1).alias("cluster"))
                    .repartition(buckets, "row"), names[1], "row", buckets)
    sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for name in names[2:]:
        judged = near.select("row", "cells", F.col("cluster").alias("was"),
                             cells.certain_centroid(centroids)("cells").alias("certain"))
        fetched = judged.join(full.withColumnRenamed("row", "id"), (F.col("row") == F.col("id")) & (F.col("certain") < 0), "left")
        near = bucketed(fetched.select("row", "cells", "was", F.coalesce(
            nearest_centroid(centroids)("vector")["cluster"], "certain").alias("cluster")), name, "row", buckets)
        added, total = _cluster_sums(near.where("was != cluster").join(full, "row"), len(centroids), dims)
        sizes, sums = sizes + added, sums + total
        centroids = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    return _with_inertia(vectors, centroids)


def _with_inertia(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The last assignment; it reads all vectors, since each one's distance is part of the result."""
    found = stored(vectors.select("vec_id", nearest_centroid(centroids)("vector").alias("n")).select("vec_id", "n.*"),
                   "clusters")
    hashes = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = per_cluster.agg(F.sum("cluster_inertia")).first()[0]
    # One row per centroid.
    about = (found.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
             .join(per_cluster, "cluster").withColumn("inertia", F.lit(total).cast("long")))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
