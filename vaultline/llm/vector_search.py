"""Nearest vectors by a robust-pruned directed graph per shard.

Vectors are dealt to shards of bounded size.  In each shard a graph is grown
in batches: a greedy search from a fixed entry proposes neighbours for every
new vector, and pruning keeps a neighbour only if no closer one that is kept
already lies ``ALPHA`` times nearer to it than the new vector does.  The
relaxed bound leaves some long edges, which make searches short.  A query
walks each shard's graph with a beam of the nearest vectors found so far; the
shards' best are merged.

Vectors of one direction are a single node, as copies of each other would fill
a node's neighbours or prune all but one.  Their ids are kept in a table beside
the graph and put in their places after the search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.vectors import is_usable, unit
from vaultline.session import stored

SHARD_ROWS = 8192
QUERY_BLOCK = 16_384
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 192
ALPHA = 1.2
BATCH = 512
WIDTH = 4  # vectors expanded for a query in one step


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each query, nearest first, and all vectors expanded; -1 fills up."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for -1
    seen[:, [entry, -1]] = True
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = entry, queries @ points[entry]
    done = ids < 0
    expanded = []
    while not done.all():
        turn = np.argsort(done, axis=1, kind="stable")[:, :WIDTH]  # the nearest ones not expanded yet
        now = np.where(done[rows, turn], -1, ids[rows, turn])
        done[rows, turn] = True
        expanded.append(now)
        new = np.sort(np.where(now[..., None] < 0, -1, graph[now]).reshape(n, -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        score = np.einsum("qkd,qd->qk", points[new], queries)
        score[new < 0] = -np.inf
        ids, near, done = np.hstack([ids, new]), np.hstack([near, score]), np.hstack([done, new < 0])
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
    return ids, np.hstack(expanded)


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each node out of the proposed ones; -1 fills up."""
    rows = np.arange(len(nodes))
    proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    others = points[proposed]
    away = np.maximum(0, 2 - 2 * np.einsum("nkd,nd->nk", others, points[nodes]))
    away[proposed < 0] = np.inf
    kept = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        pick = away.argmin(axis=1)
        open_ = away[rows, pick] < np.inf
        if not open_.any():
            break
        kept[open_, slot] = proposed[rows, pick][open_]
        between = np.maximum(0, 2 - 2 * np.einsum("nkd,nd->nk", others, others[rows, pick]))
        away[ALPHA ** 2 * between <= away] = np.inf
        away[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Neighbours of every vector, vector 0 being the entry; -1 fills up."""
    graph = np.full((len(points), degree), -1)
    at = 1
    while at < len(points):
        new = np.arange(at, min(len(points), 2 * at, at + BATCH))
        _, expanded = beam_search(points, graph, 0, points[new], beam)
        graph[new] = robust_prune(points, new, expanded, degree)
        # Edges back to the new vectors; nodes that get too many are pruned again.
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        nodes, starts, counts = np.unique(target[order], return_index=True, return_counts=True)
        back = np.full((len(nodes), counts.max()), -1)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(order)) - np.repeat(starts, counts)] = source[order]
        for part in range(0, len(nodes), BATCH):
            own = nodes[part:part + BATCH]
            graph[own] = robust_prune(points, own, np.hstack([graph[own], back[part:part + BATCH]]), degree)
        at = new[-1] + 1
    return graph


class VectorIndex(NamedTuple):
    """``graph``: shard, dim, place, id, vector and the places of its neighbours; ``copies``: node and id.

    The id of a node is the smallest one of its direction.  Only nodes that
    stand for several rows are in ``copies``, with all their ids.
    """

    graph: DataFrame
    copies: DataFrame


def _indexed(rows: pd.DataFrame) -> pd.DataFrame:
    # In random order, as a group of near copies that comes first would have no edges to the rest.
    rows = rows.sort_values("id").sample(frac=1, random_state=0)
    graph = build_graph(unit(np.stack(rows["vector"])).astype(np.float32))
    return rows.assign(place=np.arange(len(rows)), neighbours=list(graph.astype(np.int32)))


def build_index(vectors: DataFrame, id_col: str, vector_col: str, shard_rows: int = SHARD_ROWS) -> VectorIndex:
    """The graph of each shard over the distinct directions of the vectors, and the ids that share one.

    Unusable vectors are left out; vectors of different lengths get shards of their own.
    """
    vector = F.col(vector_col)
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    rows = (vectors.where(is_usable(vector)).select(F.col(id_col).alias("id"), vector.alias("vector"), largest.alias("largest"))
            .select("id", F.transform("vector", lambda x: x / F.col("largest")).alias("vector")))
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "vector-nodes")
    repeated = nodes.where("n > 1").select("vector", F.col("id").alias("node"))
    copies = stored(rows.join(repeated, "vector").select("node", "id"), "vector-copies")
    shards = max(1, -(-nodes.count() // shard_rows))
    dealt = nodes.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.size("vector").alias("dim"), "id", "vector")
    return VectorIndex(stored(dealt.groupBy("shard", "dim").applyInPandas(
        _indexed, "shard long, dim int, id long, vector array<double>, place long, neighbours array<int>"),
        "vector-index"), copies)


def _searched(k: int, beam: int):
    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(queries):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        index = index.sort_values("place")
        first, ids, graph = index["id"].to_numpy(), index["ids"].to_numpy(), np.stack(index["neighbours"])
        exact, asked = np.stack(index["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
        points, wanted = unit(exact).astype(np.float32), unit(asked).astype(np.float32)
        length, out = np.sqrt((exact * exact).sum(axis=1)), []
        for at in range(0, len(asked), BATCH):
            found, _ = beam_search(points, graph, 0, wanted[at:at + BATCH], beam)
            for q, query_id, own in zip(asked[at:at + BATCH], queries["query_id"].to_numpy()[at:at + BATCH], found):
                own = own[own >= 0]
                # Single precision can't order near copies, so all that was found is compared again.
                score = exact[own] @ q / (length[own] * np.sqrt((q * q).sum()))
                best = np.lexsort((first[own], -score))[:k + 1]
                own, score = own[best], score[best]
                held = np.concatenate(ids[own])
                score = np.repeat(score, [len(i) for i in ids[own]])
                held, score = held[held != query_id], score[held != query_id]
                best = np.lexsort((held, -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "id": held[best], "score": score[best]}))
        return pd.concat(out)
    return run


def search(index: VectorIndex, queries: DataFrame, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest found for each row of ``queries`` (query_id, vector) by cosine, its own id left out.

    Returns query_id, rank from 1, id and score; ties go to the smaller id.
    Every shard is searched by blocks of queries, so neither side of a task
    grows with the number of queries.
    """
    # A query takes at most k ids of a node besides its own, the smallest ones.
    by_id = Window.partitionBy("node").orderBy("id")
    copies = (index.copies.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
              .groupBy("node").agg(F.collect_list("id").alias("ids")))
    graph = (index.graph.join(copies, F.col("id") == F.col("node"), "left")
             .withColumn("ids", F.coalesce("ids", F.array("id"))).drop("node"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part")
    shards = F.broadcast(index.graph.select(F.col("shard").alias("to_shard"), F.col("dim").alias("to_dim")).distinct())
    asked = (queries.select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("to"))
             .join(shards, F.size("vector") == F.col("to_dim")).groupBy("to_shard", "to_dim", "to"))
    found = (graph.select("*", numbers).groupBy("shard", "dim", "part").cogroup(asked)
             .applyInPandas(_searched(k, beam), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Index ``vectors`` and search them for the rows where ``is_query`` holds; unusable vectors take no part."""
    queries = (vectors.where(is_query & is_usable(F.col(vector_col)))
               .select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("vector")))
    return (search(build_index(vectors, id_col, vector_col), queries, k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
