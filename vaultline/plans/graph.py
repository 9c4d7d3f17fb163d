"""Graph reports over the cast and rental histories.

Both graphs are projections of a bipartite graph (actors-films, films-
customers).  They are never materialised as pair lists: a film with many
actors, or a customer with many rentals, would square in size.  Every
iteration instead moves values across the bipartite edges with joins and
partial aggregates, and the state is checkpointed to the shared folder to
cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.components import connected_components
from vaultline.plans.current import Current
from vaultline.session import shared_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, i: int) -> DataFrame:
    return df.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else df


def _cast_pairs(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return Current(spark, root).cast().checkpoint(eager=True)


def actor_components(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's connected cast: the smallest actor id in it and its size."""
    pairs = _cast_pairs(spark, root)
    # Actors get even numbers and films odd ones in the graph of who plays where.
    links = pairs.select((F.col("actor_id") * 2).alias("actor"), (F.col("film_id") * 2 + 1).alias("film"))
    labels = (connected_components(links, "actor", "film").where("node % 2 = 0")
              .select((F.col("node") / 2).cast("bigint").alias("actor_id"), "component"))
    casts = labels.groupBy("component").agg(F.min("actor_id").alias("first"), F.count(F.lit(1)).alias("size"))
    return labels.join(casts, "component").select("actor_id", F.col("first").alias("component"), "size")


def actor_separation(spark: SparkSession, root: str) -> DataFrame:
    """Shared-film steps from the actor cast in the most films (ties: smallest id)."""
    pairs = _cast_pairs(spark, root)
    top = (pairs.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
           .orderBy(F.col("films").desc(), F.col("actor_id").asc()).limit(1).collect())
    if not top:
        return spark.createDataFrame([], "actor_id bigint, distance int")
    seen = spark.createDataFrame([(top[0].actor_id, 0)], "actor_id bigint, distance int")
    frontier = seen
    d = 0
    while True:
        d += 1
        films = pairs.join(frontier.select("actor_id"), "actor_id").select("film_id").distinct()
        reached = pairs.join(films, "film_id").select("actor_id").distinct()
        new = reached.join(seen.select("actor_id"), "actor_id", "left_anti").withColumn("distance", F.lit(d))
        new = new.checkpoint(eager=True)
        if new.isEmpty():
            break
        seen = seen.unionByName(new).checkpoint(eager=True)
        frontier = new
    return seen.select("actor_id", F.col("distance").cast("int"))


def film_corental_rank(spark: SparkSession, root: str, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """PageRank of films in the graph weighted by customers who rented both.

    With B the customer-film incidence, the film graph is W = B'B without
    its diagonal.  Degrees are deg(f) = sum over f's customers of (films of
    that customer - 1), and one step W x is computed as B'(B x) - n(f) x(f),
    never forming W.
    """
    shared_dir(spark)
    cur = Current(spark, root)
    b = (cur.rentals_with_copies().where(F.col("film_id").isNotNull())
         .select("customer_id", "film_id").distinct())
    per_customer = b.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    b = b.join(per_customer, "customer_id").checkpoint(eager=True)
    films = (b.groupBy("film_id").agg(F.sum(F.col("k") - 1).alias("deg"), F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))
    n_nodes = films.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "film_id bigint, score double")
    ranks = films.select("film_id", "deg", "n", F.lit(1.0 / n_nodes).alias("score"))
    edges = b.select("customer_id", "film_id")
    for i in range(1, iterations + 1):
        x = ranks.select("film_id", (F.col("score") / F.col("deg")).alias("x"))
        per_cust = edges.join(x, "film_id").groupBy("customer_id").agg(F.sum("x").alias("s"))
        back = edges.join(per_cust, "customer_id").groupBy("film_id").agg(F.sum("s").alias("t"))
        ranks = (ranks.join(back, "film_id", "left")
                 .select("film_id", "deg", "n",
                         (F.lit((1 - damping) / n_nodes)
                          + F.lit(damping) * (F.coalesce("t", F.lit(0.0)) - F.col("n") * F.col("score") / F.col("deg")))
                         .alias("score")))
        ranks = _cut(ranks, i)
    return ranks.select("film_id", "score")
