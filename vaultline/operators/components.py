"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate until the links stop changing.
Each step hangs a node's neighbours on the smallest of them, so components
turn into stars after a few steps whatever their diameter.  A step is a
partial minimum per node and a join; no node's neighbours are ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour above a node on the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (links run from u down to v)."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    hung = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    ``left`` and ``right`` name the two end columns.  Repeated links, either
    direction and self-links are allowed; links with a NULL end are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                   "components")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("v").distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
