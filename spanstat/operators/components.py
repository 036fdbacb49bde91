"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.workspace import broadcast_if_small, stored

# Up to so many links the tables of a pass are broadcast.
FEW = 100_000


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    Returns (node, component); nodes without a link to another are absent.
    Each pass links every node to the smallest neighbour of its neighbourhood
    (first from the larger, then from the smaller end), which shortens paths by
    half, so passes grow with the logarithm of the longest path. Passes are
    written to the shared folder.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u <> v").distinct(), "links")
    # Passes never add links, so what is few stays few. A node may have most of the links:
    # only a join of tables as they were stored lets Spark split it over tasks.
    few = edges.limit(FEW + 1).count() <= FEW
    side = F.broadcast if few else lambda df: broadcast_if_small(stored(df, "least"))
    while True:
        # Larger neighbours of a node link to its smallest neighbour (or itself).
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = side(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large if few else stored(large, "links")
        # Smaller neighbours of a node, and the node, link to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(side(least), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # A forest of stars: no node is both a centre and a leaf, and no leaf has two centres.
        centres = after.select(F.col("v").alias("u")).distinct()
        settled = (after.join(centres.hint("broadcast" if few else "merge"), "u", "left_semi").isEmpty()
                   and after.groupBy("u").count().where("count > 1").isEmpty())
        edges = after
        if settled:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                centres.select(F.col("u").alias("node"), F.col("u").alias("component")))
