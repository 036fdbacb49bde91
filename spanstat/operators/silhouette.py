"""Silhouette scores of a k-means fit, without comparing points in pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanstat.operators.kmeans import FitState, assign_clusters, non_empty


def _sq_dist(vector: str, centre: Sequence[float]) -> Column:
    to = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(vector, to, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def silhouette(points: DataFrame, state: FitState, vector: str = "features") -> DataFrame:
    """How well the clusters of a fit's last assignment separate.

    One row per non-empty cluster: cluster, n, silhouette (mean score of its
    points) and overall (mean score of all points); both are null if there is
    only one cluster. A score compares the mean squared distance to the other
    points of the own cluster with that to the nearest other cluster. The mean
    squared distance to a cluster's points is the squared distance to their mean
    plus their variance, so two passes over the points are enough.
    """
    filled = [(cid, centre) for cid, centre in state.centroids if state.last_counts.get(cid, (0, 0.0))[0]]
    place = F.array_position(F.array(*[F.lit(cid) for cid, _ in filled]), F.col("cluster")).cast("int")
    # The centroids after the last update are the means of the last assignment.
    dists = F.array(*[_sq_dist(vector, centre) for _, centre in filled])
    rows = assign_clusters(non_empty(points.select(vector), vector), state.last_assign_centroids, vector).select(
        "cluster", place.alias("place"), dists.alias("dists"))
    spread = {r["cluster"]: (r["n"], r["variance"]) for r in rows.groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg(F.element_at("dists", F.col("place"))).alias("variance")).collect()}
    sizes = F.array(*[F.lit(float(spread[cid][0])) for cid, _ in filled])
    variances = F.array(*[F.lit(float(spread[cid][1])) for cid, _ in filled])
    means = F.zip_with("dists", variances, lambda d, v: d + v)
    size = F.element_at(sizes, F.col("place"))
    rows = rows.select("cluster", "place", size.alias("size"), means.alias("means")).select(
        "cluster", "size",
        (F.element_at("means", F.col("place")) * F.col("size") / F.greatest(F.col("size") - 1, F.lit(1.0))).alias("a"),
        F.array_min(F.filter("means", lambda x, i: i != F.col("place") - 1)).alias("b"))
    wide = F.greatest("a", "b")
    score = F.when(F.col("b").isNull(), None).when((F.col("size") == 1) | (wide == 0), 0.0).otherwise(
        (F.col("b") - F.col("a")) / wide)
    sums = rows.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(score).alias("score"))
    every = Window.partitionBy()  # one row per cluster
    return sums.select("cluster", "n", (F.col("score") / F.col("n")).alias("silhouette"),
                       (F.sum("score").over(every) / F.sum("n").over(every)).alias("overall"))
