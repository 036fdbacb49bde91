"""Clustering queries over the ``points`` and ``centroid_sets`` tables.

Points are rows of ``points`` with a non-empty ``features`` vector; repeated
rows count each time. Centroid sets are small (k rows each) and become literal
expressions, so the points are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.operators import kmeans as K
from spanstat.operators.datagen import generate_blobs
from spanstat.operators.density import density_clusters
from spanstat.operators.mixture import fit_mixture, mixture_shares
from spanstat.operators.seeding import kmeans_plus_plus
from spanstat.operators.silhouette import silhouette
from spanstat.operators.stats import component_stats
from spanstat.workspace import job_folder, table_path

ITERATIONS = 100


def load_points(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "points"))


def load_centroid_sets(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "centroid_sets"))


def centroid_set(spark: SparkSession, root: str, set_id: int) -> K.Centroids:
    """One starting set, collected (it is k rows) and checked."""
    sets = load_centroid_sets(spark, root).where(F.col("set_id") == int(set_id))
    return K.collect_centroids(sets)


def centroid_sets(spark: SparkSession, root: str, set_ids: Sequence[int]) -> dict[int, K.Centroids]:
    """Several starting sets, fetched together and checked."""
    return K.collect_centroid_sets(load_centroid_sets(spark, root), set_ids)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return K.non_empty(load_points(spark, root))


def points_coordinate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per component: dim, n, mean, population std, min and max."""
    return component_stats(_points(spark, root), "features")


def points_split_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """point_id, label and the first two components as x and y (null if absent)."""
    p = load_points(spark, root)
    return p.select("point_id", "label", F.get("features", 0).alias("x"),
                    F.get("features", 1).alias("y"))


def points_assign_clusters(spark: SparkSession, root: str, set_id: int = 1) -> DataFrame:
    """Nearest centroid of every point: point_id, cluster, sq_dist, dist."""
    cents = centroid_set(spark, root, set_id)
    return K.assign_clusters(_points(spark, root), cents).select(
        "point_id", "cluster", "sq_dist", "dist")


def _nearest_sql(set_id: int) -> str:
    """DuckDB CTEs: points (numbered rows), the set's centroids and each point's
    nearest centroid ``a`` (ties to the lowest id)."""
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, point_id, features, label
           FROM points WHERE len(features) > 0),
c AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = {int(set_id)}),
d AS (
  SELECT p.rid, p.point_id, p.features, p.label, c.cluster,
         list_sum(list_transform(range(1, len(p.features) + 1),
                  lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))) AS sq
  FROM p, c
),
a AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY rid ORDER BY sq, cluster) = 1)
"""


COORDINATE_STATS_SQL = """
SELECT CAST(i - 1 AS INTEGER) AS dim, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max
FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i
      FROM points WHERE len(features) > 0)
GROUP BY i
"""

SPLIT_COORDINATES_SQL = """
SELECT point_id, label, features[1] AS x, features[2] AS y FROM points
"""

CLUSTER_SCATTER_SQL = _nearest_sql(1) + """
SELECT point_id, features[1] AS x, features[2] AS y, cluster FROM a
"""

TOTAL_VARIATION_SQL = _nearest_sql(1) + """
SELECT count(*) AS n, coalesce(sum(sq), 0.0) AS variation FROM a
"""

CLUSTER_STATS_SQL = _nearest_sql(4) + """
SELECT c.cluster, count(a.rid) AS n, coalesce(sum(a.sq), 0.0) AS variation
FROM c LEFT JOIN a USING (cluster) GROUP BY c.cluster
"""

# The sample tables are two-dimensional, which the mean vectors below assume.
KMEANS_STEP_SQL = _nearest_sql(1) + """
SELECT cluster, count(*) AS n, [avg(features[1]), avg(features[2])] AS centroid
FROM a GROUP BY cluster
"""

CLUSTER_SUMMARY_SQL = _nearest_sql(1) + """
SELECT c.cluster, count(a.rid) AS n, coalesce(sum(a.sq), 0.0) AS variation,
       avg(sqrt(a.sq)) AS mean_dist, max(sqrt(a.sq)) AS max_dist,
       CASE WHEN count(a.rid) > 0 THEN [avg(a.features[1]), avg(a.features[2])] END AS new_centroid
FROM c LEFT JOIN a USING (cluster) GROUP BY c.cluster
"""

ASSIGN_CLUSTERS_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, point_id, features
           FROM points WHERE len(features) > 0),
c AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 1),
d AS (
  SELECT p.rid, p.point_id, c.cluster,
         list_sum(list_transform(range(1, len(p.features) + 1),
                  lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i]))) AS sq
  FROM p, c
)
SELECT point_id, cluster, sq AS sq_dist, sqrt(sq) AS dist FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY sq, cluster) = 1
"""


def points_cluster_scatter(spark: SparkSession, root: str, set_id: int = 1) -> DataFrame:
    """Plot rows: point_id, x, y and the nearest cluster."""
    cents = centroid_set(spark, root, set_id)
    a = K.assign_clusters(_points(spark, root), cents)
    return a.select("point_id", F.get("features", 0).alias("x"),
                    F.get("features", 1).alias("y"), "cluster")


def points_update_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean vector per label: cluster = label, n, centroid."""
    return K.update_centroids(_points(spark, root), "label")


UPDATE_CENTROIDS_SQL = """
WITH p AS (SELECT label, features FROM points WHERE len(features) > 0 AND label IS NOT NULL)
SELECT label AS cluster, count(*) AS n,
       [avg(features[1]), avg(features[2])] AS centroid
FROM p GROUP BY label
"""


def points_cluster_stats(spark: SparkSession, root: str, set_id: int = 4) -> DataFrame:
    """Size and variation per centroid of the set, empty clusters included."""
    cents = centroid_set(spark, root, set_id)
    return K.cluster_totals(K.assign_clusters(_points(spark, root), cents), cents)


def points_total_variation(spark: SparkSession, root: str, set_id: int = 1) -> DataFrame:
    """n and the sum of squared distances to the nearest centroid."""
    cents = centroid_set(spark, root, set_id)
    return K.total_variation(K.assign_clusters(_points(spark, root), cents))


def points_sample_centroids(spark: SparkSession, root: str, k: int = 3, seed: int = 0) -> DataFrame:
    """k distinct points drawn reproducibly for the seed."""
    return K.sample_centroids(load_points(spark, root), k, seed)


def points_kmeans_step(spark: SparkSession, root: str, set_id: int = 1) -> DataFrame:
    """One Lloyd step from the set: cluster, n, centroid."""
    cents = centroid_set(spark, root, set_id)
    return K.kmeans_step(_points(spark, root), cents)


def points_kmeans_fit(spark: SparkSession, root: str, set_id: int = 1,
                      iterations: int = ITERATIONS, out: str | None = None) -> DataFrame:
    """Fixed-length fit: per cluster the final centroid and the last totals.

    Each point's final cluster (the last iteration's assignment) is written as
    Parquet to ``out`` (by default a fresh folder under the checkpoint root).
    """
    cents = centroid_set(spark, root, set_id)
    points = _points(spark, root)
    state = K.fit(points, cents, iterations)
    out = out or job_folder(spark, "kmeans-fit")
    K.assign_clusters(points, state.last_assign_centroids).select(
        "point_id", "cluster", "sq_dist").write.mode("overwrite").parquet(f"{out}/assignments")
    return K.fit_summary(spark, state)


def points_variation_trace(spark: SparkSession, root: str, set_id: int = 1,
                           iterations: int = ITERATIONS) -> DataFrame:
    """Objective and its change for each iteration of a fixed-length fit."""
    state = K.fit(_points(spark, root), centroid_set(spark, root, set_id), iterations)
    return K.variation_trace(spark, state)


def points_centroid_drift(spark: SparkSession, root: str,
                          set_ids: Sequence[int] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """How far each centroid of several sets moves in one step; one pass for all sets."""
    sets = centroid_sets(spark, root, set_ids)
    d = {K.dims_of(c) for c in sets.values()}
    if len(d) != 1:
        raise ValueError("centroid sets differ in vector length")
    dim = d.pop()
    pts = K.check_dims(_points(spark, root).select("features"), dim)
    compiled = dim * sum(map(len, sets.values()))
    scored = pts.select("features", F.explode(F.array(*[
        F.struct(F.lit(s).cast("bigint").alias("set_id"),
                 K.nearest("features", c, compiled)["cluster"].alias("cluster"))
        for s, c in sets.items()])).alias("a"))
    moved = scored.groupBy(F.col("a.set_id").alias("set_id"), F.col("a.cluster").alias("cluster")) \
        .agg(F.count(F.lit(1)).alias("n"), K.mean_vector("features", dim).alias("new_centroid"))
    olds = spark.createDataFrame(
        [(s, cid, c) for s, cs in sets.items() for cid, c in cs],
        "set_id bigint, cluster int, centroid array<double>")
    joined = olds.join(F.broadcast(moved), ["set_id", "cluster"], "left")
    shift = F.sqrt(F.aggregate(F.zip_with("new_centroid", "centroid", lambda a, b: (a - b) * (a - b)),
                               F.lit(0.0), lambda acc, x: acc + x))
    return joined.select("set_id", "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         "new_centroid", F.when(F.col("n").isNotNull(), shift).alias("shift"))


def points_cluster_summary(spark: SparkSession, root: str, set_id: int = 1) -> DataFrame:
    """Per centroid: n, variation, mean and largest distance, updated centroid."""
    cents = centroid_set(spark, root, set_id)
    a = K.assign_clusters(_points(spark, root), cents)
    agg = a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("variation"),
        F.avg("dist").alias("mean_dist"), F.max("dist").alias("max_dist"),
        K.mean_vector("features", K.dims_of(cents)).alias("new_centroid"))
    ids = spark.createDataFrame([(c,) for c, _ in cents], "cluster int")
    return ids.join(F.broadcast(agg), "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("variation", F.lit(0.0)).alias("variation"), "mean_dist", "max_dist",
        "new_centroid")


def points_cluster_label_contingency(spark: SparkSession, root: str, set_id: int = 1,
                                     iterations: int = ITERATIONS) -> DataFrame:
    """Counts of (fitted cluster, generating label) pairs."""
    points = _points(spark, root)
    state = K.fit(points, centroid_set(spark, root, set_id), iterations)
    a = K.assign_clusters(points, state.last_assign_centroids)
    return a.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))


def points_kmeans_k_sweep(spark: SparkSession, root: str, set_ids: Sequence[int] = (1, 2, 3),
                          iterations: int = ITERATIONS) -> DataFrame:
    """Final variation of fits from sets of different k, advanced together."""
    starts = centroid_sets(spark, root, set_ids)
    states = K.fit_many(_points(spark, root), starts, iterations)
    rows = [(s, len(starts[s]), sum(1 for n, _ in st.last_counts.values() if n > 0),
             st.history[-1][1]) for s, st in states.items()]
    return spark.createDataFrame(rows, "set_id bigint, k int, nonempty int, variation double")


def points_kmeans_multi_start(spark: SparkSession, root: str, k: int = 3,
                              seeds: Sequence[int] = (0, 1, 2, 3, 4),
                              iterations: int = ITERATIONS) -> DataFrame:
    """Fits from several seeded draws; the lowest final variation is marked best."""
    points = load_points(spark, root)
    total = K.non_empty(points).count()
    draws = {}
    for seed in seeds:
        rows = K.sample_centroids(points, k, seed, total=total).orderBy("cluster").collect()
        draws[int(seed)] = ([int(r["point_id"]) for r in rows],
                            K.centroids_from_rows([(r["cluster"], r["centroid"]) for r in rows]))
    states = K.fit_many(K.non_empty(points), {s: c for s, (_, c) in draws.items()}, iterations)
    finals = {s: st.history[-1][1] for s, st in states.items()}
    best = min(finals, key=lambda s: (finals[s], s))
    rows = [(s, draws[s][0], finals[s], s == best) for s in sorted(finals)]
    return spark.createDataFrame(
        rows, "seed int, start_ids array<bigint>, variation double, best boolean")


def points_kmeans_until_stable(spark: SparkSession, root: str, set_id: int = 1,
                               cap: int = ITERATIONS) -> DataFrame:
    """Iterate until no point changes cluster (or the cap): cluster, centroid, n, iterations."""
    state = K.fit(_points(spark, root), centroid_set(spark, root, set_id), cap, until_stable=True)
    rows = [(cid, c, state.last_counts.get(cid, (0, 0.0))[0], state.iterations)
            for cid, c in state.centroids]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, n bigint, iterations int")


def blob_kmeans(spark: SparkSession, n: int, centers: int = 3, dim: int = 2, std: float = 1.7,
                seed: int = 2122, iterations: int = ITERATIONS, draw_seed: int = 0,
                out: str | None = None) -> DataFrame:
    """Generate blobs, fit k = ``centers`` from randomly drawn rows, report assignments.

    Returns point_id, label, cluster, sq_dist and the fit's total_variation (the
    last iteration's objective) on every row; the assignments are also written
    to ``out`` when given.
    """
    blobs = generate_blobs(spark, n, centers, dim, std, seed)
    start = K.sample_centroids(blobs, centers, draw_seed).collect()
    cents = K.centroids_from_rows([(r["cluster"], r["centroid"]) for r in start])
    state = K.fit(blobs, cents, iterations)
    a = K.assign_clusters(blobs, state.last_assign_centroids).select(
        "point_id", "label", "cluster", "sq_dist",
        F.lit(state.history[-1][1]).alias("total_variation"))
    if out:
        a.write.mode("overwrite").parquet(out)
    return a


def points_blob_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Blob k-means sized like the points table: as many rows, its dimension, k = 3."""
    p = K.non_empty(load_points(spark, root))
    shape = p.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d")).first()
    return blob_kmeans(spark, int(shape["n"]), 3, int(shape["d"] or 2))


def points_kmeans_plus_plus(spark: SparkSession, root: str, k: int = 3, seed: int = 0) -> DataFrame:
    """k rows drawn as starting centroids that lie far from each other."""
    return kmeans_plus_plus(load_points(spark, root), k, seed)


def points_silhouette_by_k(spark: SparkSession, root: str, set_ids: Sequence[int] = (1, 2, 3),
                           iterations: int = ITERATIONS) -> DataFrame:
    """Silhouette of every cluster of fits from several starting sets, to choose k."""
    points = _points(spark, root)
    states = K.fit_many(points, centroid_sets(spark, root, set_ids), iterations)
    parts = [silhouette(points, state).select(F.lit(set_id).cast("long").alias("set_id"), "*")
             for set_id, state in states.items()]
    return reduce(DataFrame.unionByName, parts)


def points_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of any shape and number, and noise, by the density of the points."""
    return density_clusters(load_points(spark, root))


def points_mixture_model(spark: SparkSession, root: str, set_id: int = 1, iterations: int = ITERATIONS,
                         out: str | None = None) -> DataFrame:
    """Fit overlapping clusters and report them: cluster, weight, mean, covariance, log_likelihood.

    Writes ``out/shares`` (each point's share in every cluster) and ``out/likelihood``
    (iteration and log_likelihood, the start being iteration 0).
    """
    points = load_points(spark, root)
    model = fit_mixture(points, centroid_set(spark, root, set_id), iterations)
    out = out or job_folder(spark, "mixture")
    mixture_shares(points, model).write.parquet(f"{out}/shares")
    spark.createDataFrame(list(enumerate(model.log_likelihood)), "iteration int, log_likelihood double").write.parquet(f"{out}/likelihood")
    rows = [(c, float(w), m.tolist(), v.tolist(), model.log_likelihood[-1])
            for c, w, m, v in zip(model.clusters, model.weights, model.means, model.covariances)]
    return spark.createDataFrame(
        rows, "cluster int, weight double, mean array<double>, covariance array<array<double>>, log_likelihood double")
