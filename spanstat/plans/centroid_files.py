"""Text-file k-means jobs over ``point_lines`` and ``centroid_lines``.

Point and centroid files arrive as text; these jobs parse them, run Lloyd
steps and write centroids back as keyed text so that rounds can be chained.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.operators import kmeans as K
from spanstat.operators.seeding import kmeans_plus_plus
from spanstat.plans.points import ITERATIONS, centroid_set, load_points
from spanstat.sources import text as T
from spanstat.workspace import job_folder, lasting_folder, path_exists, table_path

DEFAULT_CENTROID_FILE = "start-01.txt"


def load_point_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "point_lines"))


def load_centroid_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "centroid_lines"))


def point_files_read_points(spark: SparkSession, root: str) -> DataFrame:
    """Parsed point lines: file, line_no, features."""
    return T.parse_points(load_point_lines(spark, root))


READ_POINTS_SQL = r"""
WITH t AS (
  SELECT file, line_no, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
                                              '[ \t\r\n]+') AS tok
  FROM point_lines
  WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
)
SELECT file, line_no, CAST(tok AS DOUBLE[]) AS features FROM t
"""


def centroid_files_read(spark: SparkSession, root: str) -> DataFrame:
    """Parsed centroid lines of every file: file, cluster, centroid."""
    return T.parse_centroid_lines(load_centroid_lines(spark, root))


READ_CENTROIDS_SQL = r"""
SELECT file,
       CASE WHEN regexp_matches(line, '^\s*[+-]?[0-9]+\t\[')
            THEN CAST(regexp_extract(line, '^\s*([+-]?[0-9]+)\t', 1) AS INTEGER)
            ELSE CAST(line_no AS INTEGER) END AS cluster,
       CASE WHEN regexp_matches(line, '^\s*[+-]?[0-9]+\t\[')
            THEN CAST(regexp_extract(line, '\t(\[.*\])', 1) AS DOUBLE[])
            ELSE CAST(regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
                                            '[ \t\r\n]+') AS DOUBLE[]) END AS centroid
FROM centroid_lines
WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
"""


def centroid_sets_keyed_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyed text lines of every centroid set, written as one text file per set."""
    sets = spark.read.parquet(table_path(root, "centroid_sets"))
    out = out or job_folder(spark, "keyed-centroids")
    T.write_centroids_keyed(sets, out, by="set_id")
    return T.keyed_centroid_lines(sets, by="set_id")


WRITE_KEYED_SQL = """
SELECT set_id, cluster, CAST(cluster AS VARCHAR) || chr(9) || CAST(to_json(centroid) AS VARCHAR) AS line
FROM centroid_sets
"""


def centroid_set_plain_lines(spark: SparkSession, root: str, set_id: int = 1,
                             out: str | None = None) -> DataFrame:
    """One set as a plain centroid file (line number = cluster id)."""
    sets = spark.read.parquet(table_path(root, "centroid_sets")).where(F.col("set_id") == set_id)
    out = out or job_folder(spark, "plain-centroids")
    return T.write_centroids_plain(sets.select("cluster", "centroid"), out)


WRITE_PLAIN_SQL = """
SELECT CAST(cluster AS INTEGER) AS line_no,
       array_to_string(list_transform(centroid, lambda x: CAST(x AS VARCHAR)), ' ') AS line
FROM centroid_sets WHERE set_id = 1
"""


def _file_centroids(spark: SparkSession, root: str, name: str) -> K.Centroids:
    lines = load_centroid_lines(spark, root).where(F.col("file") == name)
    return K.collect_centroids(T.parse_centroid_lines(lines))


def kmeans_text_step(points: DataFrame, cents: K.Centroids, out: str) -> DataFrame:
    """One step on parsed points; writes keyed lines to ``out`` and returns them typed."""
    step = K.kmeans_step(points, cents).select("cluster", "centroid")
    rows = step.collect()
    spark = points.sparkSession
    result = spark.createDataFrame([(int(r[0]), [float(x) for x in r[1]]) for r in rows],
                                   "cluster int, centroid array<double>")
    T.write_centroids_keyed(result, out, by=None)
    return result


def point_files_kmeans_step(spark: SparkSession, root: str,
                            centroid_file: str = DEFAULT_CENTROID_FILE,
                            out: str | None = None) -> DataFrame:
    """One step from a centroid file over all point files; writes keyed centroids."""
    cents = _file_centroids(spark, root, centroid_file)
    points = T.parse_points(load_point_lines(spark, root))
    return kmeans_text_step(points, cents, out or job_folder(spark, "kmeans-step"))


# Two-dimensional points, as in the sample tables.
KMEANS_STEP_JOB_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS rid,
         CAST(regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[ \t\r\n]+') AS DOUBLE[]) AS f
  FROM point_lines
  WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
c AS (
  SELECT CAST(line_no AS INTEGER) AS cluster,
         CAST(regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[ \t\r\n]+') AS DOUBLE[]) AS centroid
  FROM centroid_lines
  WHERE file = 'start-01.txt' AND trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
d AS (
  SELECT t.rid, t.f, c.cluster,
         list_sum(list_transform(range(1, len(t.f) + 1),
                  lambda i: (t.f[i] - c.centroid[i]) * (t.f[i] - c.centroid[i]))) AS sq
  FROM t, c
),
a AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY rid ORDER BY sq, cluster) = 1)
SELECT cluster, [avg(f[1]), avg(f[2])] AS centroid FROM a GROUP BY cluster
"""


def _is_done(spark: SparkSession, path: str, start: str) -> bool:
    """Whether a round's marker exists; one left by other starting centroids fails the job."""
    if not path_exists(spark, path):
        return False
    if [r["value"] for r in spark.read.text(path).collect()] != [start]:
        raise ValueError(f"{path} belongs to a run from other starting centroids")
    return True


def chained_kmeans(points: DataFrame, start: K.Centroids, rounds: int, out: str) -> DataFrame:
    """Repeat the step, each round reading the previous round's keyed file.

    Round r writes ``out/round-NNNN`` and then a marker ``out/round-NNNN.done``;
    a restart skips every round whose marker exists and continues from its file,
    so a stopped run finishes with the same outputs as an uninterrupted one. The
    marker names the starting centroids, so no other run takes the rounds over.
    Returns round, cluster, centroid for every round.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    spark = points.sparkSession
    pts = points.persist()
    mark = hashlib.sha256(repr(start).encode()).hexdigest()
    try:
        cents = start
        for r in range(1, rounds + 1):
            path = f"{out}/round-{r:04d}"
            if not _is_done(spark, f"{path}.done", mark):
                kmeans_text_step(pts, cents, path)
                spark.createDataFrame([(mark,)], "line string").coalesce(1).write.mode(
                    "overwrite").text(f"{path}.done")
            cents = K.collect_centroids(
                T.read_centroids(spark, path, keyed_only=True).select("cluster", "centroid"))
    finally:
        pts.unpersist()
    parts = [T.read_centroids(spark, f"{out}/round-{r:04d}", keyed_only=True).select(
        F.lit(r).alias("round"), "cluster", "centroid") for r in range(1, rounds + 1)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def point_files_chained_kmeans(spark: SparkSession, root: str,
                               centroid_file: str = DEFAULT_CENTROID_FILE, rounds: int = 10,
                               out: str | None = None) -> DataFrame:
    """Chained steps over the point files from a centroid file."""
    cents = _file_centroids(spark, root, centroid_file)
    points = T.parse_points(load_point_lines(spark, root))
    return chained_kmeans(points, cents, rounds, out or lasting_folder(
        spark, "chained-kmeans", table_path(root, "point_lines"), cents))


def point_files_score(spark: SparkSession, root: str, set_id: int = 1,
                      iterations: int = ITERATIONS) -> DataFrame:
    """Fit on the points table, then assign every line of the point files."""
    fitted = K.fit(K.non_empty(load_points(spark, root)), centroid_set(spark, root, set_id),
                   iterations)
    points = T.parse_points(load_point_lines(spark, root))
    return K.assign_clusters(points, fitted.centroids).select(
        "file", "line_no", "cluster", "sq_dist")


def point_files_kmeans_model(spark: SparkSession, root: str, k: int = 3, seed: int = 0,
                             iterations: int = ITERATIONS, out: str | None = None) -> DataFrame:
    """Cluster the point files: draw spread-out starts, fit, and save the model.

    Returns cluster, start, centroid, n and variation. ``out`` (by default a
    fresh folder) receives ``centroids``, a plain centroid file, and
    ``assignments`` with file, line_no and cluster of every point.
    """
    points = K.non_empty(T.parse_points(load_point_lines(spark, root)))
    starts = kmeans_plus_plus(points.select(F.struct("file", "line_no").alias("place"), "features"), k, seed, "place")
    state = K.fit(points, K.collect_centroids(starts), iterations)
    out = out or job_folder(spark, "kmeans-model")
    T.write_centroids_plain(spark.createDataFrame(state.centroids, "cluster int, centroid array<double>"),
                            f"{out}/centroids")
    K.assign_clusters(points, state.last_assign_centroids).select(
        "file", "line_no", "cluster").write.parquet(f"{out}/assignments")
    return starts.select("cluster", F.col("centroid").alias("start")).join(K.fit_summary(spark, state), "cluster")
