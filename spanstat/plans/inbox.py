"""Arriving measurement files (the ``inbox_lines`` table).

Files arrive over time and may come late or be delivered again. A file's
logical day is the ``yyyymmdd`` after ``inbox-`` in its name; a later copy of a
file replaces an earlier one. Lines are classified rather than trusted: a line
is well-formed when it splits on tab into exactly three fields and the third
(outer whitespace and carriage return ignored) is a finite decimal or
scientific number.

The latest copy of each file is found by aggregating one row per file (max
arrival) and semi-joining the lines against it; the adaptive planner
broadcasts that per-file table when its runtime size is small and otherwise
joins it by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanstat.operators import stats as S
from spanstat.operators.distribution import distribution_gap
from spanstat.sources import text as T
from spanstat.workspace import checkpoint_root, lasting_folder, path_exists, table_path


def load_inbox_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "inbox_lines"))


def file_day(file: Column) -> Column:
    """The logical day encoded in an inbox file name."""
    return F.to_date(F.regexp_extract(file, r"inbox-([0-9]{8})", 1), "yyyyMMdd")


def latest_arrivals(lines: DataFrame) -> DataFrame:
    """One row per file: the arrival time of its latest copy."""
    return lines.groupBy("file").agg(F.max("arrived_at").alias("arrived_at"))


def latest_copies(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest-arriving copy."""
    return lines.join(latest_arrivals(lines), ["file", "arrived_at"], "left_semi")


# Reference SQL fragment: each inbox line with its defect (null when well-formed)
# and parsed value, in DuckDB.
_CLASSIFIED_SQL = r"""
WITH s AS (
  SELECT file, line_no, arrived_at, line, string_split(line, chr(9)) AS f
  FROM inbox_lines
),
t AS (
  SELECT *, trim(CASE WHEN len(f) = 3 THEN f[3] END,
                 ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v
  FROM s
),
c AS (
  SELECT file, line_no, arrived_at, line,
         CASE WHEN len(f) <> 3 THEN 'wrong_field_count'
              WHEN v = '' THEN 'empty_value'
              WHEN NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'bad_number'
              WHEN NOT isfinite(TRY_CAST(v AS DOUBLE)) THEN 'bad_number'
         END AS defect,
         CASE WHEN len(f) = 3 THEN f[2] END AS group_id,
         TRY_CAST(v AS DOUBLE) AS value
  FROM t
),
latest AS (SELECT file, max(arrived_at) AS arrived_at FROM inbox_lines GROUP BY file),
k AS (SELECT c.* FROM c JOIN latest USING (file, arrived_at))
"""


def inbox_line_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered copy (file, arrived_at): line counts by defect."""
    c = T.classify_measurements(load_inbox_lines(spark, root))
    d = F.col("defect")
    return c.groupBy("file", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(d.isNull(), 1)).alias("good"),
        *[F.count(F.when(d == name, 1)).alias(name) for name in T.DEFECTS])


LINE_PROFILE_SQL = _CLASSIFIED_SQL + """
SELECT file, arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE defect IS NULL) AS good,
       count(*) FILTER (WHERE defect = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (WHERE defect = 'empty_value') AS empty_value,
       count(*) FILTER (WHERE defect = 'bad_number') AS bad_number
FROM c GROUP BY file, arrived_at
"""


def daily_stats(lines: DataFrame) -> DataFrame:
    """Per logical day of the kept copies: files, late files and value statistics.

    One pass over the lines: totals per delivered copy (partial aggregation),
    then only tables of one row per copy, file and day.
    """
    return daily_from_file_totals(merge_copies(copy_totals(lines)))


def copy_totals(lines: DataFrame) -> DataFrame:
    """Per (file, arrived_at) totals of one batch of lines."""
    c = T.classify_measurements(lines)
    v = F.col("value")
    return c.groupBy("file", "arrived_at").agg(
        F.count(v).alias("n"), F.count("defect").alias("bad"),
        F.sum(v).alias("total"), F.sum(v * v).alias("total_sq"),
        F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"))


def merge_copies(parts: DataFrame) -> DataFrame:
    """Merge totals rows of the same copy, then keep each file's latest copy."""
    key = Window.partitionBy("file", "arrived_at")
    n_all = F.sum("n").over(key)
    mean_all = F.sum(F.col("n") * F.col("mean")).over(key) / n_all
    with_mean = parts.withColumn("_mean_all", mean_all)
    dev = F.when(F.col("n") > 0, F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean_all"))
                 * (F.col("mean") - F.col("_mean_all"))).otherwise(F.lit(0.0))
    merged = with_mean.groupBy("file", "arrived_at").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum("total").alias("total"), F.sum("total_sq").alias("total_sq"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.first("_mean_all", ignorenulls=True).alias("mean"),
        F.when(F.sum("n") > 0, F.sum(dev)).alias("m2"))
    newest = F.max("arrived_at").over(Window.partitionBy("file"))
    return merged.withColumn("_newest", newest).where(
        F.col("arrived_at") == F.col("_newest")).drop("_newest")


def daily_from_file_totals(files: DataFrame) -> DataFrame:
    """Per logical day: files, late files and value statistics from per-file totals."""
    f = files.withColumn("day", file_day(F.col("file")))
    day = Window.partitionBy("day")
    day_n = F.sum("n").over(day)
    day_mean = F.sum(F.when(F.col("n") > 0, F.col("n") * F.col("mean"))).over(day) / day_n
    f = f.withColumn("_dm", day_mean)
    dev = F.when(F.col("n") > 0, F.col("m2") + F.col("n") * (F.col("mean") - F.col("_dm"))
                 * (F.col("mean") - F.col("_dm")))
    return f.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("arrived_at") >= F.date_add("day", 1).cast("timestamp_ntz"), 1))
        .alias("late_files"),
        F.sum("n").alias("n"),
        F.first("_dm", ignorenulls=True).alias("mean"),
        F.sqrt(F.sum(dev) / F.sum("n")).alias("std"),
        F.min("lo").alias("min"), F.max("hi").alias("max"),
    ).select("day", "files", "late_files", "n",
             F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
             F.when(F.col("n") > 0, F.col("std")).alias("std"), "min", "max")


def inbox_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics by logical day, late and re-delivered files counted once."""
    return daily_stats(load_inbox_lines(spark, root))


DAILY_STATS_SQL = _CLASSIFIED_SQL + """,
d AS (
  SELECT file, arrived_at, CAST(strptime(regexp_extract(file, 'inbox-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day
  FROM latest
),
df AS (
  SELECT day, count(*) AS files,
         count(*) FILTER (WHERE arrived_at >= CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) AS late_files
  FROM d GROUP BY day
),
dv AS (
  SELECT d.day, count(k.value) FILTER (WHERE k.defect IS NULL) AS n,
         avg(k.value) FILTER (WHERE k.defect IS NULL) AS mean,
         stddev_pop(k.value) FILTER (WHERE k.defect IS NULL) AS std,
         min(k.value) FILTER (WHERE k.defect IS NULL) AS min,
         max(k.value) FILTER (WHERE k.defect IS NULL) AS max
  FROM k JOIN d USING (file) GROUP BY d.day
)
SELECT df.day, df.files, df.late_files, coalesce(dv.n, 0) AS n, dv.mean, dv.std, dv.min, dv.max
FROM df LEFT JOIN dv USING (day)
"""


def inbox_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per group (second field as written) statistics of well-formed kept lines."""
    kept = T.classify_measurements(latest_copies(load_inbox_lines(spark, root)))
    good = kept.where(F.col("defect").isNull())
    return S.group_stats(good, "group_id", "value")


GROUP_STATS_SQL = _CLASSIFIED_SQL + """
SELECT group_id, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max
FROM k WHERE defect IS NULL GROUP BY group_id
"""


def ingest_measurements(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Load arriving lines into a typed table and a quarantine, file by file.

    Both tables live under ``out`` (``typed/`` and ``quarantine/``) and are
    partitioned by file. Only each file's latest copy in ``lines`` is loaded,
    and only if it is at least as new as the copy already loaded; writing a
    file replaces its partition (dynamic partition overwrite), so a re-delivered
    file replaces its earlier rows and re-running on the same input changes
    nothing. Returns the typed and quarantine tables as read back.
    """
    spark = lines.sparkSession
    kept = latest_copies(lines)
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"
    loaded = _loaded_copies(spark, typed_path, quarantine_path)
    if loaded is not None:
        fresh = kept.join(loaded, "file", "left").where(
            F.col("loaded_at").isNull() | (F.col("arrived_at") >= F.col("loaded_at"))
        ).drop("loaded_at")
    else:
        fresh = kept
    classified = T.classify_measurements(fresh).persist()
    try:
        good = classified.where(F.col("defect").isNull()).select(
            "file", "line_no", "arrived_at", "reading_id", "group_id", "value")
        bad = classified.where(F.col("defect").isNotNull()).select(
            "file", "line_no", "arrived_at", "line", F.col("defect").alias("reason"))
        # A file whose copy has no good (or no bad) lines must still replace the
        # old partition, so each side gets a marker row for every fresh file.
        files = classified.select("file", "arrived_at").distinct()
        _replace_by_file(good.unionByName(_markers(files), allowMissingColumns=True),
                         typed_path)
        _replace_by_file(bad.unionByName(_markers(files), allowMissingColumns=True),
                         quarantine_path)
    finally:
        classified.unpersist()
    typed = spark.read.parquet(typed_path).where(F.col("line_no").isNotNull())
    quarantine = spark.read.parquet(quarantine_path).where(F.col("line_no").isNotNull())
    return (typed.select("file", "line_no", "arrived_at", "reading_id", "group_id", "value"),
            quarantine.select("file", "line_no", "line", "reason"))


def _markers(files: DataFrame) -> DataFrame:
    """One row per fresh file with a null line_no, dropped when reading back."""
    return files.select("file", "arrived_at", F.lit(None).cast("bigint").alias("line_no"))


def _replace_by_file(rows: DataFrame, path: str) -> None:
    (rows.repartition("file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path))


def _loaded_copies(spark: SparkSession, typed_path: str, quarantine_path: str) -> DataFrame | None:
    if not (path_exists(spark, typed_path) and path_exists(spark, quarantine_path)):
        return None
    typed = spark.read.parquet(typed_path).select("file", "arrived_at")
    quarantine = spark.read.parquet(quarantine_path).select("file", "arrived_at")
    # Cut from the tables' lineage: the ingest then overwrites their partitions.
    checkpoint_root(spark)
    return typed.unionByName(quarantine).groupBy("file").agg(
        F.max("arrived_at").alias("loaded_at")).checkpoint()


QUARANTINE_INGEST_SQL = _CLASSIFIED_SQL + """
SELECT k.file, k.line_no, k.arrived_at, string_split(k.line, chr(9))[1] AS reading_id,
       k.group_id, k.value
FROM k WHERE k.defect IS NULL
"""


def inbox_quarantine_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the inbox and return the typed table; later runs replace re-delivered files."""
    typed, _ = ingest_measurements(load_inbox_lines(spark, root),
                                   out or lasting_folder(spark, "inbox-ingest", table_path(root, "inbox_lines"), grows=True))
    return typed


def inbox_shift(spark: SparkSession, root: str) -> DataFrame:
    """Level of newly arrived values against the known readings, group by group."""
    kept = T.classify_measurements(latest_copies(load_inbox_lines(spark, root)))
    known = spark.read.parquet(table_path(root, "readings"))
    return S.group_shift(kept.where(F.col("defect").isNull()), known, "group_id")


INBOX_SHIFT_SQL = _CLASSIFIED_SQL + """
, a AS (SELECT group_id, count(value) AS n, avg(value) AS m FROM k WHERE defect IS NULL GROUP BY group_id),
b AS (SELECT group_id, count(value) AS n, avg(value) AS m, stddev_pop(value) AS s,
             min(value) < max(value) AS varies FROM readings GROUP BY group_id),
i AS (SELECT group_id FROM a UNION SELECT group_id FROM b)
SELECT i.group_id, coalesce(a.n, 0) AS new_n, a.m AS new_mean, coalesce(b.n, 0) AS known_n,
       b.m AS known_mean, b.s AS known_std, CASE WHEN b.varies THEN (a.m - b.m) / b.s END AS shift
FROM i LEFT JOIN a ON i.group_id IS NOT DISTINCT FROM a.group_id
       LEFT JOIN b ON i.group_id IS NOT DISTINCT FROM b.group_id
"""


def inbox_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How each arrived file's values are distributed against the known readings.

    One row per file and one with a null file for all files together. It finds
    files that look wrong although their mean may not.
    """
    kept = T.classify_measurements(latest_copies(load_inbox_lines(spark, root))).select("file", "value")
    known = spark.read.parquet(table_path(root, "readings"))
    together = distribution_gap(kept, known).select(F.lit(None).cast("string").alias("file"), "*")
    return distribution_gap(kept, known, "file").unionByName(together)


INBOX_DISTRIBUTION_SQL = _CLASSIFIED_SQL + """
, new AS (SELECT file, value FROM k WHERE defect IS NULL UNION ALL SELECT NULL, value FROM k WHERE defect IS NULL),
files AS (SELECT DISTINCT file FROM k UNION ALL SELECT NULL),
known AS (SELECT value FROM readings WHERE value IS NOT NULL),
both_sides AS (SELECT file, value, 1 AS a, 0 AS b FROM new
      UNION ALL SELECT files.file, known.value, 0, 1 FROM files, known),
r AS (SELECT file, value, sum(sum(a)) OVER w AS a, sum(sum(b)) OVER w AS b,
             sum(sum(a)) OVER (PARTITION BY file) AS n, sum(sum(b)) OVER (PARTITION BY file) AS m
      FROM both_sides GROUP BY file, value WINDOW w AS (PARTITION BY file ORDER BY value))
SELECT file, CAST(any_value(n) AS BIGINT) AS n, max(abs(a / nullif(n, 0) - b / nullif(m, 0))) AS gap
FROM r GROUP BY file
"""
