"""Streaming versions of the statistics, bound to the tables.

Each call continues its stream where the last one over the same table stopped, in
a folder that follows from the query and its input, and returns the result over
everything read so far; ``out`` names another folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanstat.plans import inbox as inbox_plans
from spanstat.plans import points as point_plans
from spanstat.plans import readings as reading_plans
from spanstat.plans.points import centroid_set
from spanstat.streaming import aggregates as A
from spanstat.streaming import inbox as I
from spanstat.streaming import levels as L
from spanstat.workspace import lasting_folder, table_path


def readings_streaming_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running summary statistics of readings.value."""
    return A.streaming_summary(spark, table_path(root, "readings"),
                               out or lasting_folder(spark, "stream-summary", table_path(root, "readings"), grows=True))


def readings_streaming_group_stats(spark: SparkSession, root: str,
                                   out: str | None = None) -> DataFrame:
    """Running per-group statistics of readings.value."""
    return A.streaming_group_stats(spark, table_path(root, "readings"),
                                   out or lasting_folder(spark, "stream-groups", table_path(root, "readings"), grows=True))


def readings_streaming_fixed_histogram(spark: SparkSession, root: str,
                                       out: str | None = None) -> DataFrame:
    """Running histogram of readings.value with edges at multiples of 25 from 0."""
    return A.streaming_fixed_histogram(spark, table_path(root, "readings"),
                                       out or lasting_folder(spark, "stream-histogram", table_path(root, "readings"), grows=True), 0.0, 25.0)


def points_streaming_cluster_counts(spark: SparkSession, root: str, set_id: int = 1,
                                    out: str | None = None) -> DataFrame:
    """Running cluster sizes and variations of streamed points against set 1."""
    cents = centroid_set(spark, root, set_id)
    return A.streaming_cluster_counts(spark, table_path(root, "points"),
                                      cents, out or lasting_folder(
                                          spark, "stream-clusters", table_path(root, "points"), cents, grows=True))


def inbox_streaming_daily_stats(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Daily inbox statistics kept current as files arrive."""
    return I.streaming_daily_stats(spark, table_path(root, "inbox_lines"),
                                   out or lasting_folder(spark, "stream-daily", table_path(root, "inbox_lines"), grows=True))


def inbox_incremental_totals(spark: SparkSession, root: str,
                             out: str | None = None) -> DataFrame:
    """Per-file totals maintained as inbox files arrive."""
    return I.incremental_file_totals(spark, table_path(root, "inbox_lines"),
                                     out or lasting_folder(spark, "stream-file-totals", table_path(root, "inbox_lines"), grows=True))


def inbox_level_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Days on which a group's level departs from its past, kept current as files arrive."""
    return L.streaming_level_changes(spark, table_path(root, "inbox_lines"),
                                     out or lasting_folder(spark, "stream-levels", table_path(root, "inbox_lines"), grows=True))


# Reference SQL: after all rows, each stream equals its batch statement.
STREAMING_SUMMARY_SQL = """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max
FROM readings
"""

STREAMING_GROUP_STATS_SQL = reading_plans.GROUP_STATS_SQL

STREAMING_FIXED_HISTOGRAM_SQL = """
WITH m AS (
  SELECT value AS a, CASE WHEN (value % 25.0) <> 0 AND (value % 25.0) < 0
                          THEN value % 25.0 + 25.0 ELSE value % 25.0 END AS r
  FROM readings WHERE value IS NOT NULL
),
b AS (SELECT CAST(round((a - r) / 25.0) AS BIGINT) AS bin FROM m)
SELECT bin, count(*) AS n, 0.0 + bin * 25.0 AS edge_lo FROM b GROUP BY bin
"""

STREAMING_CLUSTER_COUNTS_SQL = point_plans._nearest_sql(1) + """
SELECT cluster, count(*) AS n, sum(sq) AS variation FROM a GROUP BY cluster
"""

STREAMING_DAILY_STATS_SQL = inbox_plans.DAILY_STATS_SQL

INCREMENTAL_TOTALS_SQL = inbox_plans._CLASSIFIED_SQL + """
SELECT file, any_value(arrived_at) AS arrived_at,
       count(*) FILTER (WHERE defect IS NULL) AS n,
       count(*) FILTER (WHERE defect IS NOT NULL) AS bad,
       sum(value) FILTER (WHERE defect IS NULL) AS total,
       sum(value * value) FILTER (WHERE defect IS NULL) AS total_sq,
       min(value) FILTER (WHERE defect IS NULL) AS lo,
       max(value) FILTER (WHERE defect IS NULL) AS hi
FROM k GROUP BY file
"""

LEVEL_CHANGES_SQL = inbox_plans._CLASSIFIED_SQL + """
, v AS (SELECT group_id, value, CAST(strptime(regexp_extract(file, 'inbox-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day
        FROM k WHERE defect IS NULL),
days AS (SELECT group_id, day, count(*) AS n, avg(value) AS mean FROM v GROUP BY group_id, day),
past AS (SELECT d.group_id, d.day, count(v.value) AS earlier_n, avg(v.value) AS earlier_mean,
                stddev_pop(v.value) AS s, min(v.value) < max(v.value) AS varies
         FROM days d LEFT JOIN v ON v.group_id = d.group_id AND v.day < d.day GROUP BY d.group_id, d.day),
r AS (SELECT group_id, day, n, mean, earlier_n, earlier_mean,
             CASE WHEN varies THEN (mean - earlier_mean) * sqrt(n) / s END AS score
      FROM days JOIN past USING (group_id, day))
SELECT *, coalesce(earlier_n >= 30 AND abs(score) > 3, false) AS changed FROM r
"""
