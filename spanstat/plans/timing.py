"""Speedup analysis over timing logs (the ``run_log_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.operators import runs as U
from spanstat.sources import text as T
from spanstat.workspace import table_path


def load_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed timing lines: log, line_no, workers, seconds (bad lines fail)."""
    return T.parse_run_logs(spark.read.parquet(table_path(root, "run_log_lines")))


def run_logs_read(spark: SparkSession, root: str) -> DataFrame:
    """log, line_no, workers, seconds."""
    return load_run_logs(spark, root).select("log", "line_no", "workers", "seconds")


READ_SQL = """
SELECT log, line_no,
       CAST(regexp_extract(line, '^\\s*([+-]?[0-9]+)\\s+(\\S+)\\s*$', 1) AS INTEGER) AS workers,
       CAST(regexp_extract(line, '^\\s*([+-]?[0-9]+)\\s+(\\S+)\\s*$', 2) AS DOUBLE) AS seconds
FROM run_log_lines
"""


def run_logs_speedup(spark: SparkSession, root: str) -> DataFrame:
    """Every run's speedup over its experiment's baseline run."""
    return U.speedup(load_run_logs(spark, root)).select(
        "log", "line_no", "experiment", "workers", "seconds", "speedup")


_BASED_SQL = """
WITH r AS (""" + READ_SQL + """),
e AS (SELECT *, CAST(floor(line_no / 6) AS INTEGER) AS experiment FROM r),
b AS (
  SELECT *, first_value(workers) OVER w AS baseline_workers,
            first_value(seconds) OVER w AS baseline_seconds
  FROM e WINDOW w AS (PARTITION BY log, experiment ORDER BY workers, seconds
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
"""

SPEEDUP_SQL = _BASED_SQL + """
SELECT log, line_no, experiment, workers, seconds,
       CASE WHEN seconds = 0 THEN NULL ELSE baseline_seconds / seconds END AS speedup
FROM b
"""


def run_logs_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Speedup and parallel efficiency of every run."""
    return U.efficiency(load_run_logs(spark, root)).select(
        "log", "line_no", "experiment", "workers", "speedup", "efficiency")


EFFICIENCY_SQL = _BASED_SQL + """,
s AS (SELECT *, CASE WHEN seconds = 0 THEN NULL ELSE baseline_seconds / seconds END AS speedup
      FROM b)
SELECT log, line_no, experiment, workers, speedup,
       speedup * baseline_workers / workers AS efficiency
FROM s
"""


def run_logs_experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per experiment: baseline, best speedup and who reached it."""
    return U.experiment_summary(load_run_logs(spark, root))


EXPERIMENT_SUMMARY_SQL = _BASED_SQL + """,
s AS (SELECT *, CASE WHEN seconds = 0 THEN NULL ELSE baseline_seconds / seconds END AS speedup
      FROM b),
best AS (
  SELECT log, experiment, speedup AS best_speedup, workers AS best_workers FROM s
  WHERE speedup IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY log, experiment ORDER BY speedup DESC, workers) = 1
)
SELECT s.log, s.experiment, count(*) AS runs, any_value(baseline_workers) AS baseline_workers,
       any_value(baseline_seconds) AS baseline_seconds, max(workers) AS max_workers,
       any_value(best.best_speedup) AS best_speedup, any_value(best.best_workers) AS best_workers
FROM s LEFT JOIN best USING (log, experiment)
GROUP BY s.log, s.experiment
"""


def run_logs_amdahl_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares serial fraction of Amdahl's law per experiment."""
    return U.amdahl_fit(load_run_logs(spark, root))


def run_logs_scaling_report(spark: SparkSession, root: str) -> DataFrame:
    """Speedup and throughput for every data size and number of workers."""
    sizes = spark.read.parquet(table_path(root, "run_log_sizes"))
    runs = U.speedup(load_run_logs(spark, root)).withColumn("experiment", F.col("experiment").cast("bigint"))
    timed = F.col("seconds") > 0
    return runs.join(sizes, ["log", "experiment"], "left").groupBy("data_rows", "workers").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(timed).alias("timed"),
        F.avg(F.when(timed, F.col("speedup"))).alias("mean_speedup"),
        F.try_divide(F.col("data_rows") * F.count_if(timed), F.sum(F.when(timed, F.col("seconds")))).alias("throughput"))
