"""Jobs over measurement text files (the ``measure_lines`` table of raw lines).

Every line must split on tab into exactly three fields with a finite numeric
value; a single malformed line fails the whole job. Repeated lines count each
time. Statistics come from Spark's aggregates over the parsed value column.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.operators import histogram as H
from spanstat.operators import ranks as R
from spanstat.operators import stats as S
from spanstat.sources import text as T
from spanstat.workspace import checkpoint_root, lasting_folder, table_path

BINS = 10


def load_measure_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "measure_lines"))


def parsed_measurements(spark: SparkSession, root: str) -> DataFrame:
    """file, line_no, reading_id, group_id, value of every line (strict)."""
    return T.parse_measurements(load_measure_lines(spark, root))


def measure_files_read(spark: SparkSession, root: str) -> DataFrame:
    """The typed lines: file, line_no, reading_id, group_id, value."""
    return parsed_measurements(spark, root).select(
        "file", "line_no", "reading_id", "group_id", "value")


def summary_of(values: DataFrame) -> DataFrame:
    """n, mean, population std, min and max of ``value``."""
    return values.agg(*S.stats_columns(F.col("value")))


def measure_files_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population std, min and max of the value field."""
    return summary_of(parsed_measurements(spark, root))


# Reference SQL: the same parsing of well-formed lines.
_PARSED_SQL = """
WITH m AS (
  SELECT file, line_no, split_part(line, chr(9), 1) AS reading_id,
         split_part(line, chr(9), 2) AS group_id,
         CAST(trim(split_part(line, chr(9), 3), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS value
  FROM measure_lines
)
"""

READ_SQL = _PARSED_SQL + "SELECT file, line_no, reading_id, group_id, value FROM m"

SUMMARY_SQL = _PARSED_SQL + """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max FROM m
"""


def timed_summary(spark: SparkSession, lines: DataFrame, log_dir: str,
                  workers: int | None = None, start: float | None = None) -> DataFrame:
    """The summary job, timed from ``start`` (a ``time.time()``, by default the call) to the result, appending ``workers seconds``
    to the timing log folder ``log_dir`` (one new file per run, never rewriting
    earlier ones). Returns the statistics with workers and seconds."""
    start = time.time() if start is None else start
    workers = int(workers or spark.sparkContext.defaultParallelism)
    if workers < 1:
        raise ValueError("workers must be positive")
    row = summary_of(T.parse_measurements(lines)).first()
    seconds = time.time() - start
    append_timing(spark, log_dir, workers, seconds)
    return spark.createDataFrame(
        [(row["n"], row["mean"], row["std"], row["min"], row["max"], workers, seconds)],
        "n bigint, mean double, std double, min double, max double, workers int, seconds double")


def append_timing(spark: SparkSession, log_dir: str, workers: int, seconds: float) -> None:
    """Append one ``workers seconds`` line as its own file in ``run=<ns>`` order."""
    stamp = f"{time.time_ns():020d}"
    spark.createDataFrame([(f"{workers} {seconds!r}", stamp)], "line string, run string") \
        .coalesce(1).write.mode("append").partitionBy("run").text(log_dir)


def read_timing_log(spark: SparkSession, log_dir: str, name: str = "timing.log") -> DataFrame:
    """A timing log folder as log, line_no, workers, seconds (lines in run order)."""
    from pyspark.sql import Window
    lines = spark.read.text(log_dir).select(
        F.lit(name).alias("log"), F.col("run"), F.col("value").alias("line"))
    numbered = lines.select(
        "log", (F.row_number().over(Window.partitionBy("log").orderBy("run")) - 1)
        .cast("int").alias("line_no"), "line")
    return T.parse_run_logs(numbered)


def measure_files_timed_summary(spark: SparkSession, root: str, workers: int | None = None,
                                log_dir: str | None = None, start: float | None = None) -> DataFrame:
    """The timed summary job over the measurement lines, opening the table included.

    A job of its own passes the time at which its process began as ``start``, so
    that Spark's start-up counts as well. Runs over the same table share one log.
    """
    start = time.time() if start is None else start
    log_dir = log_dir or lasting_folder(spark, "timing-log", table_path(root, "measure_lines"), grows=True)
    return timed_summary(spark, load_measure_lines(spark, root), log_dir, workers, start)


def _range_and_stats(values: DataFrame) -> DataFrame:
    """One pass: the histogram range together with mean, population std, min and max."""
    v = F.col("value")
    return H.value_ranges(values, "value", BINS, extra=[
        F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")])


def measure_files_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram with edges, and the whole-input statistics on every row.

    Two passes over the text: range and statistics together, then the bins.
    """
    values = parsed_measurements(spark, root).select("value")
    counts = H.binned_counts(values, "value", BINS, _range_and_stats(values))
    return counts.select(
        "bin", "n",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("edge_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("edge_hi"),
        "mean", "std", "min", "max")


def measure_files_median_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics with the histogram median estimate.

    Two passes over the text: the one-row range and statistics are computed
    first and reused as a local table by the binning pass and the estimate.
    """
    values = parsed_measurements(spark, root).select("value")
    ranged = _range_and_stats(values)
    rng = spark.createDataFrame([ranged.first()], ranged.schema)
    est = H.histogram_median_with_width(values, "value", BINS, rng)
    return est.select("n", "mean", "std", "min", "max",
                      F.col("estimate").alias("median_estimate"))


_BINNED_SQL = _PARSED_SQL + """,
r AS (
  SELECT count(value) AS n, min(value) AS lo, max(value) AS hi,
         (max(value) - min(value)) / 10.0 AS w, avg(value) AS mean,
         stddev_pop(value) AS std
  FROM m
),
b AS (
  SELECT CASE WHEN r.w = 0 THEN 0
              ELSE CAST(round(((value - r.lo) - ((value - r.lo) % r.w)) / r.w) AS INTEGER)
         END AS bin
  FROM m, r
)
"""

HISTOGRAM_SQL = _BINNED_SQL + """
SELECT b.bin, count(*) AS n, any_value(r.lo) + b.bin * any_value(r.w) AS edge_lo,
       any_value(r.lo) + (b.bin + 1) * any_value(r.w) AS edge_hi,
       any_value(r.mean) AS mean, any_value(r.std) AS std, any_value(r.lo) AS min,
       any_value(r.hi) AS max
FROM b, r GROUP BY b.bin
"""

MEDIAN_ESTIMATE_SQL = _BINNED_SQL + """,
c AS (SELECT bin, count(*) AS nb FROM b GROUP BY bin),
cum AS (SELECT bin, nb, sum(nb) OVER (ORDER BY bin) AS cb FROM c),
pick AS (SELECT bin, nb, cb FROM cum, r WHERE cb >= floor(r.n / 2) ORDER BY bin LIMIT 1)
SELECT r.n, r.mean, r.std, r.lo AS min, r.hi AS max,
       CASE WHEN r.n = 0 THEN NULL
            WHEN pick.bin = 10 OR r.w = 0 THEN r.hi
            ELSE r.lo + (pick.bin + 1) * r.w - (pick.cb - floor(r.n / 2)) / pick.nb * r.w
       END AS median_estimate
FROM r LEFT JOIN pick ON TRUE
"""


def measure_files_exact_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the value field by distributed selection.

    The text is parsed once; the passes of the selection read the kept values.
    """
    checkpoint_root(spark)
    return R.exact_median(parsed_measurements(spark, root).select("value").checkpoint(), "value")


EXACT_MEDIAN_SQL = _PARSED_SQL + "SELECT count(value) AS n, median(value) AS median FROM m"


def measure_files_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per group (second field, exact): n, mean, population std, min, max."""
    return S.group_stats(parsed_measurements(spark, root), "group_id", "value")


GROUP_SUMMARY_SQL = _PARSED_SQL + """
SELECT group_id, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max FROM m GROUP BY group_id
"""


def measure_files_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file: n, mean, population std, min, max."""
    return S.group_stats(parsed_measurements(spark, root), "file", "value")


FILE_SUMMARY_SQL = _PARSED_SQL + """
SELECT file, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max FROM m GROUP BY file
"""


def measure_files_file_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per file mergeable totals."""
    return S.group_value_totals(parsed_measurements(spark, root), "file", "value")


FILE_TOTALS_SQL = _PARSED_SQL + """
SELECT file, count(value) AS n, sum(value) AS total, sum(value * value) AS total_sq,
       min(value) AS lo, max(value) AS hi FROM m GROUP BY file
"""
