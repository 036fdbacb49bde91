"""Statistics of the ``readings`` table (reading_id, group_id, value).

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; selection-based ones (exact medians, ranks, global positions)
run their narrowing passes while building it. Reference SQL for DuckDB, over
the tables registered as views under their names, sits beside each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.operators import histogram as H
from spanstat.operators import ranks as R
from spanstat.operators import stats as S
from spanstat.operators.fitted_bins import fitted_histogram
from spanstat.workspace import job_folder, table_path

BINS = 10


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "readings"))


# Shared DuckDB fragment: the float floor quotient binning over one range.
_BINNED_SQL = """
WITH r AS (
  SELECT min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0 AS w
  FROM readings WHERE value IS NOT NULL
),
b AS (
  SELECT CASE WHEN r.w = 0 THEN 0
              ELSE CAST(round(((value - r.lo) - ((value - r.lo) % r.w)) / r.w) AS INTEGER)
         END AS bin
  FROM readings, r WHERE value IS NOT NULL
)
"""


def readings_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, population variance and std, min and max of readings.value."""
    return S.summary_stats(load_readings(spark, root), "value")


SUMMARY_STATS_SQL = """
SELECT count(value) AS n, avg(value) AS mean, var_pop(value) AS variance,
       stddev_pop(value) AS std, min(value) AS min, max(value) AS max
FROM readings
"""


def readings_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable totals of readings.value."""
    return S.value_totals(load_readings(spark, root), "value")


VALUE_TOTALS_SQL = """
SELECT count(value) AS n, sum(value) AS total, sum(value * value) AS total_sq,
       min(value) AS lo, max(value) AS hi
FROM readings
"""


def readings_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per group_id: n, mean, population std, min and max."""
    return S.group_stats(load_readings(spark, root), "group_id", "value")


GROUP_STATS_SQL = """
SELECT group_id, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max
FROM readings GROUP BY group_id
"""


def readings_group_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per group_id mergeable totals."""
    return S.group_value_totals(load_readings(spark, root), "group_id", "value")


GROUP_VALUE_TOTALS_SQL = """
SELECT group_id, count(value) AS n, sum(value) AS total, sum(value * value) AS total_sq,
       min(value) AS lo, max(value) AS hi
FROM readings GROUP BY group_id
"""


def readings_assign_bins(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its equal-width bin over the whole column."""
    df = load_readings(spark, root)
    return H.assign_bins(df, "value", BINS).select("reading_id", "group_id", "value", "bin")


ASSIGN_BINS_SQL = """
WITH r AS (
  SELECT min(value) AS lo, (max(value) - min(value)) / 10.0 AS w FROM readings
)
SELECT reading_id, group_id, value,
       CASE WHEN value IS NULL THEN NULL WHEN r.w = 0 THEN 0
            ELSE CAST(round(((value - r.lo) - ((value - r.lo) % r.w)) / r.w) AS INTEGER)
       END AS bin
FROM readings, r
"""


def readings_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the non-empty bins, extra bin kept."""
    return H.histogram(load_readings(spark, root), "value", BINS)


HISTOGRAM_SQL = _BINNED_SQL + "SELECT bin, count(*) AS n FROM b GROUP BY bin"


def readings_histogram_edges(spark: SparkSession, root: str) -> DataFrame:
    """The eleven bin boundaries and the width."""
    return H.histogram_edges(load_readings(spark, root), "value", BINS)


HISTOGRAM_EDGES_SQL = """
WITH r AS (SELECT min(value) AS lo, (max(value) - min(value)) / 10.0 AS w,
                  count(value) AS n FROM readings)
SELECT CAST(e AS INTEGER) AS edge, r.lo + e * r.w AS boundary, r.w AS width
FROM r, range(0, 11) t(e) WHERE r.n > 0
"""


def readings_dense_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Exactly ten counts, zeros included, extra bin folded into the last."""
    return H.dense_histogram(load_readings(spark, root), "value", BINS)


DENSE_HISTOGRAM_SQL = _BINNED_SQL + """
SELECT CAST(k.i AS INTEGER) AS bin, CAST(count(b.bin) AS BIGINT) AS n
FROM range(0, 10) k(i) LEFT JOIN b ON least(b.bin, 9) = k.i
GROUP BY k.i
"""


def readings_cumulative_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty bins with running totals."""
    return H.cumulative_histogram(load_readings(spark, root), "value", BINS)


CUMULATIVE_HISTOGRAM_SQL = _BINNED_SQL + """,
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT bin, n, CAST(sum(n) OVER (ORDER BY bin) AS BIGINT) AS cum_n FROM c
"""


def readings_histogram_median(spark: SparkSession, root: str) -> DataFrame:
    """Histogram-interpolated median estimate."""
    return H.histogram_median(load_readings(spark, root), "value", BINS)


HISTOGRAM_MEDIAN_SQL = """
WITH r AS (
  SELECT count(value) AS n, min(value) AS lo, max(value) AS hi,
         (max(value) - min(value)) / 10.0 AS w
  FROM readings
),
b AS (
  SELECT CASE WHEN r.w = 0 THEN 0
              ELSE CAST(round(((value - r.lo) - ((value - r.lo) % r.w)) / r.w) AS INTEGER)
         END AS bin
  FROM readings, r WHERE value IS NOT NULL
),
c AS (SELECT bin, count(*) AS nb FROM b GROUP BY bin),
cum AS (SELECT bin, nb, sum(nb) OVER (ORDER BY bin) AS cb FROM c),
pick AS (
  SELECT bin, nb, cb FROM cum, r WHERE cb >= floor(r.n / 2) ORDER BY bin LIMIT 1
)
SELECT r.n,
       CASE WHEN r.n = 0 THEN NULL
            WHEN pick.bin = 10 OR r.w = 0 THEN r.hi
            ELSE r.lo + (pick.bin + 1) * r.w - (pick.cb - floor(r.n / 2)) / pick.nb * r.w
       END AS estimate
FROM r LEFT JOIN pick ON TRUE
"""


def readings_exact_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median by distributed selection (no task holds all values)."""
    return R.exact_median(load_readings(spark, root), "value")


EXACT_MEDIAN_SQL = """
SELECT count(value) AS n, median(value) AS median FROM readings
"""


def readings_sort_values(spark: SparkSession, root: str) -> DataFrame:
    """Global ascending order with 0-based positions."""
    return R.sort_values(load_readings(spark, root), "value")


SORT_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS position, value
FROM readings WHERE value IS NOT NULL
"""


def readings_value_at_rank(spark: SparkSession, root: str) -> DataFrame:
    """Exact values at the minimum, quartile positions and maximum."""
    return R.value_at_rank(load_readings(spark, root), "value")


VALUE_AT_RANK_SQL = """
WITH v AS (
  SELECT value, row_number() OVER (ORDER BY value) - 1 AS pos
  FROM readings WHERE value IS NOT NULL
),
n AS (SELECT count(*) AS n FROM v),
f AS (SELECT * FROM (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) t(fraction))
SELECT f.fraction, CAST(floor(f.fraction * (n.n - 1)) AS BIGINT) AS position, v.value
FROM f, n, v WHERE n.n > 0 AND v.pos = floor(f.fraction * (n.n - 1))
"""


def readings_group_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per group, counts of its non-empty bins over its own range."""
    return H.histogram(load_readings(spark, root), "value", BINS, by="group_id")


GROUP_HISTOGRAM_SQL = """
WITH r AS (
  SELECT group_id, min(value) AS lo, (max(value) - min(value)) / 10.0 AS w
  FROM readings WHERE value IS NOT NULL GROUP BY group_id
)
SELECT x.group_id,
       CASE WHEN r.w = 0 THEN 0
            ELSE CAST(round(((x.value - r.lo) - ((x.value - r.lo) % r.w)) / r.w) AS INTEGER)
       END AS bin,
       count(*) AS n
FROM readings x JOIN r ON x.group_id IS NOT DISTINCT FROM r.group_id
WHERE x.value IS NOT NULL
GROUP BY 1, 2
"""


def readings_group_exact_median(spark: SparkSession, root: str) -> DataFrame:
    """Per group exact median, the hot group narrowed like any other."""
    return R.exact_median(load_readings(spark, root), "value", by="group_id")


GROUP_EXACT_MEDIAN_SQL = """
SELECT group_id, count(value) AS n, median(value) AS median FROM readings GROUP BY group_id
"""


def readings_group_median_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per group histogram median estimate over its own ten bins."""
    return H.histogram_median(load_readings(spark, root), "value", BINS, by="group_id")


GROUP_MEDIAN_ESTIMATE_SQL = """
WITH r AS (
  SELECT group_id, count(value) AS n, min(value) AS lo, max(value) AS hi,
         (max(value) - min(value)) / 10.0 AS w
  FROM readings GROUP BY group_id
),
b AS (
  SELECT x.group_id,
         CASE WHEN r.w = 0 THEN 0
              ELSE CAST(round(((x.value - r.lo) - ((x.value - r.lo) % r.w)) / r.w) AS INTEGER)
         END AS bin
  FROM readings x JOIN r ON x.group_id IS NOT DISTINCT FROM r.group_id
  WHERE x.value IS NOT NULL
),
c AS (SELECT group_id, bin, count(*) AS nb FROM b GROUP BY 1, 2),
cum AS (SELECT group_id, bin, nb,
               sum(nb) OVER (PARTITION BY group_id ORDER BY bin) AS cb FROM c),
pick AS (
  SELECT cum.* FROM cum JOIN r ON cum.group_id IS NOT DISTINCT FROM r.group_id
  WHERE cb >= floor(r.n / 2)
  QUALIFY row_number() OVER (PARTITION BY cum.group_id ORDER BY bin) = 1
)
SELECT r.group_id, r.n,
       CASE WHEN r.n = 0 THEN NULL
            WHEN pick.bin = 10 OR r.w = 0 THEN r.hi
            ELSE r.lo + (pick.bin + 1) * r.w - (pick.cb - floor(r.n / 2)) / pick.nb * r.w
       END AS estimate
FROM r LEFT JOIN pick ON r.group_id IS NOT DISTINCT FROM pick.group_id
"""


def readings_median_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    """Histogram estimate against the exact median, measured in bin widths."""
    df = load_readings(spark, root)
    est = H.histogram_median_with_width(df, "value", BINS)
    med = R.exact_median(df, "value").withColumnRenamed("n", "_n2")
    both = est.join(med, F.lit(True))
    err = F.abs(F.col("estimate") - F.col("median"))
    return both.select(
        "n", "estimate", "median", err.alias("abs_error"),
        F.when(F.col("n") > 0, F.col("width")).alias("width"),
        (err <= F.col("width")).alias("within_bin"))


MEDIAN_ESTIMATE_ERROR_SQL = f"""
WITH e AS ({HISTOGRAM_MEDIAN_SQL}),
x AS ({EXACT_MEDIAN_SQL}),
w AS (SELECT (max(value) - min(value)) / 10.0 AS width FROM readings)
SELECT e.n, e.estimate, x.median, abs(e.estimate - x.median) AS abs_error,
       CASE WHEN e.n > 0 THEN w.width END AS width,
       abs(e.estimate - x.median) <= w.width AS within_bin
FROM e, x, w
"""


def readings_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Median within a rank error of 0.001 N, one bounded-memory pass."""
    q = R.approx_quantiles(load_readings(spark, root), "value", [0.5], 0.001)
    return q.select("n", F.when(F.col("n") > 0, F.col("q")[0]).alias("median"))


def readings_approx_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Per group median within a rank error of 0.01 of the group's size."""
    q = R.approx_quantiles(load_readings(spark, root), "value", [0.5], 0.01, by="group_id")
    return q.select("group_id", "n", F.when(F.col("n") > 0, F.col("q")[0]).alias("median"))


def readings_approx_deciles(spark: SparkSession, root: str) -> DataFrame:
    """The nine deciles within a rank error of 0.001 N."""
    fr = [i / 10 for i in range(1, 10)]
    q = R.approx_quantiles(load_readings(spark, root), "value", fr, 0.001)
    return q.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in fr]).alias("q"),
                               F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def readings_group_value_at_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per group exact minimum, quartile positions and maximum of readings.value."""
    return R.group_value_at_rank(load_readings(spark, root), "value", "group_id")


GROUP_VALUE_AT_RANK_SQL = """
WITH v AS (
  SELECT group_id, value,
         row_number() OVER (PARTITION BY group_id ORDER BY value) - 1 AS pos,
         count(*) OVER (PARTITION BY group_id) AS n
  FROM readings WHERE value IS NOT NULL
),
f AS (SELECT * FROM (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) t(fraction))
SELECT v.group_id, f.fraction, CAST(v.pos AS BIGINT) AS position, v.value
FROM v, f WHERE v.pos = floor(f.fraction * (v.n - 1))
"""


def readings_group_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings over three standard deviations from their group's mean."""
    return S.outliers(load_readings(spark, root), "group_id").select("reading_id", "group_id", "value", "score")


GROUP_OUTLIERS_SQL = """
WITH g AS (SELECT group_id, avg(value) AS m, stddev_pop(value) AS s FROM readings
           GROUP BY group_id HAVING min(value) < max(value))
SELECT r.reading_id, r.group_id, r.value, (r.value - g.m) / g.s AS score
FROM readings r JOIN g ON r.group_id IS NOT DISTINCT FROM g.group_id
WHERE abs((r.value - g.m) / g.s) > 3
"""


def clean_readings(readings: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write one row per reading id to ``out/clean`` and contradictory ids to ``out/conflicts``.

    Both have reading_id, group_id, value and copies, the number of equal rows.
    An id whose rows differ in group or value is a conflict; each of its distinct
    rows is kept there. Fails if ``out`` holds tables already.
    """
    spark = readings.sparkSession
    distinct = readings.groupBy("reading_id", "group_id", "value").agg(F.count("*").alias("copies"))
    row = F.struct("group_id", "value", "copies")
    # One value per id is enough, since only ids with a single distinct row use it.
    ids = distinct.groupBy("reading_id").agg(F.count("*").alias("versions"), F.min(row).alias("row"))
    ids.where("versions = 1").select("reading_id", "row.*").write.parquet(f"{out}/clean")
    distinct.join(ids.where("versions > 1").select("reading_id"), "reading_id", "left_semi").write.parquet(f"{out}/conflicts")
    return spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/conflicts")


def readings_cleanup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings without repeats and contradictory ids; each run writes its own folder."""
    return clean_readings(load_readings(spark, root), out or job_folder(spark, "readings-cleanup"))[0]


CLEANUP_SQL = """
WITH d AS (SELECT reading_id, group_id, value, count(*) AS copies FROM readings GROUP BY ALL)
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY reading_id) = 1
"""


def readings_fitted_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The ten bins of readings.value that vary least around their means."""
    return fitted_histogram(load_readings(spark, root), "value", BINS)
