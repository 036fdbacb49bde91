"""Quantiles of arriving measurement files from small stored summaries.

Each file is read once, into a sketch whose size doesn't grow with the file. The
sketches merge, so the deciles of a day, or of all days, follow without reading any
file again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.plans.inbox import file_day, latest_arrivals, load_inbox_lines
from spanstat.sources import text as T
from spanstat.workspace import broadcast_if_small, lasting_folder, path_exists, stored, table_path

# Accuracy of the sketches: ranks are off by about 0.2 % of the values, and files with fewer values are kept whole.
SKETCH_SIZE = 2000


def file_summaries(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current summary of each file: file, arrived_at, n and sketch (null without values)."""
    path = f"{folder}/summaries"
    if not path_exists(spark, path):
        return None
    newest = F.max_by(F.struct("arrived_at", "n", "sketch"), "arrived_at")
    return spark.read.parquet(path).groupBy("file").agg(newest.alias("s")).select("file", "s.*")


def summarise_new_files(lines: DataFrame, folder: str) -> DataFrame | None:
    """Store a summary of every file copy that has arrived since the last run; return all current ones.

    A copy that arrived later replaces the summary of the earlier one, even if it has no
    well-formed line. Other files' lines are not read. A run that was stopped leaves no
    summaries, or all of them, and the next run goes on from there.
    """
    spark = lines.sparkSession
    copies = latest_arrivals(lines)
    known = file_summaries(spark, folder)
    if known is not None:
        seen = known.select("file", F.col("arrived_at").alias("seen"))
        copies = copies.join(seen, "file", "left").where("seen IS NULL OR arrived_at > seen").drop("seen")
    copies = stored(copies, "arrived")
    since = copies.agg(F.min("arrived_at")).first()[0]
    if since is not None:
        # The first condition reaches the scan, which skips what arrived earlier.
        fresh = lines.where(F.col("arrived_at") >= F.lit(since)).join(broadcast_if_small(copies), ["file", "arrived_at"], "left_semi")
        value = F.col("value")
        (T.classify_measurements(fresh).groupBy("file", "arrived_at")
         .agg(F.count(value).alias("n"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
         .withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))
         .write.mode("append").parquet(f"{folder}/summaries"))
    return file_summaries(spark, folder)


def quantiles_by_day(summaries: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Per day, and for all days together (null): day, q, n and the value at fraction q."""
    days = F.array(file_day(F.col("file")), F.lit(None).cast("date"))
    merged = (summaries.where("n > 0").select(F.explode(days).alias("day"), "n", "sketch").groupBy("day")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    q = F.array(*[F.lit(float(f)) for f in fractions])
    pairs = F.arrays_zip(q.alias("q"), F.kll_sketch_get_quantile_double("sketch", q).alias("value"))
    return merged.select("day", "n", F.explode(pairs).alias("p")).select("day", "p.q", "n", "p.value")


def inbox_daily_quantiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deciles of each day's arrived values. Later runs read only files that arrived since."""
    folder = out or lasting_folder(spark, "file-summaries", table_path(root, "inbox_lines"), grows=True)
    summaries = summarise_new_files(load_inbox_lines(spark, root), folder)
    if summaries is None:
        return spark.createDataFrame([], "day date, q double, n bigint, value double")
    return quantiles_by_day(summaries, [i / 10 for i in range(1, 10)])
