"""Per-file totals of arriving measurement files, kept by a stream.

The inbox is read as a stream in arrival order. Each micro-batch aggregates
its lines per delivered copy (file, arrival) into count, malformed count, sum,
sum of squares, min, max, mean and the sum of squared deviations, merges them
into the per-file table (parts of one copy split over batches add up exactly;
central moments merge with Chan's formula), and keeps only each file's latest
copy, so a re-delivered file replaces its earlier contribution.

The per-file table is written as one version per batch id under
``out/files/batch=N``. A batch always starts from the newest version below its
own id, so if the query stops after writing a version but before committing
the batch, the replayed batch rewrites the same version from the same input:
restarts never count a line twice. The table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.plans.inbox import copy_totals, daily_from_file_totals, merge_copies
from spanstat.streaming.aggregates import read_stream
from spanstat.workspace import path_exists

FILE_TOTALS_SCHEMA = ("file string, arrived_at timestamp_ntz, n bigint, bad bigint, "
                      "total double, total_sq double, lo double, hi double, "
                      "mean double, m2 double")


def _previous_version(spark: SparkSession, files_path: str, batch_id: int) -> DataFrame:
    empty = spark.createDataFrame([], FILE_TOTALS_SCHEMA)
    if not path_exists(spark, files_path):
        return empty
    versions = spark.read.parquet(files_path)
    older = versions.where(F.col("batch") < batch_id)
    last = older.agg(F.max("batch")).first()[0]
    if last is None:
        return empty
    return older.where(F.col("batch") == last).drop("batch")


def run_file_totals(spark: SparkSession, path: str, out: str,
                    max_files: int | None = None) -> DataFrame:
    """Run the per-file totals stream over everything available; return the
    current per-file table (one row per file, its latest copy)."""
    files_path = f"{out}/files"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        prev = _previous_version(spark, files_path, batch_id)
        merged = merge_copies(prev.unionByName(copy_totals(batch)))
        merged.write.mode("overwrite").parquet(f"{files_path}/batch={batch_id}")

    stream = read_stream(spark, path, max_files).select("file", "line_no", "arrived_at", "line")
    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _previous_version(spark, files_path, 1 << 62)


def incremental_file_totals(spark: SparkSession, path: str, out: str,
                            max_files: int | None = None) -> DataFrame:
    """Per file from its latest copy: arrived_at, n, bad, total, total_sq, lo, hi."""
    return run_file_totals(spark, path, out, max_files).select(
        "file", "arrived_at", "n", "bad", "total", "total_sq", "lo", "hi")


def streaming_daily_stats(spark: SparkSession, path: str, out: str,
                          max_files: int | None = None) -> DataFrame:
    """Daily statistics kept current by the per-file totals stream."""
    return daily_from_file_totals(run_file_totals(spark, path, out, max_files))
