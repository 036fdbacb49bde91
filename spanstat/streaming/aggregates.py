"""Running statistics maintained with Structured Streaming.

Tables are read as file streams; each query keeps its progress and state in a
checkpoint folder, so a stopped query restarts where it left off without
counting a row twice or missing one. Aggregates are Spark's own streaming
aggregations (state holds count, central moments, min and max per key), and
each micro-batch writes the complete current result to a Parquet folder. The
result has one row per key, so rewriting it is proportional to the number of
groups, bins or clusters, never to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanstat.operators import kmeans as K
from spanstat.operators.histogram import fixed_bin
from spanstat.operators.stats import stats_columns
from spanstat.workspace import path_exists, stream_path


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (a folder or a single file) as a file stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(stream_path(path))


def run_complete(result: DataFrame, out: str, schema: StructType | str) -> DataFrame:
    """Run a streaming aggregate over everything available, then read its result.

    The query uses ``out/checkpoint`` for its offsets and state and rewrites
    ``out/result`` with the complete aggregate after each micro-batch.
    """
    spark = result.sparkSession
    result_path = f"{out}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (result.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(result_path)


def summary_stream(stream: DataFrame, col: str = "value") -> DataFrame:
    """Running n, mean, population std, min and max."""
    return stream.agg(*stats_columns(F.col(col)))


def group_stats_stream(stream: DataFrame, by: str = "group_id", col: str = "value") -> DataFrame:
    """Running per-group n, mean, population std, min and max."""
    return stream.groupBy(by).agg(*stats_columns(F.col(col)))


def fixed_histogram_stream(stream: DataFrame, col: str, lo: float, width: float) -> DataFrame:
    """Running counts per fixed-width bin."""
    return (stream.where(F.col(col).isNotNull())
            .groupBy(fixed_bin(F.col(col), lo, width).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def cluster_counts_stream(stream: DataFrame, cents: K.Centroids,
                          vector: str = "features") -> DataFrame:
    """Running size and variation per cluster for points scored against fixed centroids."""
    pts = K.check_dims(K.non_empty(stream, vector), K.dims_of(cents), vector)
    best = K.nearest(vector, cents)
    scored = pts.select(best["cluster"].alias("cluster"), best["sq_dist"].alias("sq_dist"))
    return scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("sq_dist").alias("variation"))


SUMMARY_SCHEMA = "n bigint, mean double, std double, min double, max double"
GROUP_SCHEMA = "group_id string, n bigint, mean double, std double, min double, max double"
HISTOGRAM_SCHEMA = "bin bigint, n bigint"
CLUSTER_SCHEMA = "cluster int, n bigint, variation double"


def streaming_summary(spark: SparkSession, path: str, out: str,
                      max_files: int | None = None) -> DataFrame:
    """Summary statistics of ``value`` kept by a checkpointed stream."""
    res = run_complete(summary_stream(read_stream(spark, path, max_files)), out, SUMMARY_SCHEMA)
    return res.select("n", "mean", "std", "min", "max")


def streaming_group_stats(spark: SparkSession, path: str, out: str,
                          max_files: int | None = None) -> DataFrame:
    """Per-group statistics of ``value`` kept by a checkpointed stream."""
    res = run_complete(group_stats_stream(read_stream(spark, path, max_files)), out, GROUP_SCHEMA)
    return res.select("group_id", "n", "mean", "std", "min", "max")


def streaming_fixed_histogram(spark: SparkSession, path: str, out: str, lo: float = 0.0,
                              width: float = 25.0, max_files: int | None = None) -> DataFrame:
    """Fixed-edge histogram of ``value`` kept by a checkpointed stream."""
    res = run_complete(fixed_histogram_stream(read_stream(spark, path, max_files), "value", lo,
                                              width), out, HISTOGRAM_SCHEMA)
    return res.select("bin", "n", (F.lit(float(lo)) + F.col("bin") * F.lit(float(width)))
                      .alias("edge_lo"))


def streaming_cluster_counts(spark: SparkSession, path: str, cents: K.Centroids, out: str,
                             max_files: int | None = None) -> DataFrame:
    """Cluster sizes and variations of streamed points against fixed centroids."""
    res = run_complete(cluster_counts_stream(read_stream(spark, path, max_files), cents), out,
                       CLUSTER_SCHEMA)
    return res.select("cluster", "n", "variation")
