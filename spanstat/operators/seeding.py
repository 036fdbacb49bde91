"""k-means++ seeding: starting centroids that lie far from each other."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from spanstat.operators.kmeans import assign_clusters, check_dims, non_empty, vector_length


def kmeans_plus_plus(points: DataFrame, k: int = 3, seed: int = 0, id_col: str = "point_id",
                     vector: str = "features") -> DataFrame:
    """Draw ``k`` rows as centroids: cluster, ``id_col``, centroid, sq_dist and cost.

    The first row is drawn uniformly, each further one with a probability in
    proportion to its squared distance to the nearest centroid so far
    (``sq_dist``). ``cost`` sums these distances over all rows once the row has
    joined. Rows race for each draw: the least of -ln(u) / weight wins, where u
    is a hash of seed, draw and row, so the order of rows and their partitions
    don't matter and only one row per task leaves it. Repeated rows count each
    time, empty vectors not at all. Fails on vectors of different length,
    coordinates that are not finite and fewer than ``k`` distinct vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = non_empty(points, vector).select(F.col(id_col).alias("id"), F.col(vector).alias("features"))
    # Copies of a row would draw the same u, so they race as one row with their weights together.
    rows = (check_dims(rows, vector_length(rows), "features").groupBy("id", "features")
            .agg(F.count("*").alias("copies")).persist(StorageLevel.MEMORY_AND_DISK))
    drawn, costs = [], []
    try:
        for i in range(k + 1):
            near = (assign_clusters(rows, [(j, list(r["features"])) for j, r in enumerate(drawn)])
                    if drawn else rows.withColumn("sq_dist", F.lit(None).cast("double")))
            weight = F.col("copies") * F.coalesce("sq_dist", F.lit(1.0))
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(i), "id", "features"), 11) + 0.5) / 2.0 ** 53
            racer = F.struct((-F.ln(u) / weight).alias("time"), "id", "features", "sq_dist")
            best = near.agg(F.min(F.when(weight > 0, racer)).alias("row"),
                            F.sum(F.col("copies") * F.col("sq_dist")).alias("cost")).first()
            costs.append(best["cost"])
            if i < k:
                if best["row"] is None:
                    raise ValueError(f"k = {k} exceeds the {i} distinct vectors")
                drawn.append(best["row"])
    finally:
        rows.unpersist()
    schema = StructType([
        StructField("cluster", IntegerType()), StructField(id_col, rows.schema["id"].dataType),
        StructField("centroid", ArrayType(DoubleType())), StructField("sq_dist", DoubleType()),
        StructField("cost", DoubleType())])
    return points.sparkSession.createDataFrame(
        [(i, r["id"], r["features"], r["sq_dist"], costs[i + 1]) for i, r in enumerate(drawn)], schema)
