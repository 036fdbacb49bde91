"""Gaussian blob data generated in parallel.

Rows come from ``spark.range`` and every random number is a hash of
(seed, purpose, row, component), so the table is the same on any number of
partitions and no data passes through the driver. Classes are contiguous
blocks of ids: each of the ``centers`` classes gets ``n // centers`` rows and
the first ``n % centers`` classes one more. Class centres are uniform in
``center_box``; coordinates add normal noise with deviation ``std`` drawn by
the Box-Muller transform.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_TO_MINUS_53 = 2.0 ** -53


def _uniform(*parts: Column) -> Column:
    """A uniform double in (0, 1) from the hash of ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + 0.5) * F.lit(_TWO_TO_MINUS_53)


def generate_blobs(spark: SparkSession, n: int = 10_000, centers: int = 3, dim: int = 2,
                   std: float = 1.7, seed: int = 2122,
                   center_box: tuple[float, float] = (-10.0, 10.0),
                   partitions: int | None = None) -> DataFrame:
    """point_id, features (array<double> of ``dim``) and label (0..centers-1)."""
    if n < 0 or centers < 1 or dim < 1:
        raise ValueError("need n >= 0, centers >= 1 and dim >= 1")
    q, r = divmod(int(n), int(centers))
    ids = spark.range(0, int(n), numPartitions=partitions) if partitions else spark.range(0, int(n))
    pid = F.col("id")
    big = F.lit(r * (q + 1))
    label = F.when(pid < big, F.floor(pid / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((pid - big) / F.lit(max(q, 1)))).cast("int")
    lo, hi = center_box
    s = F.lit(int(seed))
    coords = []
    for j in range(dim):
        centre = F.lit(lo) + (F.lit(hi) - F.lit(lo)) * _uniform(s, F.lit("centre"), F.col("label"),
                                                                 F.lit(j))
        u1 = _uniform(s, F.lit("radius"), pid, F.lit(j))
        u2 = _uniform(s, F.lit("angle"), pid, F.lit(j))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        coords.append(centre + F.lit(float(std)) * z)
    return ids.withColumn("label", label).select(
        pid.alias("point_id"), F.array(*coords).alias("features"), "label")
