"""Whitening of embedding vectors by singular values, without a covariance matrix.

Squaring the data to a covariance loses half the digits. Instead, blocks of
centred rows are reduced to triangular matrices with the same singular values
and directions, and triangles are reduced together until one is left. That one
has the size of a vector squared, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.llm.singular import directions
from spanstat.llm.tables import saved
from spanstat.llm.vectors import matrix, scaled, usable

#: Triangles that one task reduces to one.
MERGED = 32

SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


def _sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows and sums of each dimension, one row per task. Sums are decimal text: no digit is lost."""
    n, total = 0, 0
    for frame in frames:
        x = matrix(frame["x"])
        n += len(x)
        safe = len(x) == 0 or float(np.abs(x.astype(float)).max(initial=0)) * len(x) < 2 ** 62
        total = total + (x.sum(axis=0) if safe else x.astype(object).sum(axis=0)).astype(object)
    if n:
        yield pd.DataFrame({"n": [n], "total": [[str(t) for t in total]]})


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """n * x - total, exactly: as 64-bit integers where they suffice."""
    bound = n * max(float(np.abs(x.astype(float)).max(initial=0)), 1.0)
    if bound < 2 ** 61:
        return x * np.int64(n) - total.astype(np.int64)
    return x.astype(object) * n - total


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    r = None
    for block in blocks:
        if len(block):
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    return r


def _packed(r: np.ndarray | None) -> Iterator[pd.DataFrame]:
    if r is not None:
        yield pd.DataFrame({"r": [r.astype("<f8").tobytes()], "width": [r.shape[1]]})


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from _packed(_triangle(np.frombuffer(row.r, "<f8").reshape(-1, row.width)
                                 for frame in frames for row in frame.itertuples()))


def whitened(vectors: DataFrame, components: int = 16, factor: int = 64, offset: int = 1_000_000,
             vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Project every vector on its main directions, each scaled to variance one.

    Entries are first made whole numbers, x = floor(factor * entry) + offset.
    Mean, directions and variances come from the distinct vectors x, each counted
    once, so copies don't bend them. One row per input row and component, falling
    by variance:

    * ``n``: distinct vectors; ``deviation``: sum of squares of n * x - sum, exact
    * ``whitened``: the centred vector on the component, over its deviation
    * ``explained``: the component's share of the whole variance
    * ``identity_error``: how far the covariance of ``whitened`` is from the
      identity at most, measured over the distinct vectors

    Null vectors and those with null, NaN or infinite entries give no rows, nor do
    directions without variance: an empty table, a single distinct vector or an
    empty vector give none at all. Vectors of another length than most take no part.
    Repeated rows and rows without an id give rows like any other.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vector, vec_id).select("vec_id", scaled(F.col("v"), factor, offset).alias("x"))
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    sums = fit.mapInPandas(_sums, "n long, total array<string>").toPandas()  # one row per task
    n = int(sums["n"].sum()) if len(sums) else 0
    total = sum(np.array([int(t) for t in row], object) for row in sums["total"]) if n else np.zeros(0, object)
    if len(total) == 0:
        return spark.createDataFrame([], SCHEMA)

    def triangles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _packed(_triangle((_centred(matrix(f["x"]), n, total) / n).astype(float) for f in frames))

    reduced = saved(fit.mapInPandas(triangles, "r binary, width int"), "triangles")
    while (left := reduced.count()) > MERGED:
        reduced = saved(reduced.repartition(-(-left // MERGED)).mapInPandas(_merge, "r binary, width int"), "triangles")
    r = _triangle(np.frombuffer(row.r, "<f8").reshape(-1, row.width) for row in reduced.collect())
    r = np.vstack([r, np.zeros((max(0, r.shape[1] - len(r)), r.shape[1]))])
    squares, axes, whole = directions(r, components)
    if not len(squares):
        return spark.createDataFrame([], SCHEMA)
    project = axes * np.sqrt(n / squares)  # eigenvalues of the covariance are squares / n
    k, explained = len(squares), (squares / whole).tolist()

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = np.zeros(k), np.zeros((k, k))
        for frame in frames:
            y = (_centred(matrix(frame["x"]), n, total) / n).astype(float) @ project
            first, second = first + y.sum(axis=0), second + y.T @ y
        i, j = np.indices((k + 1, k)).reshape(2, -1)
        yield pd.DataFrame({"i": i, "j": j, "m": np.vstack([second, first]).ravel()})

    sums = fit.mapInPandas(moments, "i int, j int, m double").groupBy("i", "j").agg(F.sum("m").alias("m")).toPandas()
    m = np.zeros((k + 1, k))
    m[sums["i"], sums["j"]] = sums["m"] / n
    error = float(np.abs(m[:k] - np.outer(m[k], m[k]) - np.eye(k)).max())

    def projected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            c = _centred(matrix(frame["x"]), n, total)
            y = (c / n).astype(float) @ project
            exact = c.dtype != object and len(total) * float(np.abs(c).max()) ** 2 < 2 ** 62
            squares = (c ** 2 if exact else c.astype(object) ** 2).sum(axis=1)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "deviation": squares.astype(str), "y": list(y)})

    shares = F.array(*map(F.lit, explained))
    kept = rows.withColumn("vec_id", F.col("vec_id").cast("string"))  # pandas would turn ids beside nulls into floats
    return (kept.mapInPandas(projected, "vec_id string, deviation string, y array<double>")
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        F.posexplode("y").alias("at", "whitened"))
                .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                        F.lit(error).alias("identity_error")))
