"""Exact search for the vectors with the highest inner products.

Every query is scored against every vector. Instead of sorting scores, each
query gets a histogram of them over all vectors. The bucket that holds its k-th
highest score is cut into finer buckets until one score is left. A last pass
keeps what reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanstat.llm.tables import saved
from spanstat.llm.vectors import matrix, scaled, usable

#: Vectors in a packed block, queries that are scored at a time, and queries
#: whose vectors the driver sends out at once.
BLOCK = 4096
SCORED = 512
SENT = 1 << 14
#: Buckets of a histogram.
BUCKETS = 1024

_PACKED = "place long, n int, width int, item int, ids binary, data binary, norm double"


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors as bytes, with the largest length of a vector in each."""
    place = TaskContext.get().partitionId() << 32
    for frame in frames:
        for i in range(0, len(frame), BLOCK):
            x = matrix(frame["x"][i:i + BLOCK])
            item = 2 if np.abs(x.astype(float)).max(initial=0) < 2 ** 15 else 8
            yield pd.DataFrame({"place": [place], "n": [len(x)], "width": [x.shape[1]], "item": [item],
                                "ids": [frame["vec_id"][i:i + BLOCK].to_numpy("<i8").tobytes()], "data": [x.astype(f"<i{item}").tobytes()],
                                "norm": [float(np.sqrt((x.astype(float) ** 2).sum(axis=1)).max())]})
            place += 1


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, "<i8"), np.frombuffer(row.data, f"<i{row.item}").reshape(row.n, row.width)


def _kind(bound: float) -> type:
    """The fastest numbers in which sums of products up to ``bound`` are exact."""
    if bound < 2 ** 24:
        return np.float32
    if bound < 2 ** 53:
        return np.float64
    if bound < 2 ** 63:
        return np.int64
    raise ArithmeticError("inner products of these vectors pass 64 bits; use a smaller factor")


class _Scorer:
    """Scores of blocks of vectors against one set of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, bound: float):
        self.ids, self.kind, self.lowest = ids, _kind(2 * bound), -int(bound) - 1
        self.queries = np.ascontiguousarray(queries.T.astype(self.kind))

    def scores(self, row) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first query, ids, scores[vector, query]); a query's own rows score below any other."""
        ids, x = _unpacked(row)
        x = x.astype(self.kind)
        order = np.argsort(ids, kind="stable")
        for at in range(0, len(self.ids), SCORED):
            own = self.ids[at:at + SCORED]
            scores = x @ self.queries[:, at:at + SCORED]
            a, b = np.searchsorted(ids, own, "left", order), np.searchsorted(ids, own, "right", order)
            for j in np.flatnonzero(b > a):
                scores[order[a[j]:b[j]], j] = self.lowest
            yield at, ids, scores


def _histograms(scorer: _Scorer, low: np.ndarray, width: int, k: int):
    """Counts of each query's scores from ``low`` up, in buckets of ``width``.

    The last bucket also takes all higher scores. Each block stops below the
    bucket in which it has k scores itself: no k-th score of all vectors can be
    lower, so the missing counts are never needed.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(scorer.ids), BUCKETS + 1), np.int32)
        for frame in frames:
            for row in frame.itertuples():
                for at, _, scores in scorer.scores(row):
                    start = low[at:at + scores.shape[1]].astype(scores.dtype)
                    i, q = np.nonzero(scores >= start)
                    over = scores[i, q] - start[q]
                    # Widths are powers of two, so quotients of floating-point numbers are exact too.
                    bucket = over // width if scorer.kind is np.int64 else over * scorer.kind(1 / width)
                    cell = q * (BUCKETS + 1) + np.minimum(bucket, BUCKETS).astype(np.int64)
                    sums[at:at + scores.shape[1]] += np.bincount(
                        cell, minlength=scores.shape[1] * (BUCKETS + 1)).reshape(-1, BUCKETS + 1).astype(np.int32)
        above = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1] - sums
        q, bucket = np.nonzero((sums > 0) & (above < k))
        yield pd.DataFrame({"q": q, "bucket": bucket, "count": sums[q, bucket]})

    return count


def _reaching(scorer: _Scorer, least: np.ndarray, k: int):
    """Vectors that reach each query's k-th score; of equal ones in a block the k smallest ids."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                for at, ids, scores in scorer.scores(row):
                    i, j = np.nonzero(scores >= least[at:at + scores.shape[1]].astype(scores.dtype))
                    found = pd.DataFrame({"q": j + at, "query_id": scorer.ids[j + at], "vec_id": ids[i], "score": scores[i, j].astype(np.int64)})
                    found = found.sort_values(["q", "score", "vec_id"], ascending=[True, False, True])
                    yield found[found.groupby("q").cumcount() < k]

    return rows


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: int = 256,
                       vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Each query's k highest inner products: (query_id, rank, vec_id, score).

    Entries are made whole numbers first, floor(factor * entry), so scores are
    exact. Ties go to the smaller vec_id. Rows with the query's own id never
    count. A query with fewer than k other vectors gets all of them. A repeated query row
    gives its results again, and a repeated vector counts as often as it is there.
    Rows without an id and vectors that are null or hold null, NaN or infinite
    entries take no part, nor do vectors of another length than most. An empty
    table of vectors or queries gives no rows. Scores must fit in 64 bits.

    Queries may be many: the driver holds 16,384 of them at a time, with one
    bucket each, and every task a histogram for each. The vectors stay in the tasks.
    """
    whole = lambda df: usable(df, vector, vec_id).where("vec_id is not null").select(
        "vec_id", scaled(F.col("v"), factor).alias("x"))
    blocks = saved(whole(vectors).mapInPandas(_pack, _PACKED), "vector-blocks")
    asked = saved(whole(queries).mapInPandas(_pack, _PACKED), "query-blocks")
    width, longest = blocks.agg(F.max("width"), F.max("norm")).first()
    sizes = asked.where(F.col("width") == width).select("place", "n", "norm").orderBy("place").collect() if width else []
    found = []
    while sizes:
        group, n = [], 0
        while sizes and (not group or n + sizes[0]["n"] <= SENT):
            group.append(sizes.pop(0))
            n += group[-1]["n"]
        sent = asked.where(F.col("place").between(group[0]["place"], group[-1]["place"])).collect()
        ids, x = (np.concatenate(part) for part in zip(*map(_unpacked, sent)))
        found.append(_search(blocks, ids, x, float(longest) * max(g["norm"] for g in group), k))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(blocks: DataFrame, ids: np.ndarray, x: np.ndarray, bound: float, k: int) -> DataFrame:
    """The results of one set of queries."""
    bound = float(np.ceil(bound * (1 + 1e-9)) + 1)
    scorer = _Scorer(ids, x, bound)
    low, span = np.full(len(ids), -int(bound), np.int64), 2 * int(bound) + 1
    width = 1
    while width * BUCKETS < span:
        width *= 2
    short = np.zeros(len(ids), bool)
    while True:
        counts = (blocks.mapInPandas(_histograms(scorer, low, width, k), "q int, bucket int, count long")
                        .groupBy("q", "bucket").agg(F.sum("count").alias("count")))
        # The bucket of the k-th score: the highest with k scores in it and above.
        above = F.sum("count").over(Window.partitionBy("q").orderBy(F.desc("bucket")))
        reached = (counts.withColumn("above", above).where(F.col("above") >= k)
                         .groupBy("q").agg(F.max("bucket").alias("bucket")).toPandas())
        at = np.full(len(ids), -1, np.int64)
        at[reached["q"]] = reached["bucket"]
        short |= at < 0  # fewer than k other vectors
        low = np.where(short, low, low + at * width)
        if width == 1:
            break
        width = max(1, width // BUCKETS)
    rows = blocks.mapInPandas(_reaching(scorer, low, k), "q int, query_id long, vec_id long, score long")
    order = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return saved(best.select("query_id", "rank", "vec_id", "score"), "nearest")
