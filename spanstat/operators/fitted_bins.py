"""The histogram that fits a column best: bins with the least variation around their means.

The column is summarised in a few thousand fine bins, and the best cuts between
those follow by dynamic programming. Cuts inside a fine bin can't improve the result
by more than a bound that follows from the fine bins' own variation, so those that
vary too much are split in another pass until the bound is within the tolerance.
Rows never move: each task sends one row per fine bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.functions.columns import guard, is_finite

SCHEMA = "bin int, n long, lo double, hi double, mean double, variation double"
# Fine bins of the first pass: half of equal width, half of equal size.
FIRST = 1024


def _fine_bins(values: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per non-empty fine bin in ascending order: n, mean, variation, lo and hi.

    A fine bin reaches from its edge up to the next one; the first also holds all below it.
    """
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, len(edges)))
        lo, hi = np.full(len(edges), np.inf), np.full(len(edges), -np.inf)
        for batch in batches:
            v = np.sort(batch.column(0).to_numpy(zero_copy_only=False))
            at = np.maximum(np.searchsorted(edges, v, side="right") - 1, 0)
            used, first, count = np.unique(at, return_index=True, return_counts=True)
            if len(used):
                off = v - edges[at]
                total[:, used] += [count, np.add.reduceat(off, first), np.add.reduceat(off * off, first)]
                lo[used] = np.minimum(lo[used], v[first])
                hi[used] = np.maximum(hi[used], v[first + count - 1])
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in (np.arange(len(edges)), *total, lo, hi)],
                                         ["fine", "n", "first", "second", "lo", "hi"])

    sums = values.mapInArrow(add_up, "fine long, n double, first double, second double, lo double, hi double")
    rows = sums.groupBy("fine").agg(*[F.sum(c) for c in ("n", "first", "second")], F.min("lo"), F.max("hi")).collect()
    fine, n, first, second, lo, hi = np.array(sorted(map(tuple, rows))).T
    mean = np.where(lo == hi, lo, edges[fine.astype(int)] + first / n)
    return n, mean, np.where(lo == hi, 0.0, np.maximum(second - first * first / n, 0.0)), lo, hi


def best_cuts(n: np.ndarray, mean: np.ndarray, variation: np.ndarray, bins: int) -> tuple[list[int], float]:
    """Where each of ``bins`` runs of fine bins starts, so that together they vary least, and that variation."""
    size = len(n)
    least = np.full((bins + 1, size + 1), np.inf)
    least[0, 0] = 0.0
    start = np.zeros((bins + 1, size + 1), int)
    # Totals of the runs from each fine bin up to the current one, extended without cancellation.
    held, centre, cost = np.zeros(size), np.zeros(size), np.zeros(size)
    for j in range(size):
        run = slice(0, j + 1)
        total, off = held[run] + n[j], mean[j] - centre[run]
        cost[run] += variation[j] + off * off * (held[run] * n[j] / total)
        centre[run] += off * (n[j] / total)
        held[run] = total
        options = least[:-1, run] + cost[run]
        start[1:, j + 1] = options.argmin(axis=1)
        least[1:, j + 1] = options.min(axis=1)
    cuts, end = [], size
    for b in range(bins, 0, -1):
        end = int(start[b, end])
        cuts.append(end)
    return cuts[::-1], float(least[bins, size])


def fitted_histogram(df: DataFrame, col: str = "value", bins: int = 10, tolerance: float = 0.0005) -> DataFrame:
    """Cut the ascending values into ``bins`` bins that vary least: bin, n, lo, hi, mean and variation.

    ``variation`` is the sum of squared differences from the bin's mean. All bins
    together exceed the least possible one by at most ``tolerance``, relative to it.
    Equal values share a bin; with fewer distinct values than bins, each is a bin. Nulls
    are skipped, repeated rows count each time, and no values give no rows. Fails on NaN
    and infinite values.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull()).where(
        guard(is_finite(F.col("v")), F.lit("value that is not finite")))
    parts = np.linspace(0, 1, FIRST // 2 + 1)
    quantiles = values.agg(F.percentile_approx("v", [float(p) for p in parts], 10_000)).first()[0]
    if quantiles is None:
        return df.sparkSession.createDataFrame([], SCHEMA)
    edges = np.unique(np.concatenate([quantiles, quantiles[0] * (1 - parts) + quantiles[-1] * parts]))
    while True:
        n, mean, variation, lo, hi = _fine_bins(values, edges)
        cuts, total = best_cuts(n, mean, variation, bins) if len(n) >= bins else (list(range(len(n))), 0.0)
        # The best cuts go through fewer than `bins` fine bins. If these vary by s together, moving the
        # cuts to their ends adds at most 2 * sqrt(s * total) + 2 * s.
        inside = np.sort(variation)[::-1][:bins - 1].sum()
        split = lo < hi
        if len(n) >= bins and 2 * math.sqrt(inside * total) + 2 * inside <= tolerance / (1 + tolerance) * total:
            break
        limit = 0.2 * tolerance ** 2 * total / max(bins - 1, 1)
        split &= variation >= limit
        if not split.any():
            break
        # Variation falls with the third power of the number of parts. The highest value is always cut off.
        fresh = [hi[split]]
        for a, b, s in zip(lo[split], hi[split], variation[split]):
            many = int(min(np.ceil((s / limit) ** (1 / 3)) + 1, 256)) if limit > 0 else 16
            t = np.arange(1, many) / many
            fresh.append(a * (1 - t) + b * t)
        edges = np.unique(np.concatenate([lo, *fresh]))
    rows = []
    for b, (i, j) in enumerate(zip(cuts, [*cuts[1:], len(n)])):
        centre = mean[i] + (n[i:j] * (mean[i:j] - mean[i])).sum() / n[i:j].sum()
        spread = (variation[i:j] + n[i:j] * (mean[i:j] - centre) ** 2).sum()
        rows.append((b, int(n[i:j].sum()), float(lo[i]), float(hi[j - 1]), float(centre), float(spread)))
    return df.sparkSession.createDataFrame(rows, SCHEMA)
