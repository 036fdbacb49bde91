"""Overlapping clusters: a mixture of normal distributions, fitted by expectation and maximisation.

The points stay where they lie. In each pass every task adds up its points' shares
and their moments around the current means; Spark adds these sums up, and only
k * (1 + d + d * d) numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.operators.kmeans import Centroids, check_dims, dims_of, non_empty

# Added to the diagonal of every covariance, so that none becomes singular.
RIDGE = 1e-6


@dataclass
class Mixture:
    """Normal distributions with their weights. ``log_likelihood`` has one entry for the
    start and one for the mixture after each iteration."""

    clusters: list[int]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: list[float] = field(default_factory=list)

    def log_parts(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of weight times density: a row per point, a column per distribution."""
        parts = np.empty((len(x), len(self.weights)))
        for j, (weight, mean, covariance) in enumerate(zip(self.weights, self.means, self.covariances)):
            root = np.linalg.cholesky(covariance)
            scaled = np.linalg.solve(root, (x - mean).T)
            with np.errstate(divide="ignore"):
                parts[:, j] = (np.log(weight) - np.log(np.diag(root)).sum()
                               - 0.5 * (len(mean) * np.log(2 * np.pi) + (scaled ** 2).sum(axis=0)))
        return parts

    def shares(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's shares, which add up to 1 however small the densities, and its log density."""
        parts = self.log_parts(x)
        top = parts.max(axis=1, keepdims=True)
        density = top + np.log(np.exp(parts - top).sum(axis=1, keepdims=True))
        return np.exp(parts - density), density[:, 0]


def _vectors(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _sums(points: DataFrame, mixture: Mixture) -> np.ndarray:
    """Log-likelihood, then per distribution the sum of shares and of the first and second moments."""
    k, d = mixture.means.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likelihood, moments = 0.0, np.zeros((k, 1 + d + d * d))
        for batch in batches:
            x = _vectors(batch.column(0), d)
            shares, density = mixture.shares(x)
            likelihood += density.sum()
            for j in range(k):
                off = x - mixture.means[j]
                held = off * shares[:, j:j + 1]
                moments[j] += np.concatenate([[shares[:, j].sum()], held.sum(axis=0), (held.T @ off).ravel()])
        flat = np.concatenate([[likelihood], moments.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    total = np.zeros(1 + k * (1 + d + d * d))
    for row in points.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    return total


def fit_mixture(points: DataFrame, start: Centroids, iterations: int = 100, variance: float = 2.89,
                vector: str = "features") -> Mixture:
    """Fit one normal distribution per starting centroid, running all ``iterations``.

    Each starts at its centroid with ``variance`` in every direction and an equal
    weight. A distribution in which no point has a share keeps its mean and
    covariance. Repeated rows count each time, rows with an empty vector not at all;
    without any rows the start is returned. Fails on coordinates that aren't finite
    and on vectors whose length differs from the centroids'.
    """
    d, k = dims_of(start), len(start)
    mixture = Mixture([c for c, _ in start], np.full(k, 1 / k), np.array([m for _, m in start], float),
                      np.tile(variance * np.eye(d), (k, 1, 1)))
    rows = check_dims(non_empty(points.select(vector), vector), d, vector)
    slots = points.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < slots:
        rows = rows.repartition(slots)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        for turn in range(iterations + 1):
            sums = _sums(rows, mixture)
            trace = [*mixture.log_likelihood, float(sums[0])]
            if turn == iterations or n == 0:
                mixture.log_likelihood = trace
                return mixture
            moments = sums[1:].reshape(k, -1)
            means, covariances = mixture.means.copy(), mixture.covariances.copy()
            for j, (held, first, second) in enumerate(zip(moments[:, 0], moments[:, 1:d + 1], moments[:, d + 1:])):
                if held > 0:
                    step = first / held
                    means[j] += step
                    covariances[j] = second.reshape(d, d) / held - np.outer(step, step) + RIDGE * np.eye(d)
            mixture = Mixture(mixture.clusters, moments[:, 0] / n, means, covariances, trace)
    finally:
        rows.unpersist()


def mixture_shares(points: DataFrame, mixture: Mixture, id_col: str = "point_id", vector: str = "features") -> DataFrame:
    """Each point's share in every distribution: ``id_col`` and shares, in the order of the clusters."""
    d = mixture.means.shape[1]
    rows = check_dims(non_empty(points.select(id_col, vector), vector), d, vector)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, _ = mixture.shares(_vectors(batch.column(1), d))
            ends = pa.array(np.arange(0, shares.size + 1, shares.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], [id_col, "shares"])

    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, shares array<double>")
