"""Text quality by a linear model over naive Bayes features.

Every n-gram that a text holds is an indicator feature, scaled by the log-ratio
of its frequency in good and bad texts. A linear model with hinge loss is fitted
to the scaled features by dual coordinate descent, and a logistic curve turns its
margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.llm.features import SIZE, gram_codes
from spanstat.llm.tables import saved

#: Further features after the n-grams: how much of a text repeats itself, in steps.
REPEAT_STEPS = 20
WIDTH = SIZE + REPEAT_STEPS + 1


def indicators(text: str | None) -> np.ndarray:
    """Ascending numbers of the features that a whole text has.

    Byte trigrams with digits made equal, and one step for the share of runs of
    24 bytes that occur more than once. Texts too short for a trigram have the
    last feature only.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    data = np.where((data >= 48) & (data <= 57), np.uint8(48), data)
    codes = np.unique(gram_codes(data, 3)).astype(np.int32)
    if len(data) < 24:
        return np.append(codes, SIZE + REPEAT_STEPS).astype(np.int32)
    runs = np.zeros(len(data) - 23, np.uint64)
    for i in range(24):
        runs = runs * np.uint64(0x100000001B3) + data[i:len(data) - 23 + i]
    share = 1 - len(np.unique(runs)) / len(runs)
    return np.append(codes, SIZE + int(np.ceil(share * (REPEAT_STEPS - 1)))).astype(np.int32)


class Model:
    """Weights of the features and the curve from margin to probability."""

    def __init__(self, weights: np.ndarray, slope: float, shift: float):
        self.weights, self.slope, self.shift = weights, slope, shift

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.shift, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 20, penalty: float = 1.0, seed: int = 0) -> Model:
    """Fit to feature lists and labels (True: good).

    Every fifth row is kept back from the hinge-loss fit to set the curve. With
    labels of one kind only, every text gets that kind's smoothed share.
    """
    labels = np.asarray(labels, bool)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if labels.all() or not labels.any():
        return Model(np.zeros(WIDTH, np.float32), 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    train = np.flatnonzero(~held)
    count = lambda kind: np.bincount(np.concatenate([rows[i] for i in train if labels[i] == kind]), minlength=WIDTH) + 1.0
    good, bad = count(True), count(False)
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    # min |w|^2 / 2 + C sum max(0, 1 - y w.x): one multiplier a row, changed in turn.
    w, alpha = np.zeros(WIDTH + 1), np.zeros(len(rows))
    kinds = np.array([labels[train].mean(), 1 - labels[train].mean()])
    cost = np.where(labels, penalty * 0.5 / kinds[0], penalty * 0.5 / kinds[1])  # both kinds weigh the same
    values = [ratio[x] / np.sqrt(len(x)) for x in rows]
    norm = [float(v @ v) + 1 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(train):
            y = 1.0 if labels[i] else -1.0
            gradient = y * (w[rows[i]] @ values[i] + w[WIDTH]) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                w[rows[i]] += step * values[i]
                w[WIDTH] += step
                alpha[i] = new
    model = Model((w[:WIDTH] * ratio).astype(np.float32), 1.0, 0.0)
    scale = held if held.any() else ~held
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(scale)]) + w[WIDTH]
    a, b = _curve(margins, labels[scale])
    return Model(model.weights, a, b + a * w[WIDTH])


def _curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method on smoothed targets."""
    target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
    return float(theta[0]), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    Only the features of these rows, some kilobytes each, go to Spark's driver.
    """
    chosen = saved(labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "quality-sample")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(t).tobytes() for t in texts], dtype=object)

    rows = (docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("doc_id", "good", features("text").alias("x"))
                .orderBy("doc_id", "x").collect())
    return fit([np.frombuffer(r["x"], np.int32) for r in rows], np.array([r["good"] for r in rows], bool))


def scored(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for each whole text; one row per input row.

    ``score`` is the probability of a good text, ``predicted`` 1 from
    ``threshold`` on. Null counts as empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per feature

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return docs.select(F.col("doc_id").alias("doc_id"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
