"""Seeding, silhouettes and the model job against plain NumPy."""

from collections import Counter

import numpy as np
import pytest

from spanstat.operators import kmeans as K
from spanstat.operators.seeding import kmeans_plus_plus
from spanstat.operators.silhouette import silhouette
from spanstat.plans import centroid_files

SCHEMA = "point_id long, features array<double>"


def sq(points, centre):
    return ((points - np.asarray(centre)) ** 2).sum(axis=1)


def test_seeding_does_not_depend_on_order(spark):
    x = np.random.default_rng(1).normal(size=(60, 2))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (99, [])]
    drawn = kmeans_plus_plus(spark.createDataFrame(rows, SCHEMA), 4, 7).orderBy("cluster").collect()
    again = kmeans_plus_plus(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), 4, 7).orderBy("cluster").collect()
    assert [r[:4] for r in drawn] == [r[:4] for r in again]  # all but the sum, whose last digits follow the order
    every = np.vstack([x, x[:1]])
    near = np.full(len(every), np.inf)
    for r in drawn:
        assert r["centroid"] == x[r["point_id"]].tolist()
        assert r["sq_dist"] == (None if r["cluster"] == 0 else pytest.approx(near[r["point_id"]]))
        near = np.minimum(near, sq(every, r["centroid"]))
        assert r["cost"] == pytest.approx(near.sum())


def test_seeding_prefers_far_points(spark):
    points = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (2, [3.0])], SCHEMA)
    seconds = Counter()
    for seed in range(60):
        first, second = kmeans_plus_plus(points, 2, seed).orderBy("cluster").collect()
        if first["point_id"] == 0:
            seconds[second["point_id"]] += 1
    assert seconds[2] > seconds[1]  # nine to one


@pytest.mark.parametrize("rows", [[(0, [1.0]), (1, [1.0])], [(0, [1.0]), (1, [1.0, 2.0])], [(0, [1.0]), (1, [float("nan")])], []])
def test_seeding_fails_on_unfit_points(spark, rows):
    with pytest.raises(Exception, match="distinct|length|finite"):
        kmeans_plus_plus(spark.createDataFrame(rows, SCHEMA), 2)


@pytest.mark.parametrize("starts", [[[0.0, 0.0], [4.0, 4.0], [90.0, 90.0]], [[0.0, 0.0]], [[0.0, 0.0], [4.0, 4.0], [50.0, 50.0]]])
def test_silhouette_equals_all_pairs(spark, starts):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (20, 2)), rng.normal(4, 1, (15, 2)), [[50.0, 50.0]]])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA)
    state = K.fit(points, list(enumerate(starts)), 3)
    label = np.argmin([sq(x, c) for _, c in state.last_assign_centroids], axis=0)
    scores = []
    for i, own in enumerate(label):
        mean = {c: sq(x[label == c], x[i]).sum() / max(1, (label == c).sum() - (c == own)) for c in set(label)}
        b = min((m for c, m in mean.items() if c != own), default=None)
        scores.append(None if b is None else 0.0 if (label == own).sum() == 1 else (b - mean[own]) / max(b, mean[own]))
    rows = {r["cluster"]: r for r in silhouette(points, state).collect()}
    assert set(rows) == set(label)
    for c, r in rows.items():
        mine = [s for s, own in zip(scores, label) if own == c]
        assert r["n"] == len(mine)
        assert r["silhouette"] == (None if mine[0] is None else pytest.approx(np.mean(mine)))
        assert r["overall"] == (None if mine[0] is None else pytest.approx(np.mean(scores)))


def test_model_job_saves_what_it_reports(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    rows = centroid_files.point_files_kmeans_model(spark, root, iterations=4, out=f"{scratch}/model").orderBy("cluster").collect()
    points = centroid_files.point_files_read_points(spark, root)
    state = K.fit(points, [(r["cluster"], r["start"]) for r in rows], 4)
    assert [r["centroid"] for r in rows] == [pytest.approx(c) for _, c in state.centroids]
    saved = Counter(r["cluster"] for r in spark.read.parquet(f"{scratch}/model/assignments").collect())
    assert saved == {r["cluster"]: r["n"] for r in rows} and sum(saved.values()) == points.count()
    lines = [r[0] for r in spark.read.text(f"{scratch}/model/centroids").collect()]
    assert [[float(v) for v in line.split()] for line in lines] == [r["centroid"] for r in rows]
