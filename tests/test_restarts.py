"""Jobs that return to their own state, and fits that run every pass."""

import os

import numpy as np
import pytest

from spanstat.operators import kmeans as K
from spanstat.plans import points as P
from spanstat.plans.streams import readings_streaming_summary
from spanstat.sources.text import read_text_lines
from spanstat.streaming.inbox import incremental_file_totals
from spanstat.workspace import lasting_folder


def blobs(spark, n=60, d=2, shift=8.0):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (n, d)), rng.normal(shift, 1, (n, d))])
    return spark.createDataFrame([([float(v) for v in r],) for r in x], "features array<double>"), x


def test_fixed_fit_runs_every_pass(spark, monkeypatch):
    points, _ = blobs(spark)
    passes, one = [], K._iteration
    monkeypatch.setattr(K, "_iteration", lambda *a: passes.append(1) or one(*a))
    state = K.fit(points, [(0, [0.0, 0.0]), (1, [8.0, 8.0])], iterations=12)
    assert len(passes) == state.iterations == len(state.history) == 12
    assert state.history[-1][1] == state.history[-2][1]


def test_kernel_equals_generated_code(spark):
    points, x = blobs(spark, d=8)
    cents = [(i, [float(v) for v in x[7 * i]]) for i in range(10)] + [(10, [float(v) for v in x[0]])]
    assert len(cents) * 8 > K.UNROLL_LIMIT
    rows = K.assign_clusters(points, cents).collect()
    table = np.array([c for _, c in cents])
    for r in rows:
        dist = ((np.array(r["features"]) - table) ** 2).sum(axis=1)
        assert r["cluster"] == int(dist.argmin())  # the first of equal ones
        assert r["sq_dist"] == pytest.approx(dist.min())
    many = K.fit(points, cents, iterations=2)
    assert sum(n for n, _ in many.last_counts.values()) == len(x)


@pytest.mark.parametrize("bad", [float("nan"), float("inf"), None])
def test_coordinates_must_be_finite(spark, bad):
    points = spark.createDataFrame([([1.0, 2.0],), ([1.0, bad],)], "features array<double>")
    with pytest.raises(Exception, match="not finite"):
        K.assign_clusters(points, [(0, [0.0, 0.0])]).collect()


def test_unlabelled_vectors_are_checked_too(spark):
    points = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0, 3.0])], "label int, features array<double>")
    with pytest.raises(ValueError, match="differ in length"):
        K.update_centroids(points, "label").collect()


def test_streams_return_to_their_folder(spark, data_root):
    root = f"{data_root}/sf0.001"
    first = readings_streaming_summary(spark, root).collect()
    assert readings_streaming_summary(spark, root).collect() == first
    folder = lambda path, *p: lasting_folder(spark, "job", path, *p)
    assert folder(f"{root}/readings.parquet") == folder(f"{root}/readings.parquet")
    assert folder(f"{root}/readings.parquet") != folder(f"{root}/points.parquet")
    assert folder(f"{root}/readings.parquet", 1) != folder(f"{root}/readings.parquet", 2)


def test_damaged_state_fails_the_job(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/inbox_lines.parquet"
    assert incremental_file_totals(spark, path, scratch).count() > 0
    for folder, _, names in os.walk(f"{scratch}/files"):
        for name in names:
            if name.endswith(".parquet"):
                with open(f"{folder}/{name}", "wb") as file:
                    file.write(b"corrupted on purpose by this test")
                os.truncate(f"{folder}/{name}", 20)
    with pytest.raises(Exception):
        incremental_file_totals(spark, path, scratch).collect()


def test_files_of_one_name_are_numbered_apart(spark, scratch):
    for folder in "ab":
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/p.txt", "w") as file:
            file.write("x\ny\nz\n")
    rows = read_text_lines(spark, f"{scratch}/*/p.txt").collect()
    assert sorted(r["line_no"] for r in rows) == [0, 0, 1, 1, 2, 2]


def test_fit_reports_match_numpy(spark, data_root):
    """Contingency, sweep and drift on the sample points, against a plain loop."""
    root = f"{data_root}/sf0.001"
    rows = [r for r in spark.read.parquet(f"{root}/points.parquet").collect() if r["features"]]
    x = np.array([r["features"] for r in rows])
    sets = {s: K.collect_centroids(spark.read.parquet(f"{root}/centroid_sets.parquet").where(f"set_id = {s}"))
            for s in (1, 2)}

    def lloyd(cents, passes):
        c = np.array([v for _, v in cents])
        for _ in range(passes):
            dist = ((x[:, None] - c[None]) ** 2).sum(axis=2)
            near, used = dist.argmin(axis=1), c.copy()
            c = np.array([x[near == j].mean(axis=0) if (near == j).any() else c[j] for j in range(len(c))])
        return near, dist.min(axis=1).sum(), used, c

    near, _, _, _ = lloyd(sets[1], 4)
    counts = {(r["cluster"], r["label"]): r["n"] for r in P.points_cluster_label_contingency(spark, root, 1, 4).collect()}
    expected = {}
    for j, r in zip(near, rows):
        expected[int(j), r["label"]] = expected.get((int(j), r["label"]), 0) + 1
    assert counts == expected
    for r in P.points_kmeans_k_sweep(spark, root, (1, 2), 4).collect():
        near, total, _, _ = lloyd(sets[r["set_id"]], 4)
        assert r["variation"] == pytest.approx(total) and r["nonempty"] == len(set(near))
    moved = {r["cluster"]: r for r in P.points_centroid_drift(spark, root, (1,)).collect()}
    _, _, old, new = lloyd(sets[1], 1)
    for j in range(len(old)):
        assert moved[j]["shift"] == pytest.approx(np.sqrt(((new[j] - old[j]) ** 2).sum()))
