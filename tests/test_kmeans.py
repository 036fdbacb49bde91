import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanstat.operators import kmeans as K
from spanstat.operators.datagen import generate_blobs

CENTROIDS = [(0, [-2.608648, -6.621185]), (1, [-4.048328, -7.778274]), (2, [-3.550420, -7.032502])]
POINTS = [[-1.722802, 1.128306], [-1.831571, 2.468868], [-4.809784, 3.015526],
          [-3.446422, 3.078725], [-5.562616, -1.931947], [-4.252304, -0.508965],
          [-4.533707, 2.367272]]


def points_df(spark, pts):
    return spark.createDataFrame([(i, p) for i, p in enumerate(pts)],
                                 "point_id bigint, features array<double>")


def test_assignment_of_sample_points(spark):
    rows = K.assign_clusters(points_df(spark, POINTS), CENTROIDS).orderBy("point_id").collect()
    assert [r["cluster"] for r in rows] == [0, 0, 0, 0, 2, 0, 0]
    assert rows[0]["sq_dist"] == pytest.approx(60.8393, abs=1e-3)


def test_one_step_drops_empty_cluster(spark):
    rows = {r["cluster"]: r for r in K.kmeans_step(points_df(spark, POINTS), CENTROIDS).collect()}
    assert set(rows) == {0, 2}
    assert rows[0]["n"] == 6
    assert rows[0]["centroid"] == pytest.approx([-3.432765, 1.924955], abs=1e-5)
    totals = {r["cluster"]: (r["n"], r["variation"]) for r in
              K.cluster_totals(K.assign_clusters(points_df(spark, POINTS), CENTROIDS), CENTROIDS).collect()}
    assert totals[1] == (0, 0.0)
    assert totals[0][1] == pytest.approx(461.1327, abs=1e-3)
    assert totals[2][1] == pytest.approx(30.0646, abs=1e-3)


def test_convergence_trace(spark):
    pts = points_df(spark, [[0.0, 0.0], [2.0, 0.0], [10.0, 0.0], [12.0, 0.0]])
    state = K.fit(pts, [(0, [0.0, 0.0]), (1, [2.0, 0.0])], iterations=3)
    trace = [tuple(r) for r in K.variation_trace(spark, state).orderBy("iteration").collect()]
    assert trace == [(0, 164.0, 164.0), (1, 24.0, -140.0), (2, 4.0, -20.0)]
    assert state.centroids == [(0, [1.0, 0.0]), (1, [11.0, 0.0])]


def test_fixed_point_fill_equals_full_run(spark):
    pts = points_df(spark, [[0.0, 0.0], [2.0, 0.0], [10.0, 0.0], [12.0, 0.0]])
    state = K.fit(pts, [(0, [0.0, 0.0]), (1, [2.0, 0.0])], iterations=10)
    assert len(state.history) == 10 and state.iterations == 10
    assert [v for _, v in state.history][2:] == [4.0] * 8
    stable = K.fit(pts, [(0, [0.0, 0.0]), (1, [2.0, 0.0])], iterations=10, until_stable=True)
    assert stable.iterations == 3


def test_tie_goes_to_lowest_id(spark):
    rows = K.assign_clusters(points_df(spark, [[0.0, 0.0]]), [(0, [1.0, 0.0]), (1, [-1.0, 0.0])]).collect()
    assert rows[0]["cluster"] == 0
    rows = K.assign_clusters(points_df(spark, [[0.0, 0.0]]), [(3, [1.0, 0.0]), (5, [-1.0, 0.0])]).collect()
    assert rows[0]["cluster"] == 3


def test_dimension_mismatch_fails(spark):
    with pytest.raises(PySparkException):
        K.assign_clusters(points_df(spark, [[1.0, 2.0, 3.0]]), [(0, [0.0, 0.0])]).collect()


def test_wide_vectors_use_array_path(spark):
    d = 64
    cents = [(c, [float(c)] * d) for c in range(40)]
    pts = points_df(spark, [[2.2] * d, [30.9] * d])
    rows = K.assign_clusters(pts, cents).orderBy("point_id").collect()
    assert [r["cluster"] for r in rows] == [2, 31]
    assert rows[0]["sq_dist"] == pytest.approx(d * 0.2 ** 2)


def test_empty_cluster_keeps_centroid_in_fit(spark):
    pts = points_df(spark, [[0.0, 0.0], [1.0, 0.0]])
    state = K.fit(pts, [(0, [0.0, 0.0]), (1, [100.0, 100.0])], iterations=2)
    assert state.centroids[1] == (1, [100.0, 100.0])
    assert state.last_counts.get(1) is None


def test_sample_centroids_independent_of_partitioning(spark):
    pts = generate_blobs(spark, 500, 3, 2, seed=5)
    a = [tuple(r) for r in K.sample_centroids(pts, 4, seed=11).collect()]
    b = [tuple(r) for r in K.sample_centroids(pts.repartition(7).union(pts.limit(50)), 4, seed=11).collect()]
    assert a == b
    assert sorted(r[0] for r in a) == [0, 1, 2, 3]
    assert len({r[1] for r in a}) == 4
    with pytest.raises(ValueError):
        K.sample_centroids(pts.limit(3), 4, seed=1)


def test_blobs_are_deterministic_and_balanced(spark):
    a = generate_blobs(spark, 1000, 3, 2, seed=9, partitions=3)
    b = generate_blobs(spark, 1000, 3, 2, seed=9, partitions=8)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == {0: 334, 1: 333, 2: 333}
    std = a.groupBy("label").agg(F.stddev_pop(F.col("features")[0]).alias("s")).collect()
    assert all(1.4 < r["s"] < 2.0 for r in std)


def test_update_centroids_any_length(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0]), (0, [3.0, 4.0, 5.0]), (1, [0.0, 0.0, 1.0])],
                               "cluster int, features array<double>")
    got = {r["cluster"]: (r["n"], r["centroid"]) for r in K.update_centroids(df).collect()}
    assert got == {0: (2, [2.0, 3.0, 4.0]), 1: (1, [0.0, 0.0, 1.0])}
    bad = spark.createDataFrame([(0, [1.0]), (0, [1.0, 2.0])], "cluster int, features array<double>")
    with pytest.raises(ValueError):
        K.update_centroids(bad)


def test_kmeans_fit_result_and_split(spark):
    pts = points_df(spark, [[0.0, 0.0], [2.0, 0.0], [10.0, 0.0], [12.0, 0.0]])
    init = spark.createDataFrame([(0, [0.0, 0.0]), (1, [2.0, 0.0])], "cluster int, centroid array<double>")
    res = K.kmeans_fit(pts, iterations=3, init=init)
    assert res.total_variation == 4.0
    assert sorted(tuple(r) for r in res.centroids.collect()) == [(0, [1.0, 0.0]), (1, [11.0, 0.0])]
    assert res.history.count() == 3
    assert res.assignments.groupBy("cluster").count().count() == 2
    xy = K.split_coordinates(points_df(spark, [[1.0], [2.0, 3.0]]), ("x", "y")).orderBy("point_id").collect()
    assert [(r["x"], r["y"]) for r in xy] == [(1.0, None), (2.0, 3.0)]


def test_chained_steps_resume_after_stop(spark, scratch):
    from spanstat.plans.centroid_files import chained_kmeans
    pts = generate_blobs(spark, 600, 3, 2, seed=21).select("features")
    start = [(0, [0.0, 0.0]), (1, [5.0, 5.0]), (2, [-5.0, 5.0])]
    full = sorted(tuple(r) for r in chained_kmeans(pts, start, 5, f"{scratch}/full").collect())
    chained_kmeans(pts, start, 3, f"{scratch}/resumed").collect()
    # A round that was being written when the job stopped: output but no marker.
    spark.createDataFrame([("0\t[9.0, 9.0]",)], "line string").write.text(f"{scratch}/resumed/round-0004")
    resumed = sorted(tuple(r) for r in chained_kmeans(pts, start, 5, f"{scratch}/resumed").collect())
    assert resumed == full
    assert [r for r in full if r[0] == 1] and {r[0] for r in full} == {1, 2, 3, 4, 5}


def test_draw_gives_every_subset_equal_chance(spark):
    from pyspark.sql import Window
    seeds = spark.range(2000).withColumnRenamed("id", "seed")
    ids = spark.range(5).withColumnRenamed("id", "point_id")
    ranked = seeds.crossJoin(ids).withColumn(
        "r", F.row_number().over(Window.partitionBy("seed").orderBy(
            K.draw_priority(F.col("seed"), F.col("point_id")), "point_id")))
    picks = ranked.where("r <= 2").groupBy("seed").agg(
        F.array_sort(F.collect_list("point_id")).alias("s")).groupBy("s").count().collect()
    counts = [r["count"] for r in picks]
    assert len(counts) == 10
    chi2 = sum((c - 200) ** 2 / 200 for c in counts)
    assert chi2 < 30  # 9 degrees of freedom



def test_sixty_four_dimensions_on_sample_embeddings(spark, data_root):
    emb = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features"))
    start = K.collect_centroids(emb.where("point_id < 3").select(
        F.col("point_id").cast("int").alias("cluster"), F.col("features").alias("centroid")))
    step = {r["cluster"]: r for r in K.kmeans_step(emb, start).collect()}
    assert {c: r["n"] for c, r in step.items()} == {0: 179, 1: 154, 2: 167}
    assert step[0]["centroid"][0] == pytest.approx(0.012682, abs=1e-6)
    assert step[1]["centroid"][0] == pytest.approx(-0.027769, abs=1e-6)
    state = K.fit(emb, start, iterations=5)
    assert [v for _, v in state.history] == pytest.approx(
        [885.2297, 486.6380, 485.5435, 484.8111, 484.2618], abs=1e-3)


@pytest.mark.parametrize("until_stable", [False, True])
def test_boxes_counted_as_a_whole_change_no_result(spark, monkeypatch, until_stable):
    rng = random.Random(3)
    # Groups, far outliers, repeated points and points on the border between two centroids.
    data = [[rng.gauss(m, 1), rng.gauss(-m, 1)] for m in (0, 3, 9) for _ in range(700)]
    data += [[1e3, -1e3], [-500.0, 4.0]] + [[0.5, 0.5]] * 40 + [[0.0, float(i)] for i in range(20)]
    points = spark.createDataFrame([(x,) for x in data], "features array<double>")
    starts = {1: [(0, [-1.0, 0.0]), (1, [1.0, 0.0])], 2: [(4, [0.0, 0.0]), (2, [2.0, -2.0]), (7, [1e6, 1e6])]}
    plain = K.fit_many(points, starts, 12, until_stable=until_stable)
    scored = []
    iteration = K._iteration
    monkeypatch.setattr(K, "_iteration", lambda spark, view, *args: (
        scored.append(spark.sql(f"SELECT * FROM {view}").count()), iteration(spark, view, *args))[1])
    monkeypatch.setattr(K, "BOXES_FROM", 1)
    boxed = K.fit_many(points, starts, 12, until_stable=until_stable)
    assert scored and max(scored) < len(data) / 2
    for key, want in plain.items():
        got = boxed[key]
        assert (got.iterations, got.changes) == (want.iterations, want.changes)
        assert {c: n for c, (n, _) in got.last_counts.items()} == {c: n for c, (n, _) in want.last_counts.items()}
        assert [v for _, v in got.history] == pytest.approx([v for _, v in want.history], rel=1e-12)
        for (a, x), (b, y) in zip(got.centroids, want.centroids):
            assert a == b and x == pytest.approx(y, rel=1e-12)


@pytest.mark.parametrize("until_stable", [False, True])
def test_slow_borders_are_scored_without_reading_all_points(spark, monkeypatch, until_stable):
    rng = random.Random(4)
    data = [[rng.gauss(m, 1.5), rng.gauss(-m, 1.5)] for m in (0, 4, 9) for _ in range(1500)]
    points = spark.createDataFrame([(x,) for x in data], "features array<double>")
    starts = {1: [(0, [-1.0, 0.0]), (1, [1.0, 0.0])], 2: [(4, [0.0, 0.0]), (2, [4.0, -2.0]), (7, [8.0, -8.0])]}
    plain = K.fit_many(points, starts, 14, until_stable=until_stable)
    read = []
    iteration = K._iteration
    monkeypatch.setattr(K, "_iteration", lambda spark, view, *args: (
        read.append(spark.table(view.split("FROM ")[1].split()[0]).count()), iteration(spark, view, *args))[1])
    monkeypatch.setattr(K, "BOXES_FROM", 1)
    boxed = K.fit_many(points, starts, 14, until_stable=until_stable)
    assert read[0] == len(data) and min(read) <= K.BORDER_SHARE * len(data)
    for key, want in plain.items():
        got = boxed[key]
        assert (got.iterations, got.changes) == (want.iterations, want.changes)
        assert {c: n for c, (n, _) in got.last_counts.items()} == {c: n for c, (n, _) in want.last_counts.items()}
        assert [v for _, v in got.history] == pytest.approx([v for _, v in want.history], rel=1e-12)
