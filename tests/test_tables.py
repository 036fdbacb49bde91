"""Queries over the sample tables, compared with DuckDB reference SQL or checked
against the properties they promise."""

import math

import duckdb
import numpy as np
import pytest

from spanstat.plans import centroid_files, inbox, measure_files, points, readings, streams, timing

TABLES = ["readings", "measure_lines", "inbox_lines", "points", "point_lines",
          "centroid_sets", "centroid_lines", "run_log_lines"]

WITH_SQL = [
    (readings.readings_summary_stats, readings.SUMMARY_STATS_SQL),
    (readings.readings_value_totals, readings.VALUE_TOTALS_SQL),
    (readings.readings_group_stats, readings.GROUP_STATS_SQL),
    (readings.readings_group_value_totals, readings.GROUP_VALUE_TOTALS_SQL),
    (readings.readings_assign_bins, readings.ASSIGN_BINS_SQL),
    (readings.readings_histogram, readings.HISTOGRAM_SQL),
    (readings.readings_histogram_edges, readings.HISTOGRAM_EDGES_SQL),
    (readings.readings_dense_histogram, readings.DENSE_HISTOGRAM_SQL),
    (readings.readings_cumulative_histogram, readings.CUMULATIVE_HISTOGRAM_SQL),
    (readings.readings_histogram_median, readings.HISTOGRAM_MEDIAN_SQL),
    (readings.readings_exact_median, readings.EXACT_MEDIAN_SQL),
    (readings.readings_sort_values, readings.SORT_VALUES_SQL),
    (readings.readings_value_at_rank, readings.VALUE_AT_RANK_SQL),
    (readings.readings_group_histogram, readings.GROUP_HISTOGRAM_SQL),
    (readings.readings_group_exact_median, readings.GROUP_EXACT_MEDIAN_SQL),
    (readings.readings_group_median_estimate, readings.GROUP_MEDIAN_ESTIMATE_SQL),
    (readings.readings_group_value_at_rank, readings.GROUP_VALUE_AT_RANK_SQL),
    (readings.readings_median_estimate_error, readings.MEDIAN_ESTIMATE_ERROR_SQL),
    (measure_files.measure_files_summary, measure_files.SUMMARY_SQL),
    (measure_files.measure_files_exact_median, measure_files.EXACT_MEDIAN_SQL),
    (measure_files.measure_files_group_summary, measure_files.GROUP_SUMMARY_SQL),
    (measure_files.measure_files_file_summary, measure_files.FILE_SUMMARY_SQL),
    (measure_files.measure_files_file_totals, measure_files.FILE_TOTALS_SQL),
    (inbox.inbox_line_profile, inbox.LINE_PROFILE_SQL),
    (inbox.inbox_daily_stats, inbox.DAILY_STATS_SQL),
    (inbox.inbox_group_stats, inbox.GROUP_STATS_SQL),
    (measure_files.measure_files_read, measure_files.READ_SQL),
    (points.points_coordinate_stats, points.COORDINATE_STATS_SQL),
    (points.points_split_coordinates, points.SPLIT_COORDINATES_SQL),
    (points.points_cluster_scatter, points.CLUSTER_SCATTER_SQL),
    (points.points_total_variation, points.TOTAL_VARIATION_SQL),
    (points.points_cluster_stats, points.CLUSTER_STATS_SQL),
    (points.points_kmeans_step, points.KMEANS_STEP_SQL),
    (points.points_cluster_summary, points.CLUSTER_SUMMARY_SQL),
    (points.points_assign_clusters, points.ASSIGN_CLUSTERS_SQL),
    (inbox.inbox_quarantine_ingest, inbox.QUARANTINE_INGEST_SQL),
    (centroid_files.point_files_read_points, centroid_files.READ_POINTS_SQL),
    (centroid_files.centroid_files_read, centroid_files.READ_CENTROIDS_SQL),
    (centroid_files.point_files_kmeans_step, centroid_files.KMEANS_STEP_JOB_SQL),
    (centroid_files.centroid_sets_keyed_lines, centroid_files.WRITE_KEYED_SQL),
    (centroid_files.centroid_set_plain_lines, centroid_files.WRITE_PLAIN_SQL),
    (measure_files.measure_files_histogram, measure_files.HISTOGRAM_SQL),
    (measure_files.measure_files_median_estimate, measure_files.MEDIAN_ESTIMATE_SQL),
    (streams.readings_streaming_summary, streams.STREAMING_SUMMARY_SQL),
    (streams.readings_streaming_group_stats, streams.STREAMING_GROUP_STATS_SQL),
    (streams.readings_streaming_fixed_histogram, streams.STREAMING_FIXED_HISTOGRAM_SQL),
    (streams.points_streaming_cluster_counts, streams.STREAMING_CLUSTER_COUNTS_SQL),
    (streams.inbox_streaming_daily_stats, streams.STREAMING_DAILY_STATS_SQL),
    (streams.inbox_incremental_totals, streams.INCREMENTAL_TOTALS_SQL),
    (points.points_update_centroids, points.UPDATE_CENTROIDS_SQL),
    (timing.run_logs_read, timing.READ_SQL),
    (timing.run_logs_speedup, timing.SPEEDUP_SQL),
    (timing.run_logs_efficiency, timing.EFFICIENCY_SQL),
    (timing.run_logs_experiment_summary, timing.EXPERIMENT_SUMMARY_SQL),
]


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(rows):
    def v(x):
        if isinstance(x, float):
            return round(x, 4)
        if isinstance(x, list):
            return tuple(v(y) for y in x)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_reference_sql(spark, duck, root, query, sql):
    got = norm(tuple(r) for r in query(spark, root).collect())
    assert got == norm(duck.execute(sql).fetchall())


def test_streams_equal_batch(spark, root):
    batch = readings.readings_summary_stats(spark, root).first()
    stream = streams.readings_streaming_summary(spark, root).first()
    for k in ["n", "mean", "std", "min", "max"]:
        assert stream[k] == pytest.approx(batch[k], rel=1e-9)
    b = {r["day"]: tuple(r) for r in inbox.inbox_daily_stats(spark, root).collect()}
    s = {r["day"]: tuple(r) for r in streams.inbox_streaming_daily_stats(spark, root).collect()}
    assert b.keys() == s.keys()
    for day in b:
        assert s[day][:4] == b[day][:4]
        assert s[day][4:] == pytest.approx(b[day][4:], rel=1e-9)


def test_approx_median_is_acceptable(spark, duck, root):
    r = readings.readings_approx_median(spark, root).first()
    vals = np.sort(np.array([x for (x,) in duck.execute(
        "SELECT value FROM readings WHERE value IS NOT NULL").fetchall()]))
    n = len(vals)
    pos = np.nonzero(vals == r["median"])[0]
    assert r["n"] == n and len(pos) > 0
    assert min(abs(p - 0.5 * (n - 1)) for p in pos) <= 0.001 * n


def test_median_error_within_report(spark, root):
    r = readings.readings_median_estimate_error(spark, root).first()
    assert r["abs_error"] == pytest.approx(abs(r["estimate"] - r["median"]))
    assert r["within_bin"] == (r["abs_error"] <= r["width"])


def test_fit_trace_never_rises(spark, root):
    trace = [r["variation"] for r in points.points_variation_trace(spark, root).orderBy("iteration").collect()]
    assert len(trace) == 100
    assert all(b <= a * (1 + 1e-12) for a, b in zip(trace, trace[1:]))
    fit = points.points_kmeans_fit(spark, root).collect()
    assert sum(r["n"] for r in fit) == points.K.non_empty(points.load_points(spark, root)).count()
    assert math.isclose(sum(r["variation"] for r in fit), trace[-1], rel_tol=1e-9)


def test_cluster_stats_keeps_empty_cluster(spark, root):
    rows = {r["cluster"]: r for r in points.points_cluster_stats(spark, root).collect()}
    assert len(rows) == 4 and rows[3]["n"] == 0 and rows[3]["variation"] == 0.0


def test_amdahl_fit_rows(spark, root):
    rows = timing.run_logs_amdahl_fit(spark, root).collect()
    assert rows and all(0.0 <= r["serial"] <= 1.0 and r["rmse"] >= 0 for r in rows)


def test_measurement_jobs_agree_with_operators(spark, root):
    from spanstat.operators import histogram as H
    values = measure_files.parsed_measurements(spark, root).select("value")
    stats = measure_files.summary_of(values).first()
    hist = {r["bin"]: r for r in measure_files.measure_files_histogram(spark, root).collect()}
    assert {b: r["n"] for b, r in hist.items()} == {
        r["bin"]: r["n"] for r in H.histogram(values).collect()}
    edges = {r["edge"]: r["boundary"] for r in H.histogram_edges(values).collect()}
    for b, r in hist.items():
        assert r["edge_lo"] == pytest.approx(edges[b])
        assert (r["mean"], r["std"], r["min"], r["max"]) == pytest.approx(
            (stats["mean"], stats["std"], stats["min"], stats["max"]))
    est = measure_files.measure_files_median_estimate(spark, root).first()
    assert est["n"] == stats["n"]
    assert est["median_estimate"] == pytest.approx(H.histogram_median(values).first()["estimate"])


def test_amdahl_fit_matches_brute_force_on_logs(spark, duck, root):
    runs = duck.execute(timing.READ_SQL).fetchall()
    blocks = {}
    for log, line_no, workers, seconds in runs:
        blocks.setdefault((log, line_no // 6), []).append((workers, seconds))
    grid = np.linspace(0, 1, 100001)
    expected = {}
    for key, block in blocks.items():
        bw, bs = sorted(block)[0]
        usable = [(w / bw, bs / s) for w, s in block if s != 0]
        if len(usable) < 2:
            continue
        r = np.array([u[0] for u in usable])
        sp = np.array([u[1] for u in usable])
        sse = ((sp[None, :] - 1 / (grid[:, None] + (1 - grid[:, None]) / r[None, :])) ** 2).sum(1)
        expected[key] = grid[sse.argmin()]
    got = {(r["log"], r["experiment"]): r["serial"] for r in timing.run_logs_amdahl_fit(spark, root).collect()}
    assert got.keys() == expected.keys()
    for key, s in expected.items():
        assert got[key] == pytest.approx(s, abs=1e-4)


def test_fit_matches_numpy_lloyd(spark, duck, root):
    pts = np.array([f for (f,) in duck.execute(
        "SELECT features FROM points WHERE len(features) > 0").fetchall()])
    cents = np.array([c for (c,) in duck.execute(
        "SELECT centroid FROM centroid_sets WHERE set_id = 1 ORDER BY cluster").fetchall()])
    trace = []
    for _ in range(100):
        d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(2)
        lab = d.argmin(1)
        trace.append(d[np.arange(len(pts)), lab].sum())
        for j in range(len(cents)):
            if (lab == j).any():
                cents[j] = pts[lab == j].mean(0)
    got = [r["variation"] for r in points.points_variation_trace(spark, root).orderBy("iteration").collect()]
    assert got == pytest.approx(trace, rel=1e-9)
    fit = sorted((r["cluster"], r["centroid"]) for r in points.points_kmeans_fit(spark, root).collect())
    for (c, centroid), expected in zip(fit, cents):
        assert centroid == pytest.approx(list(expected), abs=1e-9)
