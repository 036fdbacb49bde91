import numpy as np
import pytest

from spanstat.operators import runs as U

# Recorded run times: three experiments of six runs (workers, seconds).
TIMES = [(2, 28.45), (16, 17.18), (4, 31.49), (8, 26.14), (32, 19.09), (1, 48.24),
         (16, 71.85), (32, 62.76), (8, 124.22), (4, 176.28), (2, 233.02), (1, 472.04),
         (32, 311.32), (16, 499.60), (8, 830.60), (4, 1303.18), (2, 2250.70), (1, 4620.26)]


def runs_df(spark, times, log="log"):
    return spark.createDataFrame([(log, i, w, s) for i, (w, s) in enumerate(times)],
                                 "log string, line_no int, workers int, seconds double")


def test_speedups_reproduce_baseline(spark):
    rows = {r["line_no"]: r for r in U.speedup(runs_df(spark, TIMES)).collect()}
    assert rows[0]["speedup"] == pytest.approx(48.24 / 28.45)
    assert rows[1]["speedup"] == pytest.approx(2.81, abs=0.005)
    assert rows[12]["speedup"] == pytest.approx(14.84, abs=0.005)
    assert rows[5]["speedup"] == 1.0
    assert {rows[i]["experiment"] for i in range(18)} == {0, 1, 2}


def test_baseline_need_not_be_one_worker_and_zero_time(spark):
    times = [(4, 10.0), (2, 0.0), (8, 5.0)]
    rows = {r["line_no"]: r for r in U.efficiency(runs_df(spark, times)).collect()}
    assert rows[1]["speedup"] is None  # the baseline (2 workers) has a zero time
    assert rows[0]["speedup"] == 0.0


def test_experiment_summary(spark):
    rows = {r["experiment"]: r for r in U.experiment_summary(runs_df(spark, TIMES)).collect()}
    assert rows[0]["baseline_workers"] == 1 and rows[0]["runs"] == 6
    assert rows[0]["best_workers"] == 16 and rows[2]["best_workers"] == 32
    assert rows[1]["max_workers"] == 32


def test_amdahl_fit_matches_brute_force(spark):
    got = {r["experiment"]: (r["serial"], r["rmse"]) for r in U.amdahl_fit(runs_df(spark, TIMES)).collect()}
    for e in range(3):
        block = sorted(TIMES[6 * e: 6 * e + 6])
        bw, bs = block[0]
        r = np.array([w / bw for w, _ in block])
        sp = np.array([bs / s for _, s in block])
        grid = np.linspace(0, 1, 200001)
        sse = ((sp[None, :] - 1 / (grid[:, None] + (1 - grid[:, None]) / r[None, :])) ** 2).sum(1)
        best = grid[sse.argmin()]
        assert got[e][0] == pytest.approx(best, abs=1e-4)
        assert got[e][1] == pytest.approx(np.sqrt(sse.min() / 6), rel=1e-3)


def test_amdahl_fit_searches_within_the_row(spark):
    fit = U.amdahl_fit(runs_df(spark, TIMES))
    plan = fit._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_amdahl_fit_needs_two_usable_runs(spark):
    times = [(1, 8.0), (2, 0.0)] + [(4, 0.0)] * 4 + [(1, 8.0), (2, 4.0)]
    (row,) = U.amdahl_fit(runs_df(spark, times)).collect()
    assert row["experiment"] == 1 and row["serial"] == 0.0 and row["rmse"] == pytest.approx(0)


def test_read_run_log_files(spark, scratch):
    from spanstat.sources import text as T
    for name, times in [("a.log", TIMES[:6]), ("b.log", TIMES[6:9])]:
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("".join(f"{w} {s} \n" for w, s in times))
    rows = sorted(tuple(r) for r in T.read_run_logs(spark, scratch).collect())
    expected = sorted([("a.log", i, w, s) for i, (w, s) in enumerate(TIMES[:6])]
                      + [("b.log", i, w, s) for i, (w, s) in enumerate(TIMES[6:9])])
    assert rows == expected
    sp = {(r["log"], r["line_no"]): r["speedup"] for r in U.speedup(T.read_run_logs(spark, scratch)).collect()}
    assert sp[("b.log", 2)] == 1.0 and sp[("a.log", 5)] == 1.0
