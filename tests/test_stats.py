import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanstat.operators import histogram as H
from spanstat.operators import stats as S
from tests.conftest import values_df

# Small cases: values, mean, population std, histogram as {bin: count}, median estimate.
CASES = {
    "ramp": ([float(i) for i in range(11)], 5.0, 3.162278, {i: 1 for i in range(11)}, 5.0),
    "gap": ([0, 7, 7, 8, 10, 10], 7.0, 3.366502, {0: 1, 7: 2, 8: 1, 10: 2}, 8.0),
    "even": ([1, 2, 3, 10], 4.0, 3.535534, {0: 1, 1: 1, 2: 1, 9: 1}, 2.8),
    "tenth": ([0, 0.3, 0.5, 1], 0.45, 0.364005, {0: 1, 2: 1, 4: 1, 9: 1}, 0.3),
    "negative": ([-10, -5, 0, 5, 10], 0.0, 7.071068, {0: 1, 2: 1, 5: 1, 7: 1, 10: 1}, -4.0),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_cases(spark, name):
    vals, mean, std, hist, est = CASES[name]
    df = values_df(spark, [float(v) for v in vals])
    r = S.summary_stats(df).first()
    assert r["n"] == len(vals)
    assert r["mean"] == pytest.approx(mean, abs=1e-6)
    assert r["std"] == pytest.approx(std, abs=1e-6)
    got = {row["bin"]: row["n"] for row in H.histogram(df).collect()}
    assert got == hist
    assert H.histogram_median(df).first()["estimate"] == pytest.approx(est, abs=1e-9)


def test_large_offset_keeps_precision(spark):
    df = values_df(spark, [1e9 + 1, 1e9 + 2, 1e9 + 3])
    assert S.summary_stats(df).first()["std"] == pytest.approx(0.816497, abs=1e-6)


def test_empty_input(spark):
    df = values_df(spark, [])
    r = S.summary_stats(df).first()
    assert r["n"] == 0 and r["mean"] is None and r["std"] is None
    t = S.value_totals(df).first()
    assert t["n"] == 0 and t["total"] is None
    assert H.histogram(df).count() == 0
    assert H.histogram_edges(df).count() == 0
    assert [r["n"] for r in H.dense_histogram(df).orderBy("bin").collect()] == [0] * 10
    m = H.histogram_median(df).first()
    assert m["n"] == 0 and m["estimate"] is None


def test_constant_column(spark):
    df = values_df(spark, [4.0, 4.0, 4.0])
    assert S.summary_stats(df).first()["std"] == 0.0
    assert [(r["bin"], r["n"]) for r in H.histogram(df).collect()] == [(0, 3)]
    assert H.histogram_median(df).first()["estimate"] == 4.0


def test_dense_histogram_folds_extra_bin(spark):
    df = values_df(spark, [0, 7, 7, 8, 10, 10])
    got = [r["n"] for r in H.dense_histogram(df).orderBy("bin").collect()]
    assert got == [1, 0, 0, 0, 0, 0, 0, 2, 1, 2]


def test_top_heavy_median_in_extra_bin(spark):
    df = values_df(spark, [0, 10, 10, 10])
    assert H.histogram_median(df).first()["estimate"] == 10.0


def test_nulls_skipped_and_nan_fails(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "value double")
    assert S.summary_stats(df).first()["n"] == 2
    bins = H.assign_bins(df).collect()
    assert len(bins) == 3 and sum(r["bin"] is None for r in bins) == 1
    bad = values_df(spark, [1.0, float("nan")])
    with pytest.raises(PySparkException):
        H.histogram(bad).collect()
    with pytest.raises(PySparkException):
        H.histogram_edges(values_df(spark, [1.0, float("inf")])).collect()


def test_group_stats(spark):
    df = spark.createDataFrame([("1", 1.0), ("1", 3.0), ("2", 5.0), (None, 2.0), ("3", None)],
                               "group_id string, value double")
    got = {r["group_id"]: tuple(r)[1:] for r in S.group_stats(df, "group_id").collect()}
    assert got["1"] == (2, 2.0, 1.0, 1.0, 3.0)
    assert got["2"] == (1, 5.0, 0.0, 5.0, 5.0)
    assert got[None][0] == 1
    assert got["3"] == (0, None, None, None, None)


def test_totals_merge_law(spark):
    df = values_df(spark, [float(i) * 1.5 - 7 for i in range(40)])
    a, b = df.limit(15), df.subtract(df.limit(15))
    merged = S.merge_totals(S.value_totals(a).unionByName(S.value_totals(b))).first()
    whole = S.value_totals(df).first()
    assert merged["n"] == whole["n"]
    assert merged["total"] == pytest.approx(whole["total"])
    assert merged["total_sq"] == pytest.approx(whole["total_sq"])
    assert (merged["lo"], merged["hi"]) == (whole["lo"], whole["hi"])


def test_group_histogram_bins_each_group_on_its_range(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 100.0), ("b", 101.0), ("b", 100.5)],
                               "group_id string, value double")
    got = sorted(tuple(r) for r in H.histogram(df, by="group_id").collect())
    # Python's float floor division: 0.5 // 0.1 is 4 and 1.0 // 0.1 is 9.
    assert got == [("a", 0, 1), ("a", 10, 1), ("b", 0, 1), ("b", int(0.5 // 0.1), 1),
                   ("b", int(1.0 // 0.1), 1)]


def test_fixed_histogram_negative_bins(spark):
    df = values_df(spark, [-0.5, -25.0, 0.0, 24.999, 25.0, 1000.0])
    got = sorted((r["bin"], r["n"], r["edge_lo"]) for r in H.fixed_histogram(df, "value", 0.0, 25.0).collect())
    assert got == [(-1, 2, -25.0), (0, 2, 0.0), (1, 1, 25.0), (40, 1, 1000.0)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=12))
def test_bins_match_python_floor_division(spark, vals, bins):
    df = values_df(spark, vals)
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / bins
    expected = sorted(0 if w == 0 else int((v - lo) // w) for v in vals)
    got = sorted(r["bin"] for r in H.assign_bins(df, bins=bins).collect())
    assert got == expected
    counts = H.histogram(df, bins=bins).agg(F.sum("n")).first()[0]
    assert counts == len(vals)


def test_component_stats(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],)], "features array<double>")
    got = {r["dim"]: (r["n"], r["mean"], r["std"]) for r in S.component_stats(df).collect()}
    assert got == {0: (2, 2.0, 1.0), 1: (2, 4.0, 2.0)}
    assert not math.isnan(got[0][1])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=2, max_size=40))
def test_median_estimate_within_one_bin_of_middle_value(spark, vals):
    r = H.histogram_median_with_width(values_df(spark, vals)).first()
    middle = sorted(vals)[len(vals) // 2 - 1]
    assert abs(r["estimate"] - middle) <= r["width"] * (1 + 1e-9) + 1e-9


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5, allow_nan=False), min_size=1, max_size=30),
       st.floats(min_value=-50, max_value=50), st.sampled_from([0.1, 0.3, 1.0, 7.5, 25.0]))
def test_fixed_bins_match_python_floor_division(spark, vals, lo, width):
    df = values_df(spark, vals)
    got = sorted(r["bin"] for r in df.select(H.fixed_bin(F.col("value"), lo, width).alias("bin")).collect())
    assert got == sorted(int((v - lo) // width) for v in vals)


def test_known_values_on_sample_events(spark, data_root):
    from spanstat.operators import ranks as R
    ev = spark.read.parquet(f"{data_root}/sf0.01/events.parquet")
    s = S.summary_stats(ev).first()
    assert (s["n"], round(s["mean"], 4), round(s["std"], 4), s["min"], s["max"]) == (
        10000, 49.6307, 49.0999, 0.01, 490.02)
    assert R.exact_median(ev).first()["median"] == pytest.approx(34.59)
    assert H.histogram_median(ev).first()["estimate"] == pytest.approx(39.1294, abs=1e-4)
    assert {r["bin"]: r["n"] for r in H.histogram(ev).collect()} == {
        0: 6263, 1: 2365, 2: 868, 3: 319, 4: 118, 5: 43, 6: 17, 7: 6, 10: 1}
