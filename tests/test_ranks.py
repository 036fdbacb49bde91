import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spanstat.operators import ranks as R
from tests.conftest import values_df


def python_median(vals):
    s = sorted(vals)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


def test_even_median_averages_middle_values(spark):
    df = values_df(spark, [1.0, 2.0, 3.0, 10.0])
    r = R.exact_median(df).first()
    assert (r["n"], r["median"]) == (4, 2.5)


def test_empty_median(spark):
    r = R.exact_median(values_df(spark, [])).first()
    assert r["n"] == 0 and r["median"] is None


@pytest.mark.parametrize("seed", [1, 2])
def test_forced_narrowing_matches_sort(spark, seed):
    rnd = random.Random(seed)
    # Skewed values with heavy duplicates and a few far outliers.
    vals = [round(rnd.expovariate(0.05), 2) for _ in range(3000)] + [7.0] * 900 + [1e6, -3e5]
    df = values_df(spark, vals).repartition(5)
    r = R.exact_median(df, fanout=4).first()
    assert r["median"] == python_median(vals)
    ranks = R.value_at_rank(df, fanout=3).collect()
    s = sorted(vals)
    for row in ranks:
        pos = int(row["fraction"] * (len(vals) - 1))
        assert row["position"] == pos and row["value"] == s[pos]


def test_group_median_with_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.uniform(0, 100)) for _ in range(2000)]
    rows += [(f"g{i % 17}", float(i % 23)) for i in range(400)]
    rows += [(None, 5.0), (None, 6.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "group_id string, value double")
    got = {r["group_id"]: (r["n"], r["median"])
           for r in R.exact_median(df, by="group_id", fanout=4).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    for g, vs in groups.items():
        assert got[g][0] == len(vs)
        assert got[g][1] == (python_median(vs) if vs else None)


def test_sort_values_positions_with_heavy_duplicates(spark):
    vals = [3.0] * 500 + [float(i) for i in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "value double").repartition(6)
    rows = R.sort_values(df).collect()
    got = sorted((r["position"], r["value"]) for r in rows)
    expected = list(enumerate(sorted(v for v in vals if v is not None)))
    assert got == expected


def test_non_finite_fails(spark):
    with pytest.raises(PySparkException):
        R.exact_median(values_df(spark, [1.0, float("inf")])).collect()


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(20000)]
    df = values_df(spark, vals)
    fr = [i / 10 for i in range(1, 10)]
    r = R.approx_quantiles(df, "value", fr, 0.001).first()
    s = np.sort(np.array(vals))
    n = len(vals)
    for q, x in zip(fr, r["q"]):
        positions = np.nonzero(s == x)[0]
        assert len(positions) > 0
        assert min(abs(p - q * (n - 1)) for p in positions) <= 0.001 * n


def test_builtin_method_agrees(spark):
    vals = [float(i % 17) for i in range(301)]
    df = values_df(spark, vals)
    a = R.exact_median(df, fanout=2).first()
    b = R.exact_median(df, method="builtin").first()
    assert a["median"] == b["median"] == python_median(vals)


def test_group_value_at_rank_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(1500)]
    rows += [(f"g{i % 7}", float(i % 13)) for i in range(70)] + [(None, 1.0), ("empty", None)]
    df = spark.createDataFrame(rows, "group_id string, value double")
    got = {(r["group_id"], r["fraction"]): (r["position"], r["value"])
           for r in R.group_value_at_rank(df, fanout=3).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert ("empty", 0.0) not in got
    for g, vs in groups.items():
        s = sorted(vs)
        for f in (0.0, 0.25, 0.5, 0.75, 1.0):
            pos = int(f * (len(s) - 1))
            assert got[(g, f)] == (pos, s[pos])



@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=40))
def test_selection_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "group_id string, value double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    got = {r["group_id"]: (r["n"], r["median"])
           for r in R.exact_median(df, by="group_id", fanout=2).collect()}
    assert got == {g: (len(vs), python_median(vs) if vs else None) for g, vs in groups.items()}
    every = [v for _, v in rows if v is not None]
    whole = R.exact_median(df, fanout=2).first()
    assert (whole["n"], whole["median"]) == (len(every), python_median(every) if every else None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.0, 3.5]),
                          st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_sort_positions_under_any_partitioning(spark, vals, parts):
    df = spark.createDataFrame([(v,) for v in vals], "value double").repartition(parts)
    got = sorted((r["position"], r["value"]) for r in R.sort_values(df).collect())
    assert got == list(enumerate(sorted(v for v in vals if v is not None)))
