"""Physical plan shapes the operators promise."""

import random

import pytest

from spanstat.operators import histogram as H
from spanstat.operators import kmeans as K
from spanstat.operators import ranks as R
from spanstat.operators import stats as S
from spanstat.plans import readings


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.fixture(scope="module")
def pts(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(0, 3), rnd.gauss(0, 3)], i % 3) for i in range(2000)]
    return spark.createDataFrame(rows, "point_id bigint, features array<double>, label int")


def test_assignment_does_not_move_points(spark, pts):
    plan = plan_of(K.assign_clusters(pts, [(0, [0.0, 0.0]), (1, [5.0, 5.0])]))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_step_shuffles_only_partial_sums(spark, pts):
    plan = plan_of(K.kmeans_step(pts, [(0, [0.0, 0.0]), (1, [5.0, 5.0])]))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan


def test_scan_reads_only_the_value_column(spark, data_root):
    plan = plan_of(readings.readings_summary_stats(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:double>" in plan


def test_grouped_statistics_aggregate_partially(spark):
    df = spark.createDataFrame([("a" if i % 3 else "hot", float(i)) for i in range(300)],
                               "group_id string, value double")
    for out in (S.group_stats(df, "group_id"), H.histogram(df, by="group_id")):
        plan = plan_of(out)
        assert "partial_" in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_no_window_over_the_whole_input(spark):
    df = spark.createDataFrame([(float(i % 97),) for i in range(5000)], "value double")
    plan = plan_of(R.sort_values(df))
    # The only window runs over the per-partition counts that give the offsets.
    assert plan.count("Window") == 1 and "HashAggregate(keys=[_pid" in plan
    got = sorted(r["position"] for r in R.sort_values(df).collect())
    assert got == list(range(5000))


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_results_survive_repartitioning(spark, parts):
    rnd = random.Random(5)
    df = spark.createDataFrame([(rnd.choice("abc"), round(rnd.expovariate(0.1), 2)) for _ in range(3000)],
                               "group_id string, value double").repartition(parts)
    med = sorted(tuple(r) for r in R.exact_median(df, by="group_id", fanout=8).collect())
    hist = sorted(tuple(r) for r in H.histogram(df).collect())
    base = df.coalesce(1)
    assert med == sorted(tuple(r) for r in R.exact_median(base, by="group_id", method="builtin").collect())
    assert hist == sorted(tuple(r) for r in H.histogram(base).collect())
