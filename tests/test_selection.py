"""Selection passes, and inputs that change between runs."""

import random

import pytest

from spanstat.operators import ranks
from spanstat.operators.stats import group_shift, outliers
from spanstat.sources.text import read_text_lines
from spanstat.streaming.aggregates import streaming_summary
from spanstat.workspace import lasting_folder


def test_passes_don_t_grow_with_the_spread_of_values(spark, monkeypatch):
    rng = random.Random(4)
    values = [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-300, 300) for _ in range(2001)]
    passes, narrow = [], ranks._narrow
    monkeypatch.setattr(ranks, "_narrow", lambda *a: passes.append(1) or narrow(*a))
    df = spark.createDataFrame([("g", v) for v in values], "g string, value double")
    assert ranks.exact_median(df, by="g").first()["median"] == sorted(values)[1000]
    assert ranks.exact_median(df).first()["median"] == sorted(values)[1000]
    assert len(passes) <= 6  # and one for the range


def test_a_rewritten_table_gets_new_state_and_a_grown_one_keeps_it(spark, scratch):
    table = f"{scratch}/table"
    write = lambda lo, hi, mode: spark.range(lo, hi).selectExpr("cast(id AS double) AS value").write.mode(mode).parquet(table)
    folder = lambda **k: lasting_folder(spark, scratch.replace("/", "-"), table, **k)
    write(0, 999, "overwrite")
    old, exact = folder(grows=True), folder()
    assert streaming_summary(spark, table, old).first()["n"] == 999
    write(999, 1200, "append")
    assert folder(grows=True) == old and folder() != exact
    assert streaming_summary(spark, table, old).first()["n"] == 1200
    write(0, 499, "overwrite")
    new = folder(grows=True)
    assert new != old and folder(grows=True) == new
    assert streaming_summary(spark, table, new).first()["n"] == 499


@pytest.mark.parametrize("bad", [float("nan"), float("inf")])
def test_reports_reject_values_that_are_not_finite(spark, bad):
    good = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, value double")
    with_bad = good.union(spark.createDataFrame([("a", bad)], good.schema))
    for job in (lambda: outliers(with_bad, "g"), lambda: group_shift(good, with_bad, "g")):
        with pytest.raises(Exception, match="finite"):
            job().collect()


def test_numbering_lines_moves_none(spark, scratch):
    spark.range(5000).selectExpr("concat('line ', id)").coalesce(1).write.text(f"{scratch}/lines")
    lines = read_text_lines(spark, f"{scratch}/lines")
    assert all(r["line"] == f"line {r['line_no']}" for r in lines.collect())
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
