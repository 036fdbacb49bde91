"""Gaps between distributions, against a sorted comparison."""

import duckdb
import numpy as np
import pytest

from spanstat.operators.distribution import distribution_gap
from spanstat.plans import inbox


def _gap(a, b, x):
    return abs(np.mean(a <= x) - np.mean(b <= x))


def test_gap_equals_a_sorted_comparison(spark):
    rng = np.random.default_rng(6)
    known = np.round(rng.normal(0, 2, 400), 1)
    groups = {"same": np.repeat(known, 2), "shifted": np.round(rng.normal(1, 2, 90), 1), "hot": np.r_[np.zeros(500), 9.0],
              "one": np.array([-50.0]), "high": np.array([70.0, 70.0])}
    new = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("none", None), (None, 1.0)], "g string, value double")
    base = spark.createDataFrame([(float(v),) for v in known] + [(None,)], "value double")
    rows = {r["g"]: r for r in distribution_gap(new, base, "g").collect()}
    assert rows.keys() == {*groups, "none"} and rows["none"]["gap"] is None and rows["none"]["n"] == 0
    assert rows["same"]["gap"] == 0
    for g, values in groups.items():
        widest = max(_gap(values, known, x) for x in np.r_[values, known])
        assert rows[g]["gap"] == pytest.approx(widest, abs=1e-12) and rows[g]["n"] == len(values)
        assert _gap(values, known, rows[g]["gap_at"]) == pytest.approx(widest, abs=1e-9)
    empty = distribution_gap(new, base.limit(0), "g").collect()
    assert len(empty) == 6 and all(r["gap"] is None and r["gap_at"] is None for r in empty)
    assert tuple(distribution_gap(new.limit(0), base).first()) == (0, None, None)
    with pytest.raises(Exception, match="finite"):
        distribution_gap(new, spark.createDataFrame([(float("nan"),)], "value double"), "g").collect()


def test_inbox_files_equal_reference_sql(spark, data_root):
    root = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for table in ("inbox_lines", "readings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    expected = {file: (n, gap) for file, n, gap in con.execute(inbox.INBOX_DISTRIBUTION_SQL).fetchall()}
    rows = inbox.inbox_distribution(spark, root).collect()
    assert {r["file"] for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        assert r["n"] == expected[r["file"]][0] and r["gap"] == pytest.approx(expected[r["file"]][1], abs=1e-9)
