"""Level changes from a stream of files, against SQL over everything that has arrived."""

import datetime as dt

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanstat.plans.streams import LEVEL_CHANGES_SQL
from spanstat.streaming.levels import streaming_level_changes

SCHEMA = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("arrived_at", pa.timestamp("us")), ("line", pa.string())])


def _check(rows, source):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW inbox_lines AS SELECT * FROM '{source}'")
    expected = {r[:2]: r[2:] for r in con.execute(LEVEL_CHANGES_SQL).fetchall()}
    assert {(r["group_id"], r["day"]) for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        n, mean, earlier_n, earlier_mean, score, changed = expected[r["group_id"], r["day"]]
        assert (r["n"], r["earlier_n"], r["changed"]) == (n, earlier_n, changed)
        for name, value in (("mean", mean), ("earlier_mean", earlier_mean), ("score", score)):
            assert r[name] == (None if value is None else pytest.approx(value, rel=1e-6, abs=1e-9))
    return {key for key, value in expected.items() if value[-1]}


def test_late_and_repeated_files_correct_the_levels(spark, scratch):
    rng = np.random.default_rng(3)

    def deliver(name, *files):
        """Made-up deliveries: (day of the file, day of arrival, groups and their values)."""
        rows = [{"file": f"inbox-202603{day:02d}.tsv", "line_no": i, "arrived_at": dt.datetime(2026, 3, arrived), "line": line}
                for day, arrived, groups in files
                for i, line in enumerate([f"r\t{g}\t{v}" for g, vs in groups.items() for v in vs] + ["torn line"])]
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), f"{scratch}/lines/{name}.parquet")

    (spark.createDataFrame([], "a int").write.parquet(f"{scratch}/lines"))  # makes the folder
    level = lambda mean, n=40: np.round(1e6 + rng.normal(mean, 1, n), 3)
    source, out = f"{scratch}/lines/d*.parquet", f"{scratch}/out"
    deliver("d1", (1, 1, {"a": level(0), "same": [5.0] * 40}), (3, 3, {"a": level(4), "same": [6.0]}))
    run = lambda: streaming_level_changes(spark, source, out, max_files=1).collect()
    assert _check(run(), source) == {("a", dt.date(2026, 3, 3))}
    # A late file explains the third day's level, and the first day arrives again without group "same".
    deliver("d2", (2, 4, {"a": level(4), "b": level(0, 2)}), (1, 5, {"a": level(4)}))
    assert _check(run(), source) == set()
    assert _check(run(), source) == set()
    deliver("d3", (3, 6, {}))
    assert not any(r["day"] == dt.date(2026, 3, 3) for r in run())


def test_levels_equal_reference_sql(spark, data_root, scratch):
    source = f"{data_root}/sf0.01/inbox_lines.parquet"
    _check(streaming_level_changes(spark, source, scratch).collect(), source)
