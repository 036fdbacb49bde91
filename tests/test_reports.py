"""Outlier, shift and scaling reports against reference SQL or plain sums."""

import duckdb
import pytest

from spanstat.plans import inbox, readings, timing


def same(spark_rows, sql_rows):
    key = lambda r: tuple((x is not None, round(x, 6) if isinstance(x, float) else x) for x in r)
    a, b = (sorted((key(r) for r in rows), key=repr) for rows in (spark_rows, sql_rows))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for (_, p), (_, q) in zip(x, y):
            assert p == (pytest.approx(q, rel=1e-5, abs=1e-5) if isinstance(q, float) else q)


@pytest.mark.parametrize("query,sql", [(readings.readings_group_outliers, readings.GROUP_OUTLIERS_SQL),
                                       (inbox.inbox_shift, inbox.INBOX_SHIFT_SQL),
                                       (readings.readings_cleanup, readings.CLEANUP_SQL)])
def test_equals_reference_sql(spark, data_root, query, sql):
    root = f"{data_root}/sf0.001"
    db = duckdb.connect()
    for table in ("readings", "inbox_lines"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    same([tuple(r) for r in query(spark, root).collect()], db.execute(sql).fetchall())


def test_scaling_report_counts_every_run(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = timing.run_logs_scaling_report(spark, root).collect()
    assert sum(r["runs"] for r in rows) == spark.read.parquet(f"{root}/run_log_lines.parquet").count()
    assert len({(r["data_rows"], r["workers"]) for r in rows}) == len(rows)
    for r in rows:
        assert (r["mean_speedup"] is None) == (r["timed"] == 0)
        assert (r["throughput"] is None) == (r["timed"] == 0 or r["data_rows"] is None)


def test_cleanup_loses_no_reading(spark, scratch):
    nan = float("nan")
    rows = [("a", "g", 1.0)] * 3 + [("b", "g", 1.0), ("b", "g", 2.0), ("b", "g", 2.0), ("c", None, None),
                                    ("c", None, None), ("d", "g", nan), ("d", "g", nan), ("e", "g", 0.0), ("e", "G", 0.0)]
    table = spark.createDataFrame(rows, "reading_id string, group_id string, value double")
    clean, conflicts = readings.clean_readings(table, f"{scratch}/out")
    assert {r["reading_id"]: r["copies"] for r in clean.collect()} == {"a": 3, "c": 2, "d": 2}
    assert sorted((r["reading_id"], r["group_id"], r["value"], r["copies"]) for r in conflicts.collect()) == [
        ("b", "g", 1.0, 1), ("b", "g", 2.0, 2), ("e", "G", 0.0, 1), ("e", "g", 0.0, 1)]
