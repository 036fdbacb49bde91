"""Timed jobs and their timing log."""

from spanstat.plans.measure_files import read_timing_log, timed_summary


def test_timing_log_appends_in_run_order(spark, scratch):
    lines = spark.createDataFrame([("f", 0, "a\tg\t1.5"), ("f", 1, "b\tg\t2.5")],
                                  "file string, line_no bigint, line string")
    first = timed_summary(spark, lines, f"{scratch}/log", workers=2).first()
    timed_summary(spark, lines, f"{scratch}/log", workers=4)
    assert (first["n"], first["mean"], first["workers"]) == (2, 2.0, 2) and first["seconds"] > 0
    log = read_timing_log(spark, f"{scratch}/log").orderBy("line_no").collect()
    assert [(r["line_no"], r["workers"]) for r in log] == [(0, 2), (1, 4)]
    assert log[0]["seconds"] == first["seconds"]
