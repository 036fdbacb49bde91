import datetime as dt

import pytest
from pyspark.sql import functions as F

from spanstat.operators import stats as S
from spanstat.plans.inbox import daily_stats, ingest_measurements
from spanstat.streaming import aggregates as A
from spanstat.streaming import inbox as I


def write_parts(df, folder, parts):
    """Write ``df`` as separate files, one per part id, to simulate arrivals."""
    for p in parts:
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def readings(spark):
    rows = [(f"r{i}", f"g{i % 5}" if i % 11 else None, None if i % 13 == 0 else float(i % 37) - 3.5, i % 4)
            for i in range(400)]
    return spark.createDataFrame(rows, "reading_id string, group_id string, value double, _part int")


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def test_summary_stream_restarts_without_double_counting(spark, scratch):
    df = readings(spark)
    src, out = f"{scratch}/src", f"{scratch}/out"
    write_parts(df, src, [0, 1])
    A.streaming_summary(spark, src, out, max_files=1)
    write_parts(df, src, [2, 3])
    got = A.streaming_summary(spark, src, out, max_files=1).collect()
    # A third run with nothing new leaves the result unchanged.
    again = A.streaming_summary(spark, src, out, max_files=1).collect()
    expected = S.summary_stats(df.drop("_part")).drop("variance").collect()
    close([tuple(r) for r in got], [tuple(r) for r in expected])
    close([tuple(r) for r in again], [tuple(r) for r in expected])


def test_group_and_histogram_streams_equal_batch(spark, scratch):
    df = readings(spark)
    src = f"{scratch}/src"
    write_parts(df, src, [0, 1, 2, 3])
    got = sorted((tuple(r) for r in A.streaming_group_stats(spark, src, f"{scratch}/g", 2).collect()),
                 key=str)
    exp = sorted((tuple(r) for r in S.group_stats(df.drop("_part"), "group_id").collect()), key=str)
    close(got, exp)
    hist = {r["bin"]: r["n"] for r in A.streaming_fixed_histogram(spark, src, f"{scratch}/h", 0.0, 25.0).collect()}
    vals = [r["value"] for r in df.collect() if r["value"] is not None]
    expect = {}
    for v in vals:
        expect[int(v // 25.0)] = expect.get(int(v // 25.0), 0) + 1
    assert hist == expect


def inbox(spark):
    t = dt.datetime
    rows = []
    # Made-up arriving files: day 1 on time, day 2 late, day 1 re-delivered changed.
    for i in range(5):
        rows.append(("inbox-20260301-a.tsv", i, t(2026, 3, 1, 10), f"x{i}\tg1\t{i}.5", 0))
    rows.append(("inbox-20260301-a.tsv", 5, t(2026, 3, 1, 10), "bad line", 0))
    for i in range(3):
        rows.append(("inbox-20260302-b.tsv", i, t(2026, 3, 4, 1), f"y{i}\tg2\t{10 * i}", 1))
    for i in range(4):
        rows.append(("inbox-20260301-a.tsv", i, t(2026, 3, 5, 9), f"x{i}\tg1\t{i}", 2))
    rows.append(("inbox-20260303-c.tsv", 0, t(2026, 3, 5, 9), "z\tg3\t", 2))
    return spark.createDataFrame(rows, "file string, line_no bigint, arrived_at timestamp_ntz, line string, _part int")


def test_inbox_stream_replaces_redelivered_files(spark, scratch):
    df = inbox(spark)
    src, out = f"{scratch}/src", f"{scratch}/out"
    write_parts(df, src, [0, 1])
    I.streaming_daily_stats(spark, src, out, max_files=1)
    write_parts(df, src, [2])
    got = sorted(tuple(r) for r in I.streaming_daily_stats(spark, src, out, max_files=1).collect())
    exp = sorted(tuple(r) for r in daily_stats(df.drop("_part")).collect())
    close(got, exp)
    day1 = [r for r in got if r[0] == dt.date(2026, 3, 1)][0]
    assert day1[1:4] == (1, 1, 4)  # one file, arrived late, four lines of the new copy
    totals = {r["file"]: r for r in I.incremental_file_totals(spark, src, out).collect()}
    assert totals["inbox-20260303-c.tsv"]["n"] == 0 and totals["inbox-20260303-c.tsv"]["bad"] == 1
    assert totals["inbox-20260303-c.tsv"]["total"] is None
    assert totals["inbox-20260301-a.tsv"]["total"] == 6.0


def test_ingest_replaces_and_is_idempotent(spark, scratch):
    df = inbox(spark)
    out = f"{scratch}/ingest"
    typed, quarantine = ingest_measurements(df.where("_part < 2").drop("_part"), out)
    assert typed.where(F.col("file") == "inbox-20260301-a.tsv").count() == 5
    assert quarantine.count() == 1
    typed, quarantine = ingest_measurements(df.drop("_part"), out)
    first = sorted(tuple(r) for r in typed.collect())
    assert len([r for r in first if r[0] == "inbox-20260301-a.tsv"]) == 4
    assert sorted(r["reason"] for r in quarantine.collect()) == ["empty_value"]
    typed, quarantine = ingest_measurements(df.drop("_part"), out)
    assert sorted(tuple(r) for r in typed.collect()) == first
