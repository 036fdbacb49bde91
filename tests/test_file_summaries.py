"""Deciles from stored file summaries, over several runs."""

import datetime as dt

import numpy as np

from spanstat.plans.file_summaries import file_summaries, quantiles_by_day, summarise_new_files

SCHEMA = "file string, line_no long, arrived_at timestamp_ntz, line string"
FRACTIONS = [i / 10 for i in range(1, 10)]


def _lines(day, hour, values):
    """A made-up delivery of one file, with a malformed line at its end."""
    lines = [f"r{i}\tg\t{v}" for i, v in enumerate(values)] + ["r\tg\tbroken"]
    return [(f"inbox-202603{day:02d}.tsv", i, dt.datetime(2026, 3, day, hour), line) for i, line in enumerate(lines)]


def _check(rows, expected):
    assert {(r["day"], r["q"]) for r in rows} == {(d, q) for d in expected for q in FRACTIONS} and len(rows) == 9 * len(expected)
    for r in rows:
        values = np.sort(expected[r["day"]])
        n, first, last = len(values), np.searchsorted(values, r["value"], "left"), np.searchsorted(values, r["value"], "right") - 1
        assert r["n"] == n and first <= last
        aim = r["q"] * (n - 1)
        assert max(first - aim, aim - last, 0) <= 1 + 0.01 * n
    for day in expected:
        found = [r["value"] for r in sorted(rows, key=lambda r: r["q"]) if r["day"] == day]
        assert found == sorted(found)


def test_deciles_follow_new_and_repeated_deliveries(spark, scratch):
    rng = np.random.default_rng(8)
    a, b, c, small = rng.normal(0, 1, 9000), np.repeat([1.5, 2.5], 3000), rng.lognormal(0, 2, 7000), np.array([3.0, -1.0])
    first = _lines(1, 5, a) + _lines(2, 5, b) + _lines(3, 5, [])
    days = {d: dt.date(2026, 3, d) for d in range(1, 5)}
    rows = quantiles_by_day(summarise_new_files(spark.createDataFrame(first, SCHEMA), scratch), FRACTIONS).collect()
    _check(rows, {days[1]: a, days[2]: b, None: np.r_[a, b]})
    # The first file arrives again with other values, the second without any, and a new one comes.
    later = spark.createDataFrame(first + _lines(1, 9, c) + _lines(2, 9, []) + _lines(4, 9, small), SCHEMA)
    rows = quantiles_by_day(summarise_new_files(later, scratch), FRACTIONS).collect()
    _check(rows, {days[1]: c, days[4]: small, None: np.r_[c, small]})
    stored = spark.read.parquet(f"{scratch}/summaries")
    before = stored.count()
    assert max(len(r["sketch"] or b"") for r in stored.collect()) < 8 * 7000
    summarise_new_files(later, scratch)
    assert spark.read.parquet(f"{scratch}/summaries").count() == before == 6
    assert file_summaries(spark, scratch).count() == 4
