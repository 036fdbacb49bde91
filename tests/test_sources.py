import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanstat.sources import text as T


def lines_df(spark, lines):
    return spark.createDataFrame([("f.tsv", i, ln) for i, ln in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def test_measurements_parse_value_variants(spark):
    lines = ["a\tg1\t1.5", "b\t G1\t 2e1 \r", "c\tg1\t-3", "d\tg1\t.5E-1"]
    got = [tuple(r)[2:] for r in T.parse_measurements(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [("a", "g1", 1.5), ("b", " G1", 20.0), ("c", "g1", -3.0), ("d", "g1", 0.05)]


@pytest.mark.parametrize("bad", ["a\tg1", "a\tg1\t1\t2", "a\tg1\t ", "a\tg1\tabc", "a g1 1", "",
                                 "a\tg1\t1e999", "a\tg1\t1_000"])
def test_malformed_measurement_fails_even_when_only_value_selected(spark, bad):
    # Made-up malformed lines for the test.
    df = T.parse_measurements(lines_df(spark, ["ok\tg\t1.0", bad]))
    with pytest.raises(PySparkException):
        df.select("value").collect()
    with pytest.raises(PySparkException):
        df.count()


def test_classify_defects(spark):
    lines = ["a\tg\t1", "a\tg", "", "a\tg\t \r", "a\tg\tabc", "a\tg\tnan"]
    got = [r["defect"] for r in T.classify_measurements(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [None, "wrong_field_count", "wrong_field_count", "empty_value", "bad_number",
                   "bad_number"]


def test_points_parse(spark):
    lines = ["  3.44467\t-5.712712 ", "", "   ", "1.5e+00  2\r", "4.219999999999999751e+00 1"]
    got = [(r["line_no"], r["features"]) for r in T.parse_points(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [(0, [3.44467, -5.712712]), (3, [1.5, 2.0]), (4, [4.22, 1.0])]
    with pytest.raises(PySparkException):
        T.parse_points(lines_df(spark, ["1 x"])).collect()


def test_centroid_lines_plain_and_keyed(spark):
    df = spark.createDataFrame([
        ("start.txt", 0, "1.0 2.0"), ("start.txt", 1, "3.0\t4.0"), ("start.txt", 2, ""),
        ("step.out", 0, "0\t[1.5, 2.5]"), ("step.out", 1, "3\t[-1.0, 1e-3]"),
    ], "file string, line_no bigint, line string")
    got = sorted(tuple(r) for r in T.parse_centroid_lines(df).collect())
    assert got == [("start.txt", 0, [1.0, 2.0]), ("start.txt", 1, [3.0, 4.0]),
                   ("step.out", 0, [1.5, 2.5]), ("step.out", 3, [-1.0, 0.001])]
    dup = spark.createDataFrame([("s.out", 0, "1\t[1.0]"), ("s.out", 1, "1\t[2.0]")],
                                "file string, line_no bigint, line string")
    with pytest.raises(PySparkException):
        T.parse_centroid_lines(dup).collect()


def test_keyed_and_plain_round_trip(spark, scratch):
    vals = [(0, [4.192016243990489, -4.325283886636254]), (1, [1e-300, 2.5e17]),
            (2, [-0.1, 0.30000000000000004])]
    cents = spark.createDataFrame([(7, c, v) for c, v in vals], "set_id bigint, cluster int, centroid array<double>")
    T.write_centroids_keyed(cents, f"{scratch}/keyed", by="set_id")
    back = T.read_centroids(spark, f"{scratch}/keyed")
    assert sorted((r["cluster"], r["centroid"]) for r in back.collect()) == vals
    T.write_centroids_plain(cents.select("cluster", "centroid"), f"{scratch}/plain")
    back = T.read_centroids(spark, f"{scratch}/plain")
    assert sorted((r["cluster"], r["centroid"]) for r in back.collect()) == vals
    gap = cents.where(F.col("cluster") != 1)
    with pytest.raises(PySparkException):
        T.plain_centroid_lines(gap.select("cluster", "centroid")).collect()


def test_run_logs(spark):
    df = spark.createDataFrame([("l", 0, "2 28.45"), ("l", 1, " 16 17.18  ")],
                               "log string, line_no int, line string")
    got = [tuple(r) for r in T.parse_run_logs(df).orderBy("line_no").collect()]
    assert got == [("l", 0, 2, 28.45), ("l", 1, 16, 17.18)]
    for bad in ["", "2", "2 3 4", "two 3.0"]:
        df = spark.createDataFrame([("l", 0, bad)], "log string, line_no int, line string")
        with pytest.raises(PySparkException):
            T.parse_run_logs(df).collect()


def test_read_text_files(spark, scratch):
    with open(f"{scratch}/p.txt", "w") as fh:
        fh.write("1 2\n\n3 4\n")
    got = sorted((r["file"], r["line_no"], r["features"]) for r in T.read_points(spark, f"{scratch}/p.txt").collect())
    assert got == [("p.txt", 0, [1.0, 2.0]), ("p.txt", 2, [3.0, 4.0])]


def test_write_centroids_formats_and_numeric_keys(spark, scratch):
    cents = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.5])], "cluster int, centroid array<double>")
    for fmt in ("keyed", "plain"):
        T.write_centroids(cents, f"{scratch}/{fmt}", fmt=fmt)
        back = sorted((r["cluster"], r["centroid"]) for r in T.read_centroids(spark, f"{scratch}/{fmt}").collect())
        assert back == [(0, [1.0, 2.0]), (1, [3.0, 4.5])]
    with open(f"{scratch}/m.tsv", "w") as fh:
        fh.write("1\t7\t2.5\n2\t7\t3.5\n")
    got = T.read_measurements(spark, f"{scratch}/m.tsv", key_type="bigint").collect()
    assert sorted((r["reading_id"], r["group_id"], r["value"]) for r in got) == [(1, 7, 2.5), (2, 7, 3.5)]


def test_line_numbers_across_many_splits(spark, scratch):
    lines = [f"{i} {i * 0.5}" if i % 97 else "" for i in range(4000)]
    with open(f"{scratch}/big.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(f"{scratch}/small.txt", "w") as fh:
        fh.write("1 2\n3 4\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = T.read_text_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 5
        rows = {(r["file"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 4002
    assert all(rows[("big.txt", i)] == ln for i, ln in enumerate(lines))
    assert rows[("small.txt", 1)] == "3 4"
