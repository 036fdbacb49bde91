"""Readers and writers for the headerless text formats.

Formats:

* measurements: ``id TAB group TAB value`` per line;
* points: numbers separated by runs of spaces or tabs;
* centroids, plain: the point format, the 0-based line number being the id;
* centroids, keyed: ``id TAB [x, y, ...]`` (a JSON array);
* run logs: ``workers SPACE seconds``.

Every parser works on a DataFrame with a ``line`` column (plus whatever other
columns it carries, such as ``file`` and ``line_no``), so text files, tables of
lines and streams go through the same code. ``read_text_lines`` turns text files
into such a DataFrame. Strict parsers fail the job on a malformed line through
a filter predicate, which the optimizer keeps however few columns are selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanstat.functions.columns import (
    NUMBER_PATTERN,
    guard,
    is_finite,
    strip_outer,
    tokens_to_vector,
    whitespace_tokens,
)
from spanstat.workspace import broadcast_if_small, stored

# Defect labels for measurement lines, in the order they are tested.
DEFECTS = ("wrong_field_count", "empty_value", "bad_number")


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Text files as rows of file (name), line_no (0-based) and line.

    Files are read split across tasks however large they are. With
    ``numbered``, exact line numbers come from counting the lines of every
    split, a running total of those counts per file in split order, and each
    line's index inside its split. The table of splits is counted and sent to the
    lines, so these stay where they are read. Both passes must cut the files
    alike; for that the session's ``spark.sql.files.minPartitionNum`` is set if it
    isn't, and a line of an unknown split fails the job. Without ``numbered``
    ``line_no`` is null and the counting pass is skipped.
    """
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    raw = spark.read.text(path)
    if not numbered:
        return raw.select(name.alias("file"), F.lit(None).cast("bigint").alias("line_no"),
                          F.col("value").alias("line"))
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # Else Spark cuts by the number of executors at hand, which may change between the passes.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    # Files of one name in different folders are numbered apart.
    rows = raw.select(name.alias("file"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    splits = rows.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_id").alias("_first"))
    in_file = Window.partitionBy("_path").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = stored(splits.withColumn("_offset", F.sum("_n").over(in_file) - F.col("_n")), "splits")
    known = guard(F.col("_offset").isNotNull(), F.concat(F.lit("files were cut anew while being read: "), F.col("_path")))
    return rows.join(broadcast_if_small(offsets, 1_000_000), ["_path", "_start"], "left").where(known).select(
        "file", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "line")


def measurement_fields(line: Column) -> Column:
    """The tab-separated fields of a line (an empty line gives one field)."""
    return F.split(line, "\t", -1)


def measurement_defect(line: Column) -> Column:
    """Null for a well-formed measurement line, else the first defect found."""
    fields = measurement_fields(line)
    value = strip_outer(F.get(fields, 2))
    return (
        F.when(F.size(fields) != 3, F.lit("wrong_field_count"))
        .when(value == "", F.lit("empty_value"))
        .when(~value.rlike(NUMBER_PATTERN), F.lit("bad_number"))
        .when(~is_finite(value.cast("double")), F.lit("bad_number"))
    )


def _measurement_columns(line: Column) -> list[Column]:
    fields = measurement_fields(line)
    return [
        F.get(fields, 0).alias("reading_id"),
        F.get(fields, 1).alias("group_id"),
        strip_outer(F.get(fields, 2)).cast("double").alias("value"),
    ]


def parse_measurements(lines: DataFrame, line_col: str = "line", keep: bool = True) -> DataFrame:
    """Typed reading_id, group_id and value; any malformed line fails the job.

    Ids and groups are kept exactly as written; the value ignores outer
    whitespace and carriage returns and must be a finite decimal or scientific
    number. With ``keep`` the other columns of ``lines`` are carried along.
    """
    line = F.col(line_col)
    checked = lines.filter(guard(
        measurement_defect(line).isNull(),
        F.concat(F.lit("malformed measurement line: "), line)))
    others = [c for c in lines.columns if c != line_col] if keep else []
    return checked.select(*others, *_measurement_columns(line))


def classify_measurements(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient parse: adds ``defect`` (null when well-formed) and the typed
    reading_id, group_id and value, which are null on malformed lines."""
    line = F.col(line_col)
    ok = F.col("defect").isNull()
    with_defect = lines.withColumn("defect", measurement_defect(line))
    return with_defect.select(
        *with_defect.columns,
        *[F.when(ok, c).alias(name) for name, c in zip(
            ("reading_id", "group_id", "value"),
            [F.get(measurement_fields(line), 0), F.get(measurement_fields(line), 1),
             strip_outer(F.get(measurement_fields(line), 2)).cast("double")])])


def read_measurements(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Measurement text files as file, reading_id, group_id, value (strict).

    ``key_type`` casts the id and group fields (for example ``"bigint"``); a key
    that does not convert fails the job.
    """
    parsed = parse_measurements(read_text_lines(spark, path, numbered=False)).drop("line_no")
    if key_type == "string":
        return parsed
    return parsed.select("file", *[F.col(k).cast(key_type).alias(k) for k in ("reading_id", "group_id")],
                         "value")


def parse_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Point lines as ``features`` vectors; blank lines are skipped and any
    non-numeric token fails the job."""
    tokens = whitespace_tokens(F.col(line_col))
    others = [c for c in lines.columns if c != line_col]
    with_tokens = lines.select(*others, F.col(line_col), tokens.alias("_t")).where(F.size("_t") > 0)
    return with_tokens.select(*others, tokens_to_vector(F.col("_t"), "point line",
                                                       F.col(line_col)).alias("features"))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Point text files as file, line_no, features."""
    return parse_points(read_text_lines(spark, path))


KEYED_PATTERN = r"^\s*([+-]?[0-9]+)\t(\[.*\])\s*$"


def parse_centroid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Centroid lines (plain or keyed) as file, cluster, centroid.

    Keyed lines carry their id; any other non-blank line is plain and takes its
    0-based ``line_no`` as the id. A file with a repeated id or vectors of
    different lengths fails the job.
    """
    line = F.col(line_col)
    keyed = line.rlike(KEYED_PATTERN)
    plain_tokens = whitespace_tokens(line)
    json_vec = F.from_json(F.regexp_extract(line, KEYED_PATTERN, 2), "array<double>")
    parsed = lines.where(F.size(whitespace_tokens(line)) > 0).select(
        "file",
        F.when(keyed, F.regexp_extract(line, KEYED_PATTERN, 1).cast("int"))
        .otherwise(F.col("line_no").cast("int")).alias("cluster"),
        F.when(keyed, F.when(
            json_vec.isNull() | F.exists(json_vec, lambda x: x.isNull()),
            F.raise_error(F.concat(F.lit("bad keyed centroid line: "), line))
        ).otherwise(json_vec))
        .otherwise(tokens_to_vector(plain_tokens, "centroid line", line)).alias("centroid"),
    )
    per_file = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("cluster").alias("_ids"),
        F.min(F.size("centroid")).alias("_dmin"), F.max(F.size("centroid")).alias("_dmax"))
    checked = parsed.join(per_file, "file").filter(guard(
        (F.col("_rows") == F.col("_ids")) & (F.col("_dmin") == F.col("_dmax")),
        F.concat(F.lit("centroid file repeats an id or mixes vector lengths: "), F.col("file"))))
    return checked.select("file", "cluster", "centroid")


def read_centroids(spark: SparkSession, path: str, keyed_only: bool = False) -> DataFrame:
    """Centroid files (plain or keyed) as file, cluster, centroid.

    With ``keyed_only`` the files must be keyed (every line carries its id), so
    lines need no numbering; a plain line then fails the job.
    """
    if not keyed_only:
        return parse_centroid_lines(read_text_lines(spark, path))
    lines = read_text_lines(spark, path, numbered=False)
    line = F.col("line")
    checked = lines.filter(guard(
        line.rlike(KEYED_PATTERN) | (F.size(whitespace_tokens(line)) == 0),
        F.concat(F.lit("not a keyed centroid line: "), line)))
    return parse_centroid_lines(checked)


def keyed_line(cluster: Column, centroid: Column) -> Column:
    """``id TAB [x, y, ...]``; doubles are written in their shortest exact form."""
    return F.concat(cluster.cast("string"), F.lit("\t"), F.to_json(centroid))


def plain_line(centroid: Column) -> Column:
    """Coordinates separated by single spaces, each in shortest exact form."""
    return F.array_join(F.transform(centroid, lambda x: x.cast("string")), " ")


def keyed_centroid_lines(centroids: DataFrame, by: str | None = "set_id") -> DataFrame:
    """Keyed text lines for centroid rows: [by], cluster, line."""
    keys = [by] if by else []
    return centroids.select(*keys, F.col("cluster").cast("int").alias("cluster"),
                            keyed_line(F.col("cluster"), F.col("centroid")).alias("line"))


def write_centroids_keyed(centroids: DataFrame, path: str, by: str | None = "set_id") -> None:
    """Write keyed centroid lines; with ``by``, one folder (and file) per set."""
    lines = keyed_centroid_lines(centroids, by)
    if by:
        (lines.repartition(by).sortWithinPartitions(by, "cluster").select(by, "line")
         .write.mode("overwrite").partitionBy(by).text(path))
    else:
        lines.orderBy("cluster").select("line").coalesce(1).write.mode("overwrite").text(path)


def plain_centroid_lines(centroids: DataFrame) -> DataFrame:
    """line_no = cluster and the plain line; ids must be exactly 0..k-1."""
    stats = centroids.agg(F.count(F.lit(1)).alias("_k"), F.countDistinct("cluster").alias("_d"),
                          F.min("cluster").alias("_lo"), F.max("cluster").alias("_hi"))
    checked = centroids.crossJoin(F.broadcast(stats)).filter(guard(
        (F.col("_k") == F.col("_d")) & (F.col("_lo") == 0) & (F.col("_hi") == F.col("_k") - 1),
        F.lit("plain centroid output needs ids 0..k-1 without gaps or repeats")))
    return checked.select(F.col("cluster").cast("int").alias("line_no"),
                          plain_line(F.col("centroid")).alias("line"))


def write_centroids_plain(centroids: DataFrame, path: str) -> DataFrame:
    """Write one plain centroid file ordered by cluster; returns its lines."""
    lines = plain_centroid_lines(centroids)
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("overwrite").text(path)
    return lines


def write_centroids(centroids: DataFrame, path: str, fmt: str = "keyed") -> None:
    """Save one centroid set as ``keyed`` lines or as a ``plain`` file readable as
    starting centroids (which needs ids 0..k-1)."""
    if fmt == "keyed":
        write_centroids_keyed(centroids.select("cluster", "centroid"), path, by=None)
    elif fmt == "plain":
        write_centroids_plain(centroids.select("cluster", "centroid"), path)
    else:
        raise ValueError("fmt is 'keyed' or 'plain'")


RUN_LINE_PATTERN = r"^\s*([+-]?[0-9]+)\s+([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def parse_run_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Timing log lines as log, line_no, workers, seconds; anything else fails the job."""
    line = F.col(line_col)
    checked = lines.filter(guard(line.rlike(RUN_LINE_PATTERN),
                                 F.concat(F.lit("malformed timing line: "), line)))
    others = [c for c in lines.columns if c != line_col]
    return checked.select(
        *others,
        F.regexp_extract(line, RUN_LINE_PATTERN, 1).cast("int").alias("workers"),
        F.regexp_extract(line, RUN_LINE_PATTERN, 2).cast("double").alias("seconds"))


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Timing log files as log, line_no, workers, seconds."""
    lines = read_text_lines(spark, path).withColumnRenamed("file", "log")
    return parse_run_logs(lines.select("log", F.col("line_no").cast("int"), "line"))
