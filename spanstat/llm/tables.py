"""Shared pieces of the text operators: reading, saving and numbering tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanstat.workspace import job_folder, table_path

#: What counts as white space between words: the six ASCII characters.
SPACE_CLASS = r" \t-\r"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder all executors share and read it back.

    Cuts the lineage: a lost executor costs no more than the tasks it ran, and
    later passes read the small result instead of the texts.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a key that tells rows apart, also repeated ones. Stable once saved."""
    return df.withColumn(name, F.monotonically_increasing_id())


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; none for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACE_CLASS}]++|(?<![{SPACE_CLASS}])[{SPACE_CLASS}]++$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACE_CLASS}]+"))
