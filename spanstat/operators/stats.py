"""Summary statistics and mergeable totals of a numeric column.

All statistics are single-pass declarative aggregates, so Spark computes a
partial aggregate per task and shuffles one row per task and group. A hot
group therefore never lands whole in one task. Variance and standard deviation
use Spark's central-moment aggregates (merged with Chan's formula), which stay
accurate under large common offsets where ``E[x^2] - E[x]^2`` cancels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from spanstat.functions.columns import require_finite
from spanstat.workspace import broadcast_if_small, stored


def stats_columns(value: Column, variance: bool = False) -> list[Column]:
    """n, mean, [variance], std (population form), min and max of ``value``."""
    cols = [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
    ]
    if variance:
        cols.append(F.var_pop(value).alias("variance"))
    cols += [
        F.stddev_pop(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]
    return cols


def totals_columns(value: Column) -> list[Column]:
    """The mergeable totals: n, sum, sum of squares, min and max."""
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("total_sq"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ]


def summary_stats(df: DataFrame, col: str = "value") -> DataFrame:
    """One row of n, mean, population variance and std, min and max; nulls skipped."""
    return df.agg(*stats_columns(F.col(col), variance=True))


def value_totals(df: DataFrame, col: str = "value") -> DataFrame:
    """One row of n, total, total_sq, lo and hi; nulls skipped."""
    return df.agg(*totals_columns(F.col(col)))


def group_stats(df: DataFrame, by: str | Sequence[str], col: str = "value") -> DataFrame:
    """Per-group n, mean, population std (0.0 for one value), min and max.

    Keys compare exactly; a null key is its own group, and a group whose values
    are all null has n = 0 and null statistics.
    """
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*stats_columns(F.col(col)))


def group_value_totals(df: DataFrame, by: str | Sequence[str], col: str = "value") -> DataFrame:
    """Per-group mergeable totals (n, total, total_sq, lo, hi)."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*totals_columns(F.col(col)))


def merge_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge rows of totals (for disjoint row sets) into totals of their union."""
    merged = [
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("total_sq").alias("total_sq"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    ]
    if by:
        return totals.groupBy(*by).agg(*merged)
    return totals.agg(*merged)


def component_stats(df: DataFrame, vector: str = "features") -> DataFrame:
    """Per vector component: dim, n (rows having it), mean, population std, min, max.

    Each row explodes into one row per component; the aggregate is partial per
    task, so only (tasks x dimensions) rows cross the shuffle.
    """
    exploded = df.select(F.posexplode(F.col(vector)).alias("dim", "x"))
    return exploded.groupBy("dim").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    ).select(F.col("dim").cast("int").alias("dim"), "n", "mean", "std", "min", "max")


def outliers(df: DataFrame, by: str, col: str = "value", limit: float = 3.0) -> DataFrame:
    """Rows whose value lies over ``limit`` population standard deviations from its group's mean.

    Adds ``score``, that distance with its sign, to the columns of ``df``. Groups
    compare exactly and a null key is one group; null values and groups of equal
    values give no rows. NaN and infinite values fail the job. The group statistics are counted first and sent to the
    rows if they are few, so a large group stays where it is.
    """
    finite = df.withColumn(col, require_finite(F.col(col)))
    groups = stored(group_stats(finite, by, col).where("min < max").select(
        F.col(by).alias("_by"), F.col("mean").alias("_mean"), F.col("std").alias("_std")), "group-levels")
    score = (F.col(col) - F.col("_mean")) / F.col("_std")
    return (df.join(broadcast_if_small(groups), df[by].eqNullSafe(F.col("_by")))
              .withColumn("score", score).where(F.abs("score") > limit).drop("_by", "_mean", "_std"))


def group_shift(new: DataFrame, known: DataFrame, by: str, col: str = "value") -> DataFrame:
    """How far each group's new mean lies from the known one, in known standard deviations.

    One row per group of either side. ``shift`` is null if a side has no values
    or all known values are equal. NaN and infinite values fail the job.
    """
    new, known = (df.withColumn(col, require_finite(F.col(col))) for df in (new, known))
    a = group_stats(new, by, col).select(F.col(by).alias("_a"), F.col("n").alias("new_n"), F.col("mean").alias("new_mean"), F.lit(True).alias("_new"))
    b = group_stats(known, by, col).select(
        F.col(by).alias("_b"), F.col("n").alias("known_n"), F.col("mean").alias("known_mean"),
        F.col("std").alias("known_std"), (F.col("min") < F.col("max")).alias("_varies"))
    shift = F.when(F.col("_varies"), (F.col("new_mean") - F.col("known_mean")) / F.col("known_std"))
    return a.join(b, F.col("_a").eqNullSafe(F.col("_b")), "full").select(
        F.when(F.col("_new"), F.col("_a")).otherwise(F.col("_b")).alias(by),
        F.coalesce("new_n", F.lit(0)).alias("new_n"), "new_mean",
        F.coalesce("known_n", F.lit(0)).alias("known_n"), "known_mean", "known_std", shift.alias("shift"))
