"""How far two distributions lie apart, from running counts in one distributed order.

The gap of two columns is the largest difference between their shares of values
up to any number. It sees changes that leave the mean alone. Equal values are
counted before they move, and a value's running count is what its own part of
the order holds before it plus what all earlier parts hold, so neither a large
group nor a frequent value gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanstat.functions.columns import require_finite
from spanstat.workspace import broadcast_if_small, stored


def running_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add to each (keys, value, n) the sum of ``n`` up to it and the last value before it that has an ``n`` over 0.

    Values are distinct within the keys, which are never null. The new columns are ``upto`` and ``before``.
    """
    keys = list(keys)
    parts = stored(counts.repartitionByRange(*keys, "value").withColumn("_part", F.spark_partition_id()), "ordered")
    last = F.max(F.when(F.col("n") > 0, F.col("value")))
    # One row per part of the order (and key in it).
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*keys, "_part").agg(F.sum("n").alias("_n"), last.alias("_last")).select(
        *keys, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"), F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_part").orderBy("value")
    ranked = parts.withColumns({
        "_sum": F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "_before": last.over(inside.rowsBetween(Window.unboundedPreceding, -1))})
    return ranked.join(broadcast_if_small(stored(offsets, "offsets")), [*keys, "_part"]).select(
        *counts.columns, (F.col("_offset") + F.col("_sum")).alias("upto"), F.coalesce("_before", "_carried").alias("before"))


def distribution_gap(new: DataFrame, known: DataFrame, by: str | None = None, col: str = "value") -> DataFrame:
    """The gap between new and known values: ([by], n, gap, gap_at), for each group of ``new`` on its own.

    ``gap`` is the largest absolute difference, over all numbers x, between the
    share of a group's new values up to x and that of all known values.
    ``gap_at`` is a value where it is reached. Null values are skipped, repeated
    ones count each time, and NaN or infinite ones fail the job. Without values
    on either side both are null. A null group is none and is left out.
    """
    keys = [by] if by else []
    value = require_finite(F.col(col)).alias("value")
    groups = new.where(F.col(by).isNotNull()) if by else new
    mine = groups.select(*keys, value).where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    mine = stored(running_counts(mine, keys), "new-values")
    base = known.select(value).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    # New values take part in the order of the known ones, with a count of 0.
    base = stored(running_counts(base.unionByName(mine.select("value", F.lit(0).cast("long").alias("n")))
                                     .groupBy("value").agg(F.sum("n").alias("n"))), "known-values")
    size = F.broadcast(base.agg(F.sum("n").alias("known_n")))
    totals = stored(groups.groupBy(*keys).agg(F.count(col).alias("n")), "new-sizes")

    places = mine.select(*keys, "value", F.col("n").alias("here"), F.col("upto").alias("mine"), F.col("before").alias("last")).join(
        base.select("value", F.col("n").alias("known_here"), F.col("upto").alias("known"), F.col("before").alias("known_last")), "value")
    places = (places.join(broadcast_if_small(totals), keys) if keys else places.crossJoin(F.broadcast(totals))).crossJoin(size)
    apart = lambda a, b: F.abs(a / F.col("n") - b / F.nullif(F.col("known_n"), F.lit(0)))
    # Between new values the gap only changes with known ones, so it is largest at a new value or right before one.
    at = F.struct(apart(F.col("mine"), F.col("known")).alias("gap"), F.col("value").alias("at"))
    below = F.greatest("last", "known_last")
    ahead = F.when(below.isNotNull(), F.struct(
        apart(F.col("mine") - F.col("here"), F.col("known") - F.col("known_here")).alias("gap"), below.alias("at")))
    widest = places.groupBy(*keys).agg(F.max(F.greatest(at, ahead)).alias("w"))
    out = totals.join(widest, keys, "left") if keys else totals.crossJoin(F.broadcast(widest))
    return out.select(*keys, "n", "w.gap", F.when(F.col("w.gap").isNotNull(), F.col("w.at")).alias("gap_at"))
