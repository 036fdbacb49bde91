"""Daily levels per group as measurement files arrive, and the days that depart from the past.

Each micro-batch stores only totals of its own lines, per delivered copy and group,
under ``out/parts/batch=N``. A batch that is replayed after a stop overwrites its own
part, so nothing counts twice. Levels follow from all parts together: a file's latest
copy replaces earlier ones, and a late file corrects its own day and all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanstat.plans.inbox import file_day
from spanstat.sources.text import classify_measurements
from spanstat.streaming.aggregates import read_stream
from spanstat.workspace import path_exists

PART_SCHEMA = ("file string, arrived_at timestamp_ntz, group_id string, n bigint, "
               "mean double, m2 double, lo double, hi double")


def copy_group_totals(lines: DataFrame) -> DataFrame:
    """Totals per delivered copy and group; copies without a value keep a row with n = 0."""
    v = F.col("value")
    return classify_measurements(lines).groupBy("file", "arrived_at", "group_id").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("lo"), F.max(v).alias("hi"))


def level_changes(parts: DataFrame, least: int = 30, limit: float = 3.0) -> DataFrame:
    """Each group's days against all its earlier days, from totals of delivered copies.

    ``score`` is the distance of the day's mean from the mean of all earlier values, in
    standard errors of a day with that many values. It is null without earlier values or
    if these are all equal. A day has ``changed`` if the score exceeds ``limit`` either way
    after at least ``least`` earlier values.
    """
    newest = F.max("arrived_at").over(Window.partitionBy("file"))
    kept = (parts.withColumn("_newest", newest).where("arrived_at = _newest AND n > 0")
            .withColumn("day", file_day(F.col("file"))))
    # Moments are taken around the group's own mean, so a large common offset costs no accuracy.
    centres = kept.groupBy("group_id").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    off = F.col("mean") - F.col("centre")
    days = kept.join(centres, "group_id").groupBy("group_id", "day").agg(
        F.first("centre").alias("centre"), F.sum("n").alias("n"), F.sum(F.col("n") * off).alias("first"),
        F.sum(F.col("m2") + F.col("n") * off * off).alias("second"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    # One row per day and group.
    earlier = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("*", *[f(c).over(earlier).alias(f"past_{c}") for f, c in (
        (F.sum, "n"), (F.sum, "first"), (F.sum, "second"), (F.min, "lo"), (F.max, "hi"))])
    step, past_step = F.col("first") / F.col("n"), F.col("past_first") / F.col("past_n")
    deviation = F.sqrt(F.greatest(F.col("past_second") / F.col("past_n") - past_step * past_step, F.lit(0.0)))
    score = F.when((F.col("past_lo") < F.col("past_hi")) & (deviation > 0), (step - past_step) * F.sqrt("n") / deviation)
    scored = past.select(
        "group_id", "day", "n", (F.col("centre") + step).alias("mean"), F.coalesce("past_n", F.lit(0)).alias("earlier_n"),
        (F.col("centre") + past_step).alias("earlier_mean"), score.alias("score"))
    changed = (F.col("earlier_n") >= least) & (F.abs("score") > limit)
    return scored.withColumn("changed", F.coalesce(changed, F.lit(False)))


def streaming_level_changes(spark: SparkSession, path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Read what has arrived since the last run and return :func:`level_changes` over everything so far."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        copy_group_totals(batch).write.mode("overwrite").parquet(f"{out}/parts/batch={batch_id}")

    stream = read_stream(spark, path, max_files).select("file", "line_no", "arrived_at", "line")
    query = (stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{out}/parts"):
        return level_changes(spark.createDataFrame([], PART_SCHEMA))
    # Parts of one copy from several batches add up.
    return level_changes(spark.read.schema(PART_SCHEMA).parquet(f"{out}/parts"))
