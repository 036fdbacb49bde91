"""Speedup analysis of timing logs.

A log is a sequence of ``workers seconds`` lines; consecutive blocks of
``block`` lines form one experiment (a short last block is its own). Runs of
an experiment are ordered by workers, then seconds, and the first is the
baseline, whatever its worker count. Every window here is partitioned by
(log, experiment), so each holds at most ``block`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_experiments(runs: DataFrame, by: Sequence[str] | None = None, block: int = 6) -> DataFrame:
    """Add ``experiment`` (= floor(line_no / block)) and the baseline run's
    ``baseline_workers`` and ``baseline_seconds``.

    ``by`` names the columns that identify an experiment; by default it is the
    log and its block of lines.
    """
    if by is None:
        runs = runs.withColumn("experiment", F.floor(F.col("line_no") / block).cast("int"))
        keys = ["log", "experiment"]
    else:
        keys = list(by)
    first = F.min(F.struct("workers", "seconds")).over(Window.partitionBy(*keys))
    return runs.withColumn("_base", first).select(
        *runs.columns,
        F.col("_base.workers").alias("baseline_workers"),
        F.col("_base.seconds").alias("baseline_seconds"))


def speedup(runs: DataFrame, by: Sequence[str] | None = None, block: int = 6) -> DataFrame:
    """Each run's speedup = baseline seconds / seconds (null for a zero time)."""
    based = with_experiments(runs, by, block)
    return based.withColumn(
        "speedup", F.try_divide(F.col("baseline_seconds"), F.col("seconds")))


def efficiency(runs: DataFrame, block: int = 6) -> DataFrame:
    """Speedup divided by the relative increase in workers, per run."""
    sp = speedup(runs, block=block)
    return sp.withColumn(
        "efficiency",
        F.try_divide(F.col("speedup") * F.col("baseline_workers"), F.col("workers")))


def experiment_summary(runs: DataFrame, block: int = 6) -> DataFrame:
    """Per (log, experiment): runs, baseline, max workers, best speedup and who reached it."""
    sp = speedup(runs, block=block)
    # Best speedup first, then the lowest worker count; null speedups never win.
    best = F.min(F.when(F.col("speedup").isNotNull(),
                        F.struct((-F.col("speedup")).alias("neg"), F.col("workers").alias("w"))))
    return sp.groupBy("log", "experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.first("baseline_workers").alias("baseline_workers"),
        F.first("baseline_seconds").alias("baseline_seconds"),
        F.max("workers").alias("max_workers"),
        best.alias("_best"),
    ).select(
        "log", "experiment", "runs", "baseline_workers", "baseline_seconds", "max_workers",
        (-F.col("_best.neg")).alias("best_speedup"), F.col("_best.w").alias("best_workers"))


def _amdahl_best(runs: Column, grid: Column) -> Column:
    """The (sse, serial) with the smallest sum of squared residuals of Amdahl's
    curve over ``runs``, an array of (speedup, ratio), among the serial fractions
    in ``grid``; the lowest fraction wins a tie."""
    def sse(s: Column) -> Column:
        def add(total: Column, run: Column) -> Column:
            residual = run["speedup"] - F.lit(1.0) / (s + (F.lit(1.0) - s) / run["ratio"])
            return total + residual * residual
        return F.aggregate(runs, F.lit(0.0), add)

    return F.array_min(F.transform(grid, lambda s: F.struct(sse(s).alias("sse"), s.alias("serial"))))


def amdahl_fit(runs: DataFrame, block: int = 6, coarse: int = 1000, fine: int = 2000) -> DataFrame:
    """Least-squares serial fraction of Amdahl's law per experiment.

    Minimises ``sum_i (speedup_i - 1 / (s + (1 - s) / r_i))^2`` over ``s`` in
    [0, 1], with ``r_i`` the worker ratio to the baseline; runs with a zero time
    are left out and experiments need two usable runs. The search is a grid of
    ``coarse + 1`` points followed by a grid of ``fine + 1`` points over the two
    coarse cells around the best, giving the minimiser to 1e-6 for the smooth
    one-dimensional objective. An experiment's runs, at most ``block``, are
    gathered in one array and both grids are searched within that row.
    """
    usable = speedup(runs, block=block).where(F.col("seconds") != 0).select(
        "log", "experiment", F.struct(
            "speedup", (F.col("workers") / F.col("baseline_workers")).alias("ratio")).alias("run"))
    fits = usable.groupBy("log", "experiment").agg(
        F.sort_array(F.collect_list("run")).alias("runs")).where(F.size("runs") >= 2)
    step = 1.0 / coarse
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(coarse)), lambda g: g / F.lit(coarse))

    def closer(near: Column) -> Column:
        around = F.transform(F.sequence(F.lit(0), F.lit(fine)), lambda g: F.least(F.lit(1.0), F.greatest(
            F.lit(0.0), near - step + g * (2 * step / fine))))
        return _amdahl_best(F.col("runs"), around)

    # As an array's only element the coarse result is computed once, not per grid point.
    near = F.array(_amdahl_best(F.col("runs"), everywhere)["serial"])
    return fits.withColumn("best", F.transform(near, closer)[0]).select(
        "log", "experiment", F.col("best.serial").alias("serial"),
        F.sqrt(F.col("best.sse") / F.size("runs")).alias("rmse"))
