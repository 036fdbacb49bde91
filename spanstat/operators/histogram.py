"""Equal-width histograms, their edges, running totals and the median estimate.

Plan shape: a first pass aggregates each group's range (min, max, count) with
partial aggregation; the range rows are joined back onto the values (a one-row
broadcast for the whole column; per group, the adaptive planner broadcasts the
range table when it is small and otherwise splits the hot key in a sort-merge
join), the bin is a codegen'd expression, and the counts are a second partial
aggregate. Windows only ever run over the at most ``bins + 1`` rows of one
group's counts.

Binning follows Python's float floor division: with ``a = v - lo`` and
``w = (max - lo) / bins``, ``bin = round((a - a mod w) / w)``. The maximum may
fall into an extra bin numbered ``bins``; a zero width puts everything in bin 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanstat.functions.columns import equal_width_bin, floor_quotient, require_finite
from spanstat.workspace import broadcast_if_small, stored


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _check_bins(bins: int) -> None:
    if int(bins) < 1:
        raise ValueError("bins must be at least 1")


def value_ranges(df: DataFrame, col: str, bins: int, by: Sequence[str] = (),
                 extra: Sequence[Column] = ()) -> DataFrame:
    """Per group (or one row): n, lo, hi and width = (hi - lo) / bins.

    Non-finite values fail the job here, so every histogram operator checks them
    even when it only needs the range. ``extra`` adds aggregates computed in
    the same pass.
    """
    v = require_finite(F.col(col))
    aggs = [F.count(v).alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"), *extra]
    rng = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))


def _attach_ranges(df: DataFrame, rng: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        return df.crossJoin(F.broadcast(rng))
    # One row per group: counted and sent to the rows, so these don't move for it.
    few = broadcast_if_small(rng.withColumnsRenamed({k: f"_r_{k}" for k in by}))
    return df.join(few,
                   [df[k].eqNullSafe(F.col(f"_r_{k}")) for k in by]).drop(
        *[f"_r_{k}" for k in by])


def assign_bins(df: DataFrame, col: str = "value", bins: int = 10,
                by: str | Sequence[str] | None = None) -> DataFrame:
    """Add ``bin`` to every row (null where the value is null), measured from the minimum.

    With ``by``, each group is binned over its own range.
    """
    _check_bins(bins)
    keys = _keys(by)
    rng = value_ranges(df, col, bins, keys)
    joined = _attach_ranges(df, stored(rng, "ranges") if keys else rng, keys)
    return joined.withColumn(
        "bin", equal_width_bin(F.col(col), F.col("_lo"), F.col("_w"))
    ).drop("_n", "_lo", "_hi", "_w")


def _binned_counts(df: DataFrame, col: str, bins: int, keys: list[str],
                   rng: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per group and non-empty bin counts, and the per-group ranges they used.

    ``rng`` may carry ranges already computed (with further columns) so callers
    that also need other statistics scan the data once for both.
    """
    if rng is None:
        rng = value_ranges(df, col, bins, keys)
    values = df.select(*keys, F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    if keys:
        rng = stored(rng, "ranges")  # also read by callers
    joined = _attach_ranges(values, rng, keys)
    counted = joined.groupBy(
        *keys, equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_w")).alias("bin")
    ).agg(F.count(F.lit(1)).alias("n"))
    return counted, rng


def histogram(df: DataFrame, col: str = "value", bins: int = 10,
              by: str | Sequence[str] | None = None) -> DataFrame:
    """Counts of the non-empty bins (extra bin kept): [keys...], bin, n."""
    _check_bins(bins)
    keys = _keys(by)
    counted, _ = _binned_counts(df, col, bins, keys)
    return counted.select(*keys, "bin", "n")


def histogram_edges(df: DataFrame, col: str = "value", bins: int = 10) -> DataFrame:
    """The ``bins + 1`` edges ``lo + edge * w`` and the width; no rows without values."""
    _check_bins(bins)
    rng = value_ranges(df, col, bins).where(F.col("_n") > 0)
    return rng.select(
        F.explode(F.sequence(F.lit(0), F.lit(int(bins)))).alias("edge"),
        "_lo", "_w",
    ).select(
        F.col("edge").cast("int").alias("edge"),
        (F.col("_lo") + F.col("edge") * F.col("_w")).alias("boundary"),
        F.col("_w").alias("width"),
    )


def dense_histogram(df: DataFrame, col: str = "value", bins: int = 10) -> DataFrame:
    """Exactly ``bins`` counts, zeros included; the extra bin folds into the last."""
    _check_bins(bins)
    counted, _ = _binned_counts(df, col, bins, [])
    folded = counted.groupBy(F.least(F.col("bin"), F.lit(int(bins) - 1)).alias("bin")).agg(
        F.sum("n").alias("n"))
    spark = df.sparkSession
    all_bins = spark.range(int(bins)).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(folded), "bin", "left").select(
        "bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def cumulative_histogram(df: DataFrame, col: str = "value", bins: int = 10,
                         by: str | Sequence[str] | None = None) -> DataFrame:
    """Non-empty bins with their running count ``cum_n`` in bin order."""
    _check_bins(bins)
    keys = _keys(by)
    counted, _ = _binned_counts(df, col, bins, keys)
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counted.select(*keys, "bin", "n", F.sum("n").over(w).alias("cum_n"))


def _median_estimate(counted: DataFrame, rng: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Interpolate inside the first bin whose running count reaches floor(N / 2)."""
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = counted.select(*keys, "bin", "n", F.sum("n").over(w).alias("cum"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    cum = cum.withColumn("_m", F.floor(total / 2))
    first = Window.partitionBy(*keys).orderBy("bin")
    chosen = (cum.where(F.col("cum") >= F.col("_m"))
              .withColumn("_rk", F.row_number().over(first))
              .where(F.col("_rk") == 1))
    chosen = chosen.select(*keys, F.col("bin").alias("_b"), F.col("n").alias("_nb"),
                           F.col("cum").alias("_cb"), "_m")
    if keys:
        joined = rng.join(chosen.withColumnsRenamed({k: f"_c_{k}" for k in keys}),
                          [rng[k].eqNullSafe(F.col(f"_c_{k}")) for k in keys], "left")
    else:
        joined = rng.join(chosen, F.lit(True), "left")
    estimate = (
        F.when(F.col("_n") == 0, F.lit(None).cast("double"))
        .when((F.col("_b") == int(bins)) | (F.col("_w") == 0), F.col("_hi"))
        .otherwise(
            F.col("_lo") + (F.col("_b") + 1) * F.col("_w")
            - (F.col("_cb") - F.col("_m")) / F.col("_nb") * F.col("_w"))
    )
    return joined.select(*keys, F.col("_n").alias("n"), estimate.alias("estimate"),
                         F.col("_w").alias("width"))


def histogram_median(df: DataFrame, col: str = "value", bins: int = 10,
                     by: str | Sequence[str] | None = None) -> DataFrame:
    """Histogram-interpolated median estimate: [keys...], n, estimate.

    Walks the non-empty bins in order to the first whose running count reaches
    ``m = floor(N / 2)`` and interpolates ``lo + (b + 1) w - (cum_b - m) / n_b w``.
    When that is the extra bin, or the width is zero, the estimate is the maximum.
    """
    _check_bins(bins)
    keys = _keys(by)
    counted, rng = _binned_counts(df, col, bins, keys)
    return _median_estimate(counted, rng, keys, bins).drop("width")


def histogram_median_with_width(df: DataFrame, col: str = "value", bins: int = 10,
                                rng: DataFrame | None = None) -> DataFrame:
    """As :func:`histogram_median`, also returning the bin width.

    ``rng`` may be a range row from :func:`value_ranges` computed with extra
    aggregates, which are then kept beside the estimate.
    """
    _check_bins(bins)
    counted, rng = _binned_counts(df, col, bins, [], rng)
    extra = [c for c in rng.columns if not c.startswith("_")]
    est = _median_estimate(counted, rng, [], bins)
    if not extra:
        return est
    return est.crossJoin(rng.select(*extra))


def binned_counts(df: DataFrame, col: str, bins: int, rng: DataFrame) -> DataFrame:
    """Non-empty bin counts with every column of the one-row ``rng`` carried along."""
    _check_bins(bins)
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    joined = values.crossJoin(F.broadcast(rng))
    carried = [c for c in rng.columns]
    return joined.groupBy(
        equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_w")).alias("bin"), *carried
    ).agg(F.count(F.lit(1)).alias("n"))


def fixed_bin(value: Column, lo: float, width: float) -> Column:
    """Bin against fixed, known edges: floor quotient of ``value - lo`` by ``width``.

    Negative values get negative bins and there is no upper limit.
    """
    if not width > 0:
        raise ValueError("width must be positive")
    v = require_finite(value)
    return floor_quotient(v - F.lit(float(lo)), F.lit(float(width)))


def fixed_histogram(df: DataFrame, col: str, lo: float, width: float) -> DataFrame:
    """Counts per fixed-width bin: bin, n, edge_lo = lo + bin * width."""
    counted = (df.where(F.col(col).isNotNull())
               .groupBy(fixed_bin(F.col(col), lo, width).alias("bin"))
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select("bin", "n",
                          (F.lit(float(lo)) + F.col("bin") * F.lit(float(width))).alias("edge_lo"))
