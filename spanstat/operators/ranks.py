"""Order statistics: exact values at ranks, medians, global positions, quantiles.

Exact selection never gathers a column, or one group of it, into one task.
Each target rank keeps a value interval known to hold its answer. A pass over
the data counts, per target, the values of its interval in ``fanout`` buckets
together with each bucket's own min and max (a partial aggregate, so a hot key
is spread over every task). The bucket holding the rank becomes the next
interval, tightened to the values actually present, until that is one value.

Buckets have equal width, except in the second pass: an interval that still
spans several powers of two is cut by exponent there. After that its ends share
their exponent, and each pass settles another 13 bits of the fraction. With the
pass for the range, no distribution of values takes more than 7 passes; most
take 3.

The small per-target state is written to the shared folder each pass, so a lost
executor only recomputes the current pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanstat.functions.columns import require_finite
from spanstat.workspace import broadcast_if_small, checkpoint_root, stored

#: Buckets of a pass: 13 bits of a value.
DEFAULT_FANOUT = 8192


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on null-safe key equality (a null key is a group of its own)."""
    if not keys:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(
            right, F.lit(True), how)
    renamed = broadcast_if_small(right.withColumnsRenamed({k: f"_j_{k}" for k in keys}))
    cond = [left[k].eqNullSafe(F.col(f"_j_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_j_{k}" for k in keys])


def clean_values(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Key columns plus ``_v``: the non-null values, failing the job on non-finite ones."""
    return df.select(*keys, require_finite(F.col(col)).alias("_v")).where(F.col("_v").isNotNull())


def values_at_ranks(values: DataFrame, targets: DataFrame, keys: Sequence[str] = (),
                    fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Exact value at each requested 0-based rank of the ascending order.

    ``values`` has the key columns and ``_v`` (non-null, finite). ``targets`` has
    the key columns, ``rank`` and the key's ``_n``, ``_lo`` and ``_hi`` (count, min
    and max). Returns the key columns, ``rank`` and ``value``.
    """
    keys = list(keys)
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    state = stored(targets.select(
        *keys, F.col("rank").cast("bigint").alias("rank"),
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"),
        F.lit(0).cast("bigint").alias("below"), F.col("_n").cast("bigint").alias("cnt"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("answer"),
    ), "ranks")
    resolved_parts, turn = [], 0
    while True:
        open_ = state.where(F.col("answer").isNull())
        resolved_parts.append(state.where(F.col("answer").isNotNull())
                              .select(*keys, "rank", F.col("answer").alias("value")))
        if open_.isEmpty():
            break
        turn += 1
        state = stored(_narrow(values, open_, keys, fanout, turn), "ranks")
    out = resolved_parts[0]
    for part in resolved_parts[1:]:
        out = out.unionByName(part)
    return out


def _exponent(v):
    """A value's binary exponent with fraction and sign: rises with the value through all doubles."""
    return F.coalesce(F.signum(v) * (F.log2(F.abs(v)) + 1075), F.lit(0.0))


def _bucket(v, lo, hi, fanout: int, turn: int):
    """Bucket of a value between two different ends, which never share one: every
    pass tells apart at least the smallest and the largest value of an interval."""
    # Halves keep (hi - lo) finite even for ranges near the double limits.
    scaled = (v * 0.5 - lo * 0.5) / F.nullif(hi * 0.5 - lo * 0.5, F.lit(0.0))
    if turn == 2:
        a, b = _exponent(lo), _exponent(hi)
        scaled = F.when(b - a > 1, (_exponent(v) - a) / F.nullif(b - a, F.lit(0.0))).otherwise(scaled)
    inner = F.least(F.floor(scaled * fanout), F.lit(fanout - 1)).cast("int")
    return F.when(v <= lo, 0).when(v >= hi, fanout - 1).otherwise(inner)


def _intervals(targets: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (key, interval) pairs: ranks sharing an interval read the data once."""
    return targets.select(*keys, "lo", "hi", "below").dropDuplicates([*keys, "lo", "hi", "below"])


def _back_to_targets(targets: DataFrame, per_interval: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-interval results to every target rank of that interval."""
    renamed = per_interval.withColumnsRenamed(
        {c: f"_i_{c}" for c in [*keys, "lo", "hi", "below"]})
    cond = [targets[k].eqNullSafe(F.col(f"_i_{k}")) for k in keys] + [
        targets[c] == F.col(f"_i_{c}") for c in ("lo", "hi", "below")]
    return targets.join(renamed, cond).drop(*[f"_i_{c}" for c in [*keys, "lo", "hi", "below"]])


def _narrow(values: DataFrame, wide: DataFrame, keys: list[str], fanout: int, turn: int) -> DataFrame:
    """One pass: move each wide target's interval to the bucket holding its rank."""
    intervals = _intervals(wide, keys)
    joined = _join_on_keys(values, intervals, keys).where(
        (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    bucket = _bucket(F.col("_v"), F.col("lo"), F.col("hi"), fanout, turn)
    counts = joined.groupBy(*keys, "lo", "hi", "below", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax"))
    per_target = _back_to_targets(wide.select(*keys, "rank", "lo", "hi", "below"), counts, keys)
    w = Window.partitionBy(*keys, "rank").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = per_target.withColumn("cum", F.sum("c").over(w))
    hit = cum.where((F.col("below") + F.col("cum") - F.col("c") <= F.col("rank"))
                    & (F.col("rank") < F.col("below") + F.col("cum")))
    return hit.select(
        *keys, "rank", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
        (F.col("below") + F.col("cum") - F.col("c")).alias("below"), F.col("c").alias("cnt"),
        F.when(F.col("bmin") == F.col("bmax"), F.col("bmin")).alias("answer"),
    )


def key_ranges(values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key (or one row): ``_n``, ``_lo`` and ``_hi`` of ``_v``."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]
    return values.groupBy(*keys).agg(*aggs) if keys else values.agg(*aggs)


def select_global(values: DataFrame, ranks: Sequence[int], lo: float, hi: float, n: int,
                  fanout: int = DEFAULT_FANOUT) -> dict:
    """Exact values at ranks of the whole column, the per-rank state kept on the driver.

    Without grouping keys the state is a handful of numbers per requested rank,
    so each narrowing pass is a single job whose result is at most
    ``len(ranks) * fanout`` bucket rows; no checkpoints are needed.
    """
    state = {int(r): [lo, hi, 0, n] for r in sorted(set(ranks))}
    answers, turn = {r: lo for r in state if lo == hi}, 0
    while True:
        wide = {r: st for r, st in state.items() if r not in answers}
        if not wide:
            break
        keyed, turn = list(wide.items()), turn + 1
        v = F.col("_v")
        parts = []
        for idx, (_, (a, b, _, _)) in enumerate(keyed):
            bucket = _bucket(v, F.lit(a), F.lit(b), fanout, turn)
            parts.append(F.when((v >= F.lit(a)) & (v <= F.lit(b)),
                                F.struct(F.lit(idx).alias("t"), bucket.alias("b"))))
        counted = (values.select("_v", F.explode(F.array(*parts)).alias("s"))
                   .where(F.col("s").isNotNull())
                   .groupBy(F.col("s.t").alias("t"), F.col("s.b").alias("b"))
                   .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"),
                        F.max("_v").alias("bmax")).collect())
        per_target: dict[int, list] = {}
        for row in counted:
            per_target.setdefault(row["t"], []).append(row)
        for idx, (r, st) in enumerate(keyed):
            below = st[2]
            for row in sorted(per_target.get(idx, []), key=lambda x: x["b"]):
                if below + row["c"] > r:
                    state[r] = [row["bmin"], row["bmax"], below, row["c"]]
                    if row["bmin"] == row["bmax"]:
                        answers[r] = row["bmin"]
                    break
                below += row["c"]
    return answers


def exact_median(df: DataFrame, col: str = "value", by: str | Sequence[str] | None = None,
                 fanout: int = DEFAULT_FANOUT,
                 method: str = "select") -> DataFrame:
    """Exact median ([keys...], n, median): the middle value, or the mean of the two.

    Without ``by`` there is always one row (median null when there are no
    values). With ``by`` there is one row per key present in ``df``, including
    keys whose values are all null.

    ``method="select"`` (the default) narrows by distributed selection.
    ``method="builtin"`` uses Spark's ``median`` aggregate, whose final merge
    holds every distinct value of a group in one task; it suits small groups.
    """
    keys = _keys(by)
    if method == "builtin":
        v = require_finite(F.col(col))
        aggs = [F.count(v).alias("n"), F.median(v).alias("median")]
        return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    if method != "select":
        raise ValueError("method is 'select' or 'builtin'")
    values = clean_values(df, col, keys)
    if not keys:
        r = key_ranges(values).first()
        n = int(r["_n"])
        median = None
        if n > 0:
            a, b = (n - 1) // 2, n // 2
            found = select_global(values, [a, b], r["_lo"], r["_hi"], n, fanout)
            median = found[a] if found[a] == found[b] else (found[a] + found[b]) / 2
        return df.sparkSession.createDataFrame([(n, median)], "n bigint, median double")
    # One aggregate per key (keys with only nulls included) serves both the
    # targets and the final row per key; it has one row per key, so it is
    # stored rather than recomputed from the data.
    v = require_finite(F.col(col))
    per_key = stored(df.select(*keys, v.alias("_v")).groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")), "key-ranges")
    targets = per_key.where(F.col("_n") > 0).select(
        *keys, "_n", "_lo", "_hi",
        F.explode(F.array_distinct(F.array(
            F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)))).alias("rank"))
    found = values_at_ranks(values, targets, keys, fanout)
    mids = found.groupBy(*keys).agg(F.min("value").alias("_a"), F.max("value").alias("_b"))
    median = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(
        (F.col("_a") + F.col("_b")) / 2)
    present = per_key.select(*keys, F.col("_n").alias("n"))
    return _join_on_keys(present, mids, keys, "left").select(*keys, "n", median.alias("median"))


def value_at_rank(df: DataFrame, col: str = "value",
                  fractions: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
                  fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Exact values at positions ``floor(f * (N - 1))``: fraction, position, value."""
    values = clean_values(df, col)
    r = key_ranges(values).first()
    n = int(r["_n"])
    rows = []
    if n > 0:
        positions = [(float(f), int(math.floor(float(f) * (n - 1)))) for f in fractions]
        found = select_global(values, [p for _, p in positions], r["_lo"], r["_hi"], n,
                              fanout)
        rows = [(f, p, found[p]) for f, p in positions]
    return df.sparkSession.createDataFrame(rows, "fraction double, position bigint, value double")


def group_value_at_rank(df: DataFrame, col: str = "value", by: str | Sequence[str] = "group_id",
                        fractions: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
                        fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Per key, exact values at positions ``floor(f * (N - 1))`` of its ascending
    values: [keys...], fraction, position, value. Keys without values give no rows.

    All keys narrow together, one pass per round over the data, so a key holding
    most of the rows is resolved like any other.
    """
    keys = _keys(by)
    values = clean_values(df, col, keys)
    ranges = stored(key_ranges(values, keys).where(F.col("_n") > 0), "key-ranges")
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    targets = ranges.select(*keys, "_n", "_lo", "_hi", F.explode(fr).alias("fraction")).withColumn(
        "rank", F.floor(F.col("fraction") * (F.col("_n") - 1)).cast("bigint"))
    distinct_targets = targets.select(*keys, "_n", "_lo", "_hi", "rank").dropDuplicates(
        [*keys, "rank"])
    found = values_at_ranks(values, distinct_targets, keys, fanout)
    renamed = found.withColumnsRenamed({k: f"_f_{k}" for k in keys}).withColumnRenamed(
        "rank", "_f_rank")
    cond = [targets[k].eqNullSafe(F.col(f"_f_{k}")) for k in keys] + [
        targets["rank"] == F.col("_f_rank")]
    return targets.join(renamed, cond).select(
        *keys, "fraction", F.col("rank").alias("position"), "value")


def sort_values(df: DataFrame, col: str = "value") -> DataFrame:
    """Global ascending order with a 0-based ``position``: position, value.

    Rows are range-partitioned on (value, a per-row tiebreak), so even one value
    repeated across a third of the rows is split over many tasks. The sorted
    partitions are checkpointed, giving stable partition contents; each row's
    position is its partition's starting offset (a running total over the
    per-partition counts, one row per partition) plus its index inside the
    partition.
    """
    checkpoint_root(df.sparkSession)
    values = clean_values(df, col).withColumn("_tie", F.monotonically_increasing_id())
    ordered = values.orderBy("_v", "_tie").select("_v").checkpoint()
    indexed = ordered.select(
        "_v", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("_size")).alias("_offset"))
    return indexed.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
        .alias("position"),
        F.col("_v").alias("value"))


def approx_quantiles(df: DataFrame, col: str = "value",
                     fractions: Sequence[float] = (0.5,), rank_error: float = 0.001,
                     by: str | Sequence[str] | None = None) -> DataFrame:
    """Quantiles within a rank error of ``rank_error * N``, in one bounded-memory pass.

    Uses Spark's mergeable quantile summaries with ten times the requested
    accuracy, so the returned values are actual values of the column.
    Returns [keys...], n, and ``q`` (an array of values matching ``fractions``).
    """
    keys = _keys(by)
    accuracy = max(100, int(round(10.0 / rank_error)))
    v = require_finite(F.col(col))
    aggs = [F.count(v).alias("n"),
            F.percentile_approx(v, [float(f) for f in fractions], accuracy).alias("q")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
