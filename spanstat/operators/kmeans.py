"""k-means on DataFrames: nearest-centroid join, Lloyd steps and fixed-length fits.

The centroids are the small side: k rows, collected once per step after a
size check and compiled into literal column expressions. For small ``k * d``
the squared distances are unrolled arithmetic inside whole-stage code
generation; beyond that, one array literal and higher-order functions are used.
Either way the points are never shuffled for the assignment: each task scores
its own rows, and a step's only shuffle carries one partial sum per task and
cluster.

A fit loop collects only the k new centroids each round and rebuilds the plan
from the persisted points, so the plan never grows with the number of rounds.
Several fits (different starting sets) can advance together in one pass over
the points.

Fits over many points also sum them up by small boxes of space. A box that lies
wholly nearest to one centroid counts as a whole, so that an iteration only scores
the points of boxes that a border between clusters crosses. Once borders move slowly,
the points of all boxes that they may reach soon are kept apart, so that most
iterations do not read the others.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanstat.functions.columns import guard
from spanstat.workspace import checkpoint_root

# Largest k * d for which the distance arithmetic is unrolled into generated
# code. The JVM does not compile longer methods, so more goes to a NumPy kernel.
UNROLL_LIMIT = 48
# The same for a pass of fits, whose code also sums up and is new in every iteration.
FIT_UNROLL_LIMIT = 24
# Longest vectors a fit caches as separate double columns.
FLATTEN_LIMIT = 128
# From so many points on, a fit sums up boxes of space, at most so many, which the
# driver holds. With more dimensions the boxes are too coarse to help.
BOXES_FROM = 100_000
MAX_BOXES = 16_384
BOX_DIMS = 6
# Points near borders are kept apart if they are at most this share of all, for as
# many steps ahead as that allows.
BORDER_SHARE = 0.25
STEPS_AHEAD = (100, 30, 10, 4)

Centroids = list[tuple[int, list[float]]]


def collect_centroids(centroids: DataFrame, cluster: str = "cluster",
                      centroid: str = "centroid") -> Centroids:
    """Bring a centroid table (k rows, chosen by the caller) to the driver.

    Fails on a repeated cluster id or on vectors of different lengths.
    """
    rows = centroids.select(F.col(cluster).cast("int"), F.col(centroid)).collect()
    return _checked_centroids(rows)


def _checked_centroids(rows: Sequence) -> Centroids:
    if not rows:
        raise ValueError("no centroids given")
    out: Centroids = sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)
    ids = [c for c, _ in out]
    if len(set(ids)) != len(ids):
        raise ValueError("centroid ids repeat")
    dims = {len(v) for _, v in out}
    if len(dims) != 1 or 0 in dims:
        raise ValueError("centroids differ in length or are empty")
    return out


def collect_centroid_sets(sets: DataFrame, set_ids: Sequence[int], by: str = "set_id",
                          cluster: str = "cluster", centroid: str = "centroid") -> dict[int, Centroids]:
    """Several centroid sets in one fetch, each checked as by :func:`collect_centroids`."""
    wanted = [int(s) for s in set_ids]
    rows = sets.where(F.col(by).isin(wanted)).select(
        F.col(by).cast("bigint"), F.col(cluster).cast("int"), F.col(centroid)).collect()
    grouped: dict[int, list] = {s: [] for s in wanted}
    for r in rows:
        grouped[int(r[0])].append((r[1], r[2]))
    return {s: _checked_centroids(grouped[s]) for s in wanted}


def dims_of(cents: Centroids) -> int:
    return len(cents[0][1])


def _sql_double(x: float) -> str:
    """A SQL literal that parses back to exactly ``x``."""
    if not math.isfinite(x):
        raise ValueError("centroid coordinates must be finite")
    return f"{float(x)!r}D"


def nearest(vector: str, cents: Centroids, compiled: int = 0) -> Column:
    """struct(sq_dist, cluster) of the nearest centroid; ties go to the lowest id.

    ``compiled`` counts the coordinates of all centroid sets that one stage scores:
    the JVM only compiles generated code up to a certain length.
    The caller guarantees the vector length (see :func:`check_dims`).
    """
    d = dims_of(cents)
    if max(len(cents) * d, compiled) <= UNROLL_LIMIT:
        return F.expr(nearest_sql(vector, cents))
    return nearest_kernel(cents)(*[F.col(vector)[i] for i in range(d)] if d <= FLATTEN_LIMIT else [F.col(vector)])


def nearest_kernel(cents: Centroids):
    """:func:`nearest` as an Arrow-batch function of the components, or of one array.

    Sums run over the components in order, as in the generated code, so both
    forms give the same distances.
    """
    for _, c in cents:
        for x in c:
            _sql_double(x)  # fails on coordinates that are not finite
    ids, table = np.array([c for c, _ in cents], np.int32), np.array([c for _, c in cents], float)

    @F.pandas_udf("sq_dist double, cluster int")
    def kernel(*columns: pd.Series) -> pd.DataFrame:
        parts = [c.to_numpy() for c in columns]
        if len(parts) == 1 and parts[0].dtype == object:
            parts = list(np.stack(parts[0]).T) if len(parts[0]) else [np.zeros(0)] * table.shape[1]
        best, which = np.full(len(parts[0]), np.inf), np.zeros(len(parts[0]), np.int64)
        for j, c in enumerate(table):
            total = np.zeros(len(parts[0]))
            for x, y in zip(parts, c):
                total += (x - y) * (x - y)
            closer = total < best  # a tie stays with the lower id
            best[closer], which[closer] = total[closer], j
        return pd.DataFrame({"sq_dist": best, "cluster": ids[which]})

    return kernel

def nearest_sql(vector: str, cents: Centroids, columns: Sequence[str] | None = None) -> str:
    """SQL text of :func:`nearest`, built in one piece so that a fit building a
    new plan every iteration spends no time composing it call by call.

    With ``columns`` the components are read from those flat columns instead
    of the array column ``vector``.
    """
    d = dims_of(cents)
    if columns is not None:
        comp = [f"`{c}`" for c in columns]
    else:
        comp = [f"`{vector}`[{i}]" for i in range(d)]
    cands = []
    for cid, c in cents:
        terms = [f"({comp[i]} - {_sql_double(x)}) * ({comp[i]} - {_sql_double(x)})"
                 for i, x in enumerate(c)]
        cands.append(f"named_struct('sq_dist', {' + '.join(terms)}, 'cluster', {int(cid)})")
    return cands[0] if len(cands) == 1 else f"least({', '.join(cands)})"


def check_dims(points: DataFrame, d: int, vector: str = "features") -> DataFrame:
    """Filter that fails the job on any vector whose length is not ``d`` or that has
    a null, NaN or infinite coordinate."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return points.filter(guard(
        F.size(vector) == d,
        F.concat(F.lit(f"vector length differs from {d}: "), F.size(vector).cast("string")))).filter(guard(
            finite, F.concat(F.lit("coordinate that is not finite: "), F.col(vector).cast("string"))))


def non_empty(points: DataFrame, vector: str = "features") -> DataFrame:
    """Rows whose vector has at least one component (blank input lines dropped)."""
    # Never null: checks that follow must not see a vector that is dropped.
    return points.where(F.coalesce(F.size(vector), F.lit(0)) > 0)


def assign_clusters(points: DataFrame, cents: Centroids, vector: str = "features") -> DataFrame:
    """Add ``cluster``, ``sq_dist`` and ``dist`` of each point's nearest centroid."""
    checked = check_dims(points, dims_of(cents), vector)
    best = nearest(vector, cents)
    return checked.withColumn("_best", best).select(
        *[c for c in points.columns],
        F.col("_best.cluster").alias("cluster"),
        F.col("_best.sq_dist").alias("sq_dist"),
        F.sqrt(F.col("_best.sq_dist")).alias("dist"))


def mean_vector(vector: str, d: int) -> Column:
    """Component-wise mean of a group's vectors as ``array<double>``."""
    return F.array(*[F.avg(F.col(vector)[i]) for i in range(d)])


def vector_length(points: DataFrame, vector: str = "features") -> int:
    """The common length of all vectors; fails if they differ."""
    r = points.agg(F.min(F.size(vector)).alias("lo"), F.max(F.size(vector)).alias("hi")).first()
    if r["lo"] is None:
        return 0
    if r["lo"] != r["hi"]:
        raise ValueError(f"vectors differ in length ({r['lo']} to {r['hi']})")
    return int(r["lo"])


def update_centroids(assigned: DataFrame, cluster: str = "cluster",
                     vector: str = "features") -> DataFrame:
    """Per cluster: n and the component-wise mean ``centroid``; any vector length.

    Rows without a cluster count for no mean, but their vectors must have the
    same length as all others.
    """
    d = vector_length(assigned, vector)
    assigned = assigned.where(F.col(cluster).isNotNull())
    return assigned.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), mean_vector(vector, max(d, 1)).alias("centroid"))


def cluster_totals(assigned: DataFrame, cents: Centroids) -> DataFrame:
    """Size and variation per centroid, empty clusters as n = 0, variation 0.0."""
    sums = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("sq_dist").alias("variation"))
    spark = assigned.sparkSession
    ids = spark.createDataFrame([(c,) for c, _ in cents], "cluster int")
    return ids.join(F.broadcast(sums), "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("variation", F.lit(0.0)).alias("variation"))


def total_variation(assigned: DataFrame) -> DataFrame:
    """The k-means objective: n and the sum of squared distances (0.0 for none)."""
    return assigned.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("variation"))


def kmeans_step(points: DataFrame, cents: Centroids, vector: str = "features") -> DataFrame:
    """One Lloyd step: cluster, n and the mean of its points; empty clusters give no row."""
    d = dims_of(cents)
    assigned = assign_clusters(points, cents, vector)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), mean_vector(vector, d).alias("centroid"))


@dataclass
class FitState:
    """Progress of one fit: current centroids and per-iteration records."""

    centroids: Centroids
    history: list[tuple[int, float]] = field(default_factory=list)
    last_counts: dict[int, tuple[int, float]] = field(default_factory=dict)
    last_assign_centroids: Centroids | None = None
    changes: list[int] = field(default_factory=list)
    iterations: int = 0
    stopped: bool = False


def _box_numbers(pts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_box``, the number of the point's box: each dimension is cut into parts of about as many points."""
    bins = min(int(MAX_BOXES ** (1 / len(columns)) + 1e-9), 512)
    cuts = pts.approxQuantile(list(columns), [i / bins for i in range(1, bins)], 0.1 / bins)
    splits = [[-math.inf, *sorted(set(c)), math.inf] for c in cuts]
    names = [f"{c}_bin" for c in columns]
    binned = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=names).transform(pts)
    number = F.lit(0)
    for name in names:
        number = number * bins + F.col(name).cast("int")
    return binned.select(*columns, number.alias("_box"))


class _Boxes:
    """Number, mean, squared deviations and bounds of the points in each box."""

    def __init__(self, pts: DataFrame, columns: Sequence[str]):
        stats = [f(c) for f in (F.avg, F.min, F.max, F.var_pop) for c in columns]
        rows = pts.groupBy("_box").agg(F.count(F.lit(1)), *stats).collect()
        d = len(columns)
        self.number = np.array([r[0] for r in rows])
        self.n = np.array([r[1] for r in rows])
        self.mean, self.lo, self.hi, variance = np.array([r[2:] for r in rows], float).reshape(-1, 4, d).swapaxes(0, 1)
        self.deviation = self.n * variance.sum(axis=1)

    def owners(self, cents: Centroids, moves: np.ndarray | None = None) -> np.ndarray:
        """Position of the centroid that is nearest to every point of a box, -1 if there may be several.

        With ``moves`` it stays so while no centroid moves further than its entry.
        """
        table = np.array([c for _, c in cents])
        moves = np.zeros(len(table)) if moves is None else moves
        with np.errstate(over="ignore", invalid="ignore"):
            owner = np.argmin([((self.mean - c) ** 2).sum(axis=1) for c in table], axis=0)
            mine = table[owner]
            def farthest(c):
                return np.maximum((self.lo - c) ** 2, (self.hi - c) ** 2).sum(axis=1)
            sole = np.isfinite(farthest(mine) + self.deviation)
            for j, c in enumerate(table):
                # The other centroid comes closest, compared with the owner, in this corner.
                corner = np.where(c > mine, self.hi, self.lo)
                lead = ((corner - c) ** 2).sum(axis=1) - ((corner - mine) ** 2).sum(axis=1)
                # Rounding must not decide: such boxes are scored point by point.
                far, own = farthest(c), farthest(mine)
                # A lead in squared distance is one in distance times the sum of both distances.
                reach = (moves[j] + moves[owner]) * (np.sqrt(far) + np.sqrt(own))
                sole &= (owner == j) | (lead > 1e-12 * (far + own) + reach)
        return np.where(sole, owner, -1)

    def add(self, rows: Sequence, state: FitState, whole: np.ndarray, owner: np.ndarray,
            before: np.ndarray | None) -> list[dict]:
        """Per-cluster rows of the points scored one by one, and of the boxes counted as a whole."""
        scored = {r["cluster"]: r for r in rows}
        out = []
        for j, (cluster, c) in enumerate(state.centroids):
            own = whole & (owner == j)
            parts = [(self.n[own], self.mean[own])]
            variation = float((self.deviation[own] + self.n[own] * ((self.mean[own] - c) ** 2).sum(axis=1)).sum())
            changed = 0 if before is None else int(self.n[own & (before != j)].sum())
            r = scored.get(cluster)
            if r is not None:
                parts.append((np.array([r["n"]]), np.array([r["centroid"]])))
                variation, changed = variation + r["variation"], changed + r["changed"]
            n, mean = (np.concatenate(p) for p in zip(*parts))
            if n.sum():
                out.append({"cluster": cluster, "n": n.sum(), "variation": variation, "changed": changed,
                            "centroid": (n[:, None] * mean).sum(axis=0) / n.sum()})
        return out


class _Border:
    """The points, and apart from them those of the boxes that borders cross or may reach soon."""

    def __init__(self, spark: SparkSession, view: str, boxes: _Boxes):
        self.spark, self.view, self.boxes = spark, view, boxes
        self.points: DataFrame | None = None
        self.held = np.zeros(len(boxes.number), bool)

    def _select(self, view: str, chosen: np.ndarray) -> str:
        # A bit per box: far cheaper to look up than a list of numbers.
        bits = np.zeros((MAX_BOXES + 31) // 32 * 32, np.int64)
        bits[self.boxes.number[chosen]] = 1
        words = ", ".join(f"{w}L" for w in bits.reshape(-1, 32) @ (1 << np.arange(32)))
        return f"SELECT * FROM {view} WHERE getbit(array({words})[shiftright(_box, 5)], _box & 31) = 1"

    def _soon(self, states: Sequence[FitState], steps: int) -> np.ndarray:
        """Boxes that borders may reach before centroids have moved ``steps`` times as far as last time."""
        found = np.zeros(len(self.held), bool)
        for st in states:
            moved = np.array([math.dist(a, b) for (_, a), (_, b) in zip(st.centroids, st.last_assign_centroids)])
            found |= self.boxes.owners(st.centroids, steps * moved) < 0
        return found

    def rows(self, chosen: np.ndarray, states: Sequence[FitState]) -> str:
        """SQL for the points of the chosen boxes."""
        if (chosen & ~self.held).any():
            self.close()
            for steps in STEPS_AHEAD if all(st.last_assign_centroids for st in states) else ():
                soon = chosen | self._soon(states, steps)
                if self.boxes.n[soon].sum() <= BORDER_SHARE * self.boxes.n.sum():
                    self.points = self.spark.sql(self._select(self.view, soon)).persist(StorageLevel.MEMORY_AND_DISK)
                    self.points.createOrReplaceTempView(f"{self.view}_border")
                    self.held = soon
                    break
        return f"({self._select(self.view if self.points is None else f'{self.view}_border', chosen)})"

    def close(self) -> None:
        if self.points is not None:
            self.spark.catalog.dropTempView(f"{self.view}_border")
            self.points.unpersist()
        self.points, self.held = None, np.zeros_like(self.held)


def _boxed_iteration(border: _Border, active: Mapping[Hashable, FitState], d: int, vector: str,
                     columns: Sequence[str], compare: bool) -> dict[Hashable, list]:
    """:func:`_iteration` that only scores the points of boxes with several nearest centroids."""
    boxes = border.boxes
    owners = {key: boxes.owners(st.centroids) for key, st in active.items()}
    before = {key: boxes.owners(st.last_assign_centroids) if compare and st.last_assign_centroids else None
              for key, st in active.items()}
    whole = np.all([o >= 0 for o in [*owners.values(), *before.values()] if o is not None], axis=0)
    rows = {}
    if not whole.all():
        rows = _iteration(border.spark, border.rows(~whole, list(active.values())), active, d, vector, columns, compare)
    return {key: boxes.add(rows.get(key, []), st, whole, owners[key], before[key]) for key, st in active.items()}


def _iteration(spark: SparkSession, view: str, active: Mapping[Hashable, FitState], d: int,
               vector: str, columns: Sequence[str] | None, compare: bool) -> dict[Hashable, list]:
    """One pass over the points scoring every active fit; k rows per fit come back.

    With ``compare`` each cluster also reports how many of its points were in
    another cluster under the previous centroids, which scores the points twice.
    The pass is one SQL statement over the view of the persisted points.
    """
    def nearest_call(cents: Centroids, name: str) -> str:
        if compiled <= FIT_UNROLL_LIMIT:
            return nearest_sql(vector, cents, columns)
        spark.udf.register(name, nearest_kernel(cents))
        return f"{name}({carried})"

    keys = list(active)
    compiled = sum(len(state.centroids) for state in active.values()) * d * (1 + compare)
    if columns is not None:
        carried = ", ".join(f"`{c}`" for c in columns)
        comps = [f"`{c}`" for c in columns]
    else:
        carried = f"`{vector}`"
        comps = [f"`{vector}`[{i}]" for i in range(d)]
    scored, structs = [], []
    for idx, key in enumerate(keys):
        st = active[key]
        scored.append(f"{nearest_call(st.centroids, f'spanstat_nearest_{idx}')} AS b{idx}")
        prev = st.last_assign_centroids if compare else None
        if prev is None:
            changed = "0"
        else:
            scored.append(f"{nearest_call(prev, f'spanstat_previous_{idx}')}.cluster AS p{idx}")
            changed = f"CAST(p{idx} != b{idx}.cluster AS INT)"
        structs.append(f"named_struct('fit', {idx}, 'cluster', b{idx}.cluster, "
                       f"'sq', b{idx}.sq_dist, 'changed', {changed})")
    means = ", ".join(f"avg({c})" for c in comps)
    query = (
        f"SELECT s.fit AS fit, s.cluster AS cluster, count(1) AS n, sum(s.sq) AS variation, "
        f"array({means}) AS centroid, sum(s.changed) AS changed FROM ("
        f"SELECT {carried}, explode(array({', '.join(structs)})) AS s FROM ("
        f"SELECT {carried}, {', '.join(scored)} FROM {view})) GROUP BY s.fit, s.cluster")
    rows = spark.sql(query).collect()
    out: dict[Hashable, list] = {k: [] for k in keys}
    for r in rows:
        out[keys[r["fit"]]].append(r)
    return out


def fit_many(points: DataFrame, starts: Mapping[Hashable, Centroids], iterations: int = 100,
             vector: str = "features", until_stable: bool = False,
             persist: bool = True) -> dict[Hashable, FitState]:
    """Run Lloyd's algorithm for several starting sets together.

    Each iteration assigns every point to its fit's current centroids, records
    cluster sizes and the total squared distance, then moves each centroid to
    its points' mean; a centroid that gets no points stays where it is.

    With ``until_stable`` a fit stops after the first iteration whose assignment
    equals the previous one for every point (``iterations`` is then a cap).
    Otherwise every fit runs exactly ``iterations`` passes, without a test for
    convergence.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if not starts:
        return {}
    dims = {dims_of(c) for c in starts.values()}
    if len(dims) != 1:
        raise ValueError("starting sets differ in vector length")
    d = dims.pop()
    pts = check_dims(non_empty(points.select(vector), vector), d, vector)
    columns = None
    if d <= FLATTEN_LIMIT:
        # Flat double columns scan from the in-memory cache far faster than arrays.
        columns = [f"_x{i}" for i in range(d)]
        pts = pts.select(*[F.col(vector)[i].alias(c) for i, c in enumerate(columns)])
    boxed = False
    if persist:
        # The points are reread every iteration: spread them over all task
        # slots once if the source has fewer partitions than that.
        slots = pts.sparkSession.sparkContext.defaultParallelism
        boxed = d <= BOX_DIMS and iterations > 5 and pts.count() >= BOXES_FROM
        if boxed:
            pts = _box_numbers(pts, columns)
        if pts.rdd.getNumPartitions() < slots:
            pts = pts.repartition(slots)
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    states = {k: FitState(centroids=list(c)) for k, c in starts.items()}
    view = f"spanstat_points_{uuid.uuid4().hex}"
    pts.createOrReplaceTempView(view)
    border = None
    try:
        if boxed:
            border = _Border(pts.sparkSession, view, _Boxes(pts, columns))
        for i in range(iterations):
            active = {k: s for k, s in states.items() if not s.stopped}
            if not active:
                break
            results = (_boxed_iteration(border, active, d, vector, columns, until_stable) if border
                       else _iteration(pts.sparkSession, view, active, d, vector, columns, until_stable))
            for key, st in active.items():
                rows = results[key]
                counts = {int(r["cluster"]): (int(r["n"]), float(r["variation"])) for r in rows}
                st.history.append((i, math.fsum(v for _, v in counts.values())))
                st.last_counts = counts
                st.last_assign_centroids = st.centroids
                moved = {int(r["cluster"]): [float(x) for x in r["centroid"]] for r in rows}
                st.centroids = [(cid, moved.get(cid, c)) for cid, c in st.centroids]
                st.iterations = i + 1
                changed = sum(int(r["changed"]) for r in rows)
                st.changes.append(changed)
                if until_stable and i > 0 and changed == 0:
                    st.stopped = True
    finally:
        if border:
            border.close()
        pts.sparkSession.catalog.dropTempView(view)
        if persist:
            pts.unpersist()
    return states


def fit(points: DataFrame, start: Centroids, iterations: int = 100,
        vector: str = "features", until_stable: bool = False) -> FitState:
    """A single Lloyd fit; see :func:`fit_many`."""
    return fit_many(points, {0: start}, iterations, vector, until_stable)[0]


def fit_summary(spark, state: FitState) -> DataFrame:
    """One row per cluster: cluster, centroid after the last update, n and variation
    of the last iteration's assignment (made before that update)."""
    rows = [(cid, c, *state.last_counts.get(cid, (0, 0.0))) for cid, c in state.centroids]
    return spark.createDataFrame(
        rows, "cluster int, centroid array<double>, n bigint, variation double")


def variation_trace(spark, state: FitState) -> DataFrame:
    """Objective per iteration and its change; the first change is measured from 0."""
    hist = spark.createDataFrame(state.history, "iteration int, variation double")
    prev = F.lag("variation", 1, 0.0).over(Window.orderBy("iteration"))
    return hist.select("iteration", "variation", (F.col("variation") - prev).alias("delta"))


def draw_priority(seed: Column, point_id: Column) -> Column:
    """Pseudo-random priority of a point under a seed; the k lowest form the draw."""
    return F.xxhash64(seed, point_id)


def sample_centroids(points: DataFrame, k: int = 3, seed: int = 0, id_col: str = "point_id",
                     vector: str = "features", oversample: float = 8.0,
                     total: int | None = None) -> DataFrame:
    """Draw exactly ``k`` distinct points as starting centroids: cluster, id, centroid.

    Every distinct id gets a priority ``xxhash64(seed, id)``; the draw is the k
    lowest priorities, so it depends on the seed and the data only, never on
    partitioning or row order. Instead of sorting everything, a filter keeps the
    ids whose priority falls under a threshold expected to admit a few times k
    of them; the threshold widens until at least k distinct ids pass, so the
    result is exactly the k lowest overall. Fails if there are fewer than k ids.
    ``total`` (the number of candidate rows, if already known) only sizes the
    first threshold.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    checkpoint_root(points.sparkSession)
    cand = non_empty(points, vector).select(
        F.col(id_col).alias("_id"), F.col(vector).alias("_c"),
        draw_priority(F.lit(int(seed)), F.col(id_col)).alias("_h"))
    if total is None:
        total = cand.count()
    frac = min(1.0, oversample * k / max(total, 1))
    while True:
        limit = -(2 ** 63) + int(frac * (2 ** 64))
        sub = cand if frac >= 1.0 else cand.where(F.col("_h") < F.lit(limit).cast("bigint"))
        chosen = (sub.dropDuplicates(["_id"]).orderBy("_h", "_id").limit(k)
                  .checkpoint())
        got = chosen.count()
        if got >= k:
            break
        if frac >= 1.0:
            raise ValueError(f"k = {k} exceeds the {got} distinct points")
        frac = min(1.0, frac * 4)
    return chosen.select(
        (F.row_number().over(Window.orderBy("_h", "_id")) - 1).cast("int").alias("cluster"),
        F.col("_id").alias(id_col), F.col("_c").alias("centroid"))


def centroids_from_rows(rows: Sequence) -> Centroids:
    """Centroids from collected (cluster, centroid) rows."""
    return sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)


def split_coordinates(points: DataFrame, names: Sequence[str] = ("x", "y"),
                      vector: str = "features") -> DataFrame:
    """Project the leading vector components to named columns (null when absent)."""
    return points.select(*[c for c in points.columns if c != vector],
                         *[F.get(vector, i).alias(n) for i, n in enumerate(names)])


@dataclass
class KMeansResult:
    """Outcome of :func:`kmeans_fit`.

    ``assignments`` is a lazy DataFrame of every point with its cluster and
    squared distance from the last iteration's assignment; ``total_variation``
    is that assignment's objective; ``history`` has one row per iteration;
    ``centroids`` are the centroids after the last update.
    """

    assignments: DataFrame
    total_variation: float
    history: DataFrame
    centroids: DataFrame


def kmeans_fit(points: DataFrame, k: int = 3, iterations: int = 100, init: DataFrame | None = None,
               seed: int = 0, vector: str = "features", id_col: str = "point_id") -> KMeansResult:
    """Fixed-length k-means from ``init`` (cluster, centroid) or from k rows drawn
    with ``seed``."""
    spark = points.sparkSession
    if init is None:
        init = sample_centroids(points, k, seed, id_col, vector)
    state = fit(points, collect_centroids(init), iterations, vector)
    assigned = assign_clusters(non_empty(points, vector), state.last_assign_centroids, vector)
    cents = spark.createDataFrame(state.centroids, "cluster int, centroid array<double>")
    return KMeansResult(assigned, state.history[-1][1], variation_trace(spark, state), cents)
