"""Density clusters: groups of any shape, and noise, from a grid of small cells.

A cell's diagonal is at most the radius, so all points of a cell are near each
other, and in a cell with enough rows every point is dense without any comparison.
Blocks of neighbouring cells (tiles) are searched one at a time, each with a margin
as wide as the radius, so points travel about once per step, not once per neighbour
cell. That keeps the work in proportion to the points however crowded a place is:

* Points at the same place are one row with a count from the start, and the points
  around a full tile are dealt out over many tasks.
* Dense points of one cell share a cluster, so clusters are components of cells. Each
  tile joins its own cells; only what it shares with other tiles is linked after that.
* Cells with very many places are linked by comparing bounding boxes: close enough, too
  far apart, or split into smaller boxes, until the boxes hold few points.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanstat.functions.columns import guard
from spanstat.operators.components import components
from spanstat.operators.kmeans import check_dims, non_empty, vector_length
from spanstat.workspace import broadcast_if_small, stored

# Places around a tile that one task compares at once.
PART = 200_000
# Places that a task holds for a tile's links; a cell's even share of them is linked there, more by boxes.
HELD = 250_000
# Cells in a tile, about, and rows that a task gathers before it compares them.
TILE_CELLS, GATHERED = 1024, 50_000
# Pairs of places whose distances are computed at once.
PAIRS = 500_000
# Two boxes are compared point by point if that takes at most so many comparisons.
DIRECT = 4096
# Boxes are split so often at most; then their points are compared directly.
MAX_SPLITS = 10


def _sum_sq(d: int, gap) -> Column:
    """Sum of squared gaps over the dimensions, always added in the same order."""
    total = gap(0) * gap(0)
    for i in range(1, d):
        total = total + gap(i) * gap(i)
    return total


def _sq_dist(a: str, b: str, d: int) -> Column:
    return _sum_sq(d, lambda i: F.col(a)[i] - F.col(b)[i])


def _cell(at: str, d: int, side: float) -> Column:
    return F.array(*[F.floor(F.col(at)[i] / F.lit(side)) for i in range(d)])


def _neighbour_cells(cell: str, d: int) -> Column:
    """All cells that may hold a point near one of this cell, itself included."""
    reach = math.isqrt(d) + 1
    steps = [s for s in product(range(-reach, reach + 1), repeat=d)
             if sum(max(abs(x) - 1, 0) ** 2 for x in s) <= d]
    table = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in s]) for s in steps])
    return F.transform(table, lambda s: F.zip_with(F.col(cell), s, lambda x, y: x + y))


class _Tiles:
    """Tiles of cells, and the search for near places within them.

    Places have their coordinates in the columns x0, x1, ...
    """

    def __init__(self, d: int, side: float, radius_sq: float):
        self.d, self.side, self.radius_sq = d, side, radius_sq
        self.reach = math.isqrt(d) + 1
        self.width = max(round(TILE_CELLS ** (1 / d)), 2 * self.reach + 1)
        # Cells along a tile with its margin, and an empty margin around that.
        self.span = self.width + 4 * self.reach
        self.x = [f"x{i}" for i in range(d)]
        self.keys = [f"t{i}" for i in range(d)]
        self.most_in_cell = max(HELD // (self.width + 2 * self.reach) ** d, 1)

    def cell(self, i: int) -> Column:
        return F.floor(F.col(f"x{i}") / F.lit(self.side))

    def home(self) -> list[Column]:
        """The tile of a place."""
        return [F.floor(self.cell(i) / self.width).alias(t) for i, t in enumerate(self.keys)]

    def around(self, places: DataFrame) -> DataFrame:
        """Each place once per tile that has it inside or in its margin.

        Adds the tile, ``k`` (the number of the cell in the tile), ``home`` (the place
        is inside) and ``shared`` (the cell is in several tiles).
        """
        out = places.withColumns({f"c{i}": self.cell(i) for i in range(self.d)})
        home, shared, k = F.lit(True), F.lit(False), F.lit(0)
        for i, t in enumerate(self.keys):
            c = F.col(f"c{i}")
            lo, hi = F.floor((c - self.reach) / self.width), F.floor((c + self.reach) / self.width)
            out = out.withColumn(t, F.explode(F.when(lo == hi, F.array(lo)).otherwise(F.array(lo, hi))))
            home, shared = home & (F.floor(c / self.width) == F.col(t)), shared | (lo != hi)
            k = k * self.span + (c - F.col(t) * self.width + 2 * self.reach)
        return out.withColumns({"k": k, "home": home, "shared": shared}).drop(*[f"c{i}" for i in range(self.d)])

    def steps(self, half: bool = False) -> list[tuple[int, int]]:
        """Ranges of cell numbers, relative to a cell, that hold all its neighbours.

        With ``half`` each pair of different cells is met from one side only.
        """
        out = []
        for s in product(range(-self.reach, self.reach + 1), repeat=self.d - 1):
            at = 0
            for x in s:
                at = (at + x) * self.span
            if not half or at > 0:
                out.append((at - self.reach, at + self.reach))
            elif at == 0:
                out.append((1, self.reach))
        return out

    def grouped(self, rows: DataFrame, *more: str) -> DataFrame:
        """Rows of a tile together in one partition, one tile after the other."""
        keys = [*self.keys, *more]
        return rows.repartition(*keys).sortWithinPartitions(*keys)

    def read(self, batches: Iterable[pa.RecordBatch], *more: str) -> Iterator[tuple]:
        """Some whole tiles at a time: rows sorted by cell, the cells' numbers and the coordinates."""
        keys = [*self.keys, *more]
        held, n, wanted = [], 0, GATHERED

        def starts(table: pa.Table) -> np.ndarray:
            new = np.zeros(table.num_rows, bool)
            for name in keys:
                values = table[name].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            return new

        def sorted_by_cell(table: pa.Table) -> tuple:
            key = np.cumsum(starts(table)) * self.span ** self.d + table["k"].to_numpy()
            order = np.argsort(key, kind="stable")
            table = table.take(pa.array(order))
            return table, key[order], [table[x].to_numpy() for x in self.x]

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= wanted:
                table = pa.Table.from_batches(held)
                last = int(np.flatnonzero(starts(table))[-1:].sum())
                if last:
                    yield sorted_by_cell(table.slice(0, last))
                held, n = table.slice(last).to_batches(), n - last
                wanted = max(GATHERED, 2 * n)
        if n:
            yield sorted_by_cell(pa.Table.from_batches(held))

    def near(self, key: np.ndarray, x: list[np.ndarray], asked: np.ndarray, half: bool = False) -> Iterator[tuple]:
        """Pairs of positions (one of ``asked``, any other) near each other, with their squared distances."""
        for first, last in self.steps(half):
            start = np.searchsorted(key, key[asked] + first)
            n = np.searchsorted(key, key[asked] + last, "right") - start
            ends = np.cumsum(n)
            cuts = np.searchsorted(ends, np.arange(PAIRS, ends[-1] if len(ends) else 0, PAIRS), "right")
            for i, j in zip([0, *cuts], [*cuts, len(asked)]):
                if i == j or ends[j - 1] == ends[i] - n[i]:
                    continue
                a = np.repeat(asked[i:j], n[i:j])
                b = np.arange(len(a)) + np.repeat(start[i:j] - (ends[i:j] - n[i:j] - (ends[i] - n[i])), n[i:j])
                sq = np.zeros(len(a))
                for values in x:
                    gap = values[a] - values[b]
                    sq += gap * gap
                hit = np.flatnonzero(sq <= self.radius_sq)
                yield a[hit], b[hit], sq[hit]


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def _picked(table: pa.Table, rows: np.ndarray, names: list[str], **more: np.ndarray) -> list[pa.RecordBatch]:
    """Some rows of a table, its columns ``names`` and more."""
    out = table.select(names).take(pa.array(rows))
    for name, values in more.items():
        out = out.append_column(name, pa.array(values))
    return out.combine_chunks().to_batches(max_chunksize=GATHERED)


def _full(around: DataFrame, tiles: _Tiles) -> DataFrame:
    """Tiles with more than PART places in and around them, and in how many parts to split these.

    There is at most one for every PART rows, so the table can be broadcast.
    """
    parts = around.groupBy(*tiles.keys).agg(F.ceil(F.count("*") / PART).alias("parts"))
    return F.broadcast(stored(parts.where("parts > 1"), "full"))


def _dealt(around: DataFrame, full: DataFrame, tiles: _Tiles) -> DataFrame:
    """Split the places around full tiles into parts: adds ``part``, and ``parts`` of the tile.

    A place that asks for those near it is in every part, but ``copies`` only count in its own.
    """
    dealt = (around.join(full, tiles.keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("loc"), "parts")))
    every = F.when(F.col("asks") & (F.col("parts") > 1), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (dealt.withColumn("part", F.explode(F.coalesce(every, F.array("own"))))
            .withColumn("copies", F.when(F.col("part") == F.col("own"), F.col("copies")).otherwise(0)).drop("own"))


def _judged(places: DataFrame, tiles: _Tiles, least: int) -> DataFrame:
    """Add ``dense`` to each place, and ``fellows``, the number of places in its cell."""
    cells = [f"c{i}" for i in range(tiles.d)]
    located = places.withColumns({c: tiles.cell(i) for i, c in enumerate(cells)})
    full = _full(tiles.around(places), tiles)
    # A task sees whole cells, except those of full tiles.
    crowded = stored(located.select("*", *tiles.home()).join(full, tiles.keys, "left_semi")
                     .groupBy(*cells).agg(F.sum("copies").alias("rows"), F.count("*").alias("crowd"))
                     .where(F.col("rows") >= least).drop("rows"), "cells")
    known = located.join(broadcast_if_small(crowded), cells, "left").drop(*cells)
    around = tiles.around(known).withColumn("asks", F.col("home") & F.col("crowd").isNull())
    rows = tiles.grouped(_dealt(around, full, tiles).drop("shared"), "part")
    names = places.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, key, x in tiles.read(batches, "part"):
            copies, home, asks = (table[c].to_numpy() for c in ("copies", "home", "asks"))
            first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            sizes = np.diff(first, append=len(key))
            in_cell = np.repeat(np.add.reduceat(copies, first), sizes)
            fellows = np.maximum(np.repeat(sizes, sizes), table["crowd"].fill_null(0).to_numpy())
            near = np.where(home & (~asks | (in_cell >= least)), least, 0)
            for a, b, _ in tiles.near(key, x, np.flatnonzero(asks & (in_cell < least))):
                near += np.bincount(a, copies[b], len(near)).astype(np.int64)
            yield from _picked(table, np.flatnonzero(home), [*names, "parts"], near=near[home], fellows=fellows[home])

    counted = stored(rows.mapInArrow(count, _schema(places, "parts long", "near long", "fellows long")), "counts")
    split = counted.where("parts > 1").groupBy(*[c for c in names if c != "copies"]).agg(
        *[f(c).alias(c) for f, c in ((F.sum, "copies"), (F.sum, "near"), (F.max, "fellows"))])
    return (counted.where("parts = 1").drop("parts").unionByName(split)
            .withColumn("dense", F.col("near") >= least).drop("near", "copies"))


def _roots(cells: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each cell is linked to, over any number of links."""
    root = np.arange(cells)
    while len(a):
        a, b = root[a], root[b]
        open_links = a != b
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _joined_in_tiles(dense: DataFrame, tiles: _Tiles) -> DataFrame:
    """Dense places with ``node``, one place of their cell, and ``root``, one place that all linked cells of a tile share.

    Cells in several tiles also have a row without ``home`` for each further tile.
    """
    rows = tiles.grouped(tiles.around(dense))
    names = dense.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, key, x in tiles.read(batches):
            first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            cell = np.repeat(np.arange(len(first)), np.diff(first, append=len(key)))
            links = [np.zeros(0, np.int64)]
            for a, b, _ in tiles.near(key, x, np.arange(len(key)), half=True):
                links.append(np.unique(cell[a] * len(first) + cell[b]))
            links = np.concatenate(links)
            node = np.minimum.reduceat(table["loc"].to_numpy(), first)
            root = node[_roots(len(first), links // len(first), links % len(first))]
            home = table["home"].to_numpy()
            kept = home.copy()
            kept[first] = True
            kept = np.flatnonzero(kept)
            yield from _picked(table, kept, [*names, "home", "shared"], node=node[cell[kept]], root=root[cell[kept]])

    return stored(rows.mapInArrow(join, _schema(dense, "home boolean", "shared boolean", "node long", "root long")), "tiles")


def _boxes(dense: DataFrame, d: int, side: float) -> DataFrame:
    """Bounding boxes of each cell's dense places on a grid of this side, with their number."""
    ends = [f(F.col("at")[i]) for f in (F.min, F.max) for i in range(d)]
    return dense.groupBy("node", _cell("at", d, side).alias("box")).agg(
        F.array(*ends[:d]).alias("lo"), F.array(*ends[d:]).alias("hi"), F.count("*").alias("places"))


def _side(table: DataFrame, which: str) -> DataFrame:
    """A table with all columns named for one side of a pair."""
    return table.toDF(*[f"{c}_{which}" for c in table.columns])


def _cell_links(dense: DataFrame, open_cells: DataFrame, d: int, side: float, radius_sq: float) -> DataFrame:
    """Those of the pairs of cells (node_a, node_b) that have dense places near each other."""
    def outer(i):
        return F.greatest(F.col("hi_a")[i] - F.col("lo_b")[i], F.col("hi_b")[i] - F.col("lo_a")[i])

    def inner(i):
        return F.greatest(F.col("lo_a")[i] - F.col("hi_b")[i], F.col("lo_b")[i] - F.col("hi_a")[i], F.lit(0.0))

    ends = ["node_a", "node_b"]
    boxes = _boxes(dense, d, side)
    pairs = open_cells.join(_side(boxes, "a"), "node_a").join(_side(boxes, "b"), "node_b")
    links = None
    for split in range(MAX_SPLITS + 1):
        # Rounding never makes a box's bounds contradict the distances of its points.
        pairs = stored(pairs.where(_sum_sq(d, inner) <= radius_sq)
                       .withColumn("linked", _sum_sq(d, outer) <= radius_sq), "boxes")
        found = pairs.where("linked").select(*ends).distinct()
        undecided = pairs.join(found, ends, "left_anti")
        direct = F.col("places_a") * F.col("places_b") <= (DIRECT if split < MAX_SPLITS else 1 << 62)
        points = dense.select("node", _cell("at", d, side / 4 ** split).alias("box"), "at")
        compared = (undecided.where(direct).select(*ends, "box_a", "box_b")
                    .join(_side(points, "a"), ["node_a", "box_a"]).join(_side(points, "b"), ["node_b", "box_b"])
                    .where(_sq_dist("at_a", "at_b", d) <= radius_sq).select(*ends).distinct())
        found = stored(found.union(compared), "links")
        links = found if links is None else links.union(found)
        rest = undecided.where(~direct).join(found, ends, "left_anti")
        if rest.isEmpty():
            return links
        # The next grid's boxes lie within this one's: its side is a quarter.
        parent = F.transform("box", lambda c: F.floor(c / 4))
        boxes = _boxes(dense, d, side / 4 ** (split + 1)).withColumn("parent", parent)
        pairs = (rest.select(*ends, F.col("box_a").alias("parent_a"), F.col("box_b").alias("parent_b"))
                 .join(_side(boxes, "a"), ["node_a", "parent_a"]).join(_side(boxes, "b"), ["node_b", "parent_b"])
                 .drop("parent_a", "parent_b"))
    return links


def _crowd_links(core: DataFrame, tiles: _Tiles) -> DataFrame:
    """Links (a, b) of cells with very many places to all others, and of these to their roots."""
    d = tiles.d
    dense = core.select("node", "root", "large", F.array(*tiles.x).alias("at")).withColumn("cell", _cell("at", d, tiles.side))
    large = stored(dense.where("large").select("node", "cell").distinct(), "large")
    around = large.select(F.col("node").alias("node_a"), F.explode(_neighbour_cells("cell", d)).alias("cell"))
    dense = stored(dense.join(around.select("cell").distinct(), "cell", "left_semi"), "crowds")
    nodes = stored(dense.select("node", "root", "large", "cell").distinct(), "nodes")
    pairs = stored(around.join(nodes.withColumnRenamed("node", "node_b"), "cell")
                   .where("node_a < node_b or not large").select("node_a", "node_b"), "pairs")
    return _cell_links(dense, pairs, d, tiles.side, tiles.radius_sq).union(nodes.select("node", "root")).toDF("a", "b")


def _edges(fringe: DataFrame, core: DataFrame, tiles: _Tiles) -> DataFrame:
    """Each place of the fringe with the dense places near it: loc, sq_dist and root."""
    asked = stored(fringe.select(*tiles.home()).distinct(), "fringe")
    names = ["loc", *tiles.x, "root"]
    # A place of the fringe has few rows near it, so there are few pairs.
    around = (tiles.around(core.select(*names)).join(broadcast_if_small(asked), tiles.keys, "left_semi")
              .withColumn("asks", F.lit(False))
              .unionByName(tiles.around(fringe.withColumn("root", F.lit(-1).cast("long")).select(*names))
                           .where("home").withColumn("asks", F.lit(True))))
    around = around.drop("home", "shared").withColumn("copies", F.lit(1))
    rows = tiles.grouped(_dealt(around, _full(around, tiles), tiles), "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, key, x in tiles.read(batches, "part"):
            loc, root = table["loc"].to_numpy(), table["root"].to_numpy()
            for a, b, sq in tiles.near(key, x, np.flatnonzero(table["asks"].to_numpy())):
                hit = root[b] >= 0
                yield pa.RecordBatch.from_pydict({"loc": loc[a[hit]], "sq_dist": sq[hit], "root": root[b[hit]]})

    return rows.mapInArrow(search, "loc long, sq_dist double, root long")


def density_clusters(points: DataFrame, radius_sq: float | None = None, least: int = 10, spread: float = 1600.0,
                     id_col: str = "point_id", vector: str = "features") -> DataFrame:
    """Find clusters by density: one row per distinct id with cluster and dense.

    Rows are near each other at a squared distance of at most ``radius_sq``, by
    default ``spread`` divided by the number of rows. A row with ``least`` rows near
    it, itself included, is dense. Dense rows linked by a chain of near ones share a
    cluster, numbered by its lowest id. Any other row joins the cluster of its nearest
    dense row if that is near (of equally near ones, the lowest cluster); the rest is
    noise with a null cluster.

    Repeated rows count each time, rows with an empty vector not at all. Fails on
    vectors of different length, coordinates that aren't finite or exceed 10^9 times
    the radius, and more than 4 dimensions, where a cell has too many neighbours.
    """
    rows = non_empty(points.select(F.col(id_col).alias("id"), F.col(vector).alias("at")), "at")
    d = vector_length(rows, "at")
    if d > 4:
        raise ValueError(f"density clusters are made for up to 4 dimensions, not {d}")
    rows = check_dims(rows, max(d, 1), "at")
    if radius_sq is None:
        radius_sq = spread / max(rows.count(), 1)
    if d == 0:
        return rows.select(F.col("id").alias(id_col), F.col("id").alias("cluster"), F.lit(False).alias("dense"))
    # A little less than the exact side, so that rounding can't place far points in one cell.
    side = math.sqrt(radius_sq / d) * (1 - 1e-6)
    reach = F.forall("at", lambda x: F.abs(x) <= 1e9 * math.sqrt(radius_sq))
    rows = rows.where(guard(reach, F.lit("coordinate over 10^9 times the radius")))
    tiles = _Tiles(d, side, radius_sq)
    rows = rows.select("id", *[F.col("at")[i].alias(x) for i, x in enumerate(tiles.x)])
    # Most places have one id; only the others are looked up in the rows again.
    one_id = (F.count("id") == 0) | ((F.count("id") == F.count("*")) & (F.min("id") == F.max("id")))
    places = stored(rows.groupBy(*tiles.x).agg(F.count("*").alias("copies"), F.min("id").alias("id"), one_id.alias("one_id"))
                    .withColumn("loc", F.monotonically_increasing_id()), "places")
    judged = _judged(places, tiles, least)
    fringe = judged.where("not dense").drop("fellows", "dense")
    large = F.col("fellows") > tiles.most_in_cell
    joined = _joined_in_tiles(judged.where(F.col("dense") & ~large).drop("fellows", "dense"), tiles)
    core = joined.where("home").drop("home", "shared").withColumn("large", F.lit(False))
    links = (joined.where("shared").groupBy("node").agg(F.min("root").alias("b"), F.collect_set("root").alias("roots"))
             .select(F.explode("roots").alias("a"), "b"))
    crowds = judged.where(F.col("dense") & large).drop("fellows", "dense")
    if not crowds.isEmpty():
        cell = F.array(*[tiles.cell(i) for i in range(d)])
        crowds = stored(crowds.withColumn("cell", cell), "crowds")
        nodes = crowds.groupBy("cell").agg(F.min("loc").alias("node"))
        core = core.unionByName(stored(crowds.join(nodes, "cell").drop("cell").withColumns(
            {"root": F.col("node"), "large": F.lit(True)}), "crowds"))
        links = links.union(_crowd_links(core, tiles))
    linked = components(links).withColumnRenamed("node", "root")
    joined_roots = (core.groupBy("root").agg(F.min("id").alias("id")).join(linked, "root", "left")
                    .withColumn("component", F.coalesce("component", "root")))
    joined_roots = stored(joined_roots, "roots")
    numbers = joined_roots.groupBy("component").agg(F.min("id").alias("cluster"))
    clusters = broadcast_if_small(stored(joined_roots.join(numbers, "component").select("root", "cluster"), "clusters"))
    edge = (_edges(fringe, core, tiles).join(clusters, "root").groupBy("loc")
            .agg(F.min(F.struct("sq_dist", "cluster")).alias("best")).select("loc", "best.cluster"))
    names = [*tiles.x, "id", "one_id", "cluster"]
    result = core.join(clusters, "root").select(*names, F.lit(True).alias("dense")).union(
        fringe.join(edge, "loc", "left").select(*names, F.lit(False)))
    result = stored(result, "density")
    several = broadcast_if_small(stored(result.where("not one_id").drop("id", "one_id"), "several"))
    out = ["id", "cluster", "dense"]
    return (result.where("one_id").select(*out)
            .union(rows.join(several, tiles.x).distinct().select(*out)).withColumnRenamed("id", id_col))
