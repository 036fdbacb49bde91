"""Cut an ordered sequence of atomic groups into shards of least possible size.

Equal texts form an atomic group and groups are ordered by a 64-bit hash. The
smallest capacity for which a greedy pass needs no more than the given number
of shards is found by binary search. The search sees sums over ranges of the
hash, and only ranges in which a cut may fall are summed again in more detail,
so the driver holds a bounded table however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanstat.llm.tables import saved

#: Bits of the hash that one pass resolves: an open range gets 2**STEP_BITS parts.
STEP_BITS = 10

_FIRST = -(1 << 63)


def _greedy(ranges: list[tuple[int, int, int]], ends: list[int], capacity: int,
            shards: int) -> tuple[list[int], set[int]] | None:
    """Fill shards one after the other, or None if the groups need more of them.

    A range of one group (0 bits) goes whole into a shard; one of several may be
    cut anywhere, which no finer look can beat. Returns the first range of each
    later shard and the ranges that were cut inside.
    """
    done, cuts, inside = 0, [], set()
    for _ in range(shards):
        at = bisect_right(ends, done + capacity)
        if at == len(ends):
            return cuts, inside
        before = ends[at - 1] if at else 0
        if ranges[at][1] and before < done + capacity:
            inside.add(at)
            done += capacity
        else:
            done = before
        cuts.append(at)
    return None


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity, and the first hash of the second and each later shard.

    ``groups`` has (h long, size long), in any number of rows per hash; rows of
    one hash stay together. With few groups there are fewer cuts.
    """
    # (first hash, bits, size) in order: ranges of 2**bits hashes, 0 bits for a single group.
    ranges = _parts(groups, 64, [_FIRST])
    while True:
        ends = list(accumulate(size for *_, size in ranges))
        total = ends[-1] if ends else 0
        low, high = max([-(-total // shards), *(size for _, bits, size in ranges if not bits)]), total
        while low < high:
            middle = (low + high) // 2
            if _greedy(ranges, ends, middle, shards) is None:
                low = middle + 1
            else:
                high = middle
        cuts, inside = _greedy(ranges, ends, low, shards)
        if not inside:
            return low, [ranges[i][0] for i in cuts]
        finer = []
        for bits in {ranges[i][1] for i in inside}:
            finer += _parts(groups, bits, [ranges[i][0] for i in inside if ranges[i][1] == bits])
        ranges = sorted([r for i, r in enumerate(ranges) if i not in inside] + finer)


def _parts(groups: DataFrame, bits: int, firsts: list[int]) -> list[tuple[int, int, int]]:
    """Sum ranges of 2**bits hashes again over equal parts of them."""
    fine = max(0, bits - STEP_BITS)
    floor = lambda b: F.shiftleft(F.shiftright("h", b), b)
    inside = groups if bits == 64 else groups.where(floor(bits).isin(firsts))
    rows = inside.groupBy(floor(fine).alias("first")).agg(
        F.sum("size").alias("size"), F.min("h").alias("low"), F.max("h").alias("high")).collect()
    return [(r["low"], 0, r["size"]) if r["low"] == r["high"] else (r["first"], fine, r["size"]) for r in rows]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Returns (doc_id, size, text_crc32, shard, slot), one row per input row:
    size is the text's UTF-8 bytes plus 1 (null: 1), text_crc32 its checksum
    (null: 0), slot counts from 0 without gaps within a shard. Equal texts stay
    together. No shard can be smaller than the largest group of equal texts.
    Shards may be empty if there are fewer groups. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text).alias("h"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    _, cuts = minimax_cuts(rows, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("h") >= cut).cast("int")
    placed = rows.withColumn("shard", shard)
    # Slots: number rows within small lots, then add the rows of earlier lots.
    lots = max(1, rows.count() // 20_000)
    placed = placed.withColumn("lot", F.pmod(F.xxhash64("doc_id", "h"), F.lit(lots)).cast("int"))
    sums = placed.groupBy("shard", "lot").count()
    before = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("shard", "lot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id"))
    return (placed.withColumn("slot", within - 1).join(offsets, ["shard", "lot"])
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).alias("slot")))
