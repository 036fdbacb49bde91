"""SimHash fingerprints of word shingles and their near-duplicate groups.

Two fingerprints link if they differ in at most ``distance`` bits. The bits are
cut into so few segments that one segment of any linked pair differs in at most
one bit. Blanking one bit of a segment in turn gives variants that such a pair
shares, so an equality join finds it, and a count of differing bits verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanstat.llm.tables import saved
from spanstat.operators.components import components
from spanstat.workspace import broadcast_if_small

#: Shingles whose bits are counted at a time.
_PART = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """A bit is set if it is set in over half the shingles' 64-bit hashes."""
    tokens = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(words, len(tokens)) - 1:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(ends), _PART):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[i:i + _PART], ends[i:i + _PART])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(text: Column, words: int = 4) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer; 0 without words."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def segments(distance: int) -> list[int]:
    """Masks of the fewest segments of which one differs in at most one bit."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [sum(1 << b for b in range(a, z)) for a, z in zip(cuts, cuts[1:])]


def _dealt(prints: DataFrame) -> DataFrame:
    """Fingerprints over all tasks: their table is small, their variants are many."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")


def linked(prints: DataFrame, distance: int = 4, known: bool = False) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints within ``distance`` bits.

    Takes distinct values of ``fp``. Each pair comes out once: under the first
    segment that differs in at most one bit, with that bit blank (the lowest if
    none differs). With ``known``, pairs of equal ``component`` are left out and
    the components of both come along: (a, b, ca, cb).
    """
    masks = segments(distance)
    variants = F.array(*[F.struct(F.lit(_signed(m & ~(1 << b))).alias("keep"), F.lit(_signed(1 << b)).alias("bit"),
                                  F.lit(i).alias("segment"))
                         for i, m in enumerate(masks) for b in range(64) if m >> b & 1])
    label = ["component"] if known else []
    rows = (_dealt(prints).select("fp", *label, F.explode(variants).alias("v"))
                  .select("fp", *label, F.col("v.segment").alias("segment"), F.col("v.bit").alias("bit"),
                          F.col("fp").bitwiseAND(F.col("v.keep")).alias("rest")))
    x, y = rows.alias("x"), rows.alias("y")
    differ = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    first = F.lit(None).cast("long")
    for m in reversed(masks):
        part = differ.bitwiseAND(F.lit(_signed(m)))
        first = F.when(part == 0, F.lit(_signed(m & -m))).when(F.bit_count(part) == 1, part).otherwise(first)
    found = ((F.col("x.fp") < F.col("y.fp")) & (F.bit_count(differ) <= distance) & (F.col("x.bit") == first))
    if known:
        found &= F.col("x.component") != F.col("y.component")
    both = [F.col("x.component").alias("ca"), F.col("y.component").alias("cb")] if known else []
    return x.join(y.hint("merge"), (F.col("x.bit") == F.col("y.bit")) & (F.col("x.rest") == F.col("y.rest")) & found).select(
        F.col("x.fp").alias("a"), F.col("y.fp").alias("b"), *both)


def near_groups(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Components of linked fingerprints: (fp, component) for each distinct ``fp``.

    Variants that many fingerprints share first link each of them to the
    smallest one where that is close enough. What this joins needs no further
    links, so a large group of near copies does not put out all its pairs.
    """
    prints = saved(prints.select("fp").distinct(), "fingerprints")
    masks = segments(distance)
    variants = F.array(*[F.struct(F.lit(_signed(m & ~(1 << b))).alias("keep"), F.lit(b).alias("bit"))
                         for m in masks for b in range(64) if m >> b & 1])
    # Stars: every fingerprint and the smallest of its variant.
    keyed = _dealt(prints).select("fp", F.explode(variants).alias("v")).select(
        "fp", F.col("v.bit").alias("bit"), F.col("fp").bitwiseAND(F.col("v.keep")).alias("rest"))
    least = saved(keyed.groupBy("bit", "rest").agg(F.min("fp").alias("low"), F.count("*").alias("n")).where("n > 1")
                       .drop("n"), "shared-variants")
    stars = (keyed.join(broadcast_if_small(least), ["bit", "rest"])
                  .where((F.col("fp") != F.col("low")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("low"))) <= distance))
                  .select(F.col("low").alias("a"), F.col("fp").alias("b")).distinct())
    known = broadcast_if_small(components(stars))
    labelled = saved(prints.join(known, prints.fp == known.node, "left").select(
        "fp", F.coalesce("component", "fp").alias("component")), "fingerprints")
    # Links between different stars.
    merged = broadcast_if_small(components(linked(labelled, distance, known=True), "ca", "cb"))
    return labelled.join(merged, labelled.component == merged.node, "left").select(
        "fp", F.coalesce(merged.component, labelled.component).alias("component"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group near-duplicate documents: (doc_id, fingerprint, component_id).

    One row per input row. ``fingerprint`` has 16 hexadecimal digits;
    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included (null only if no document of the group has an id). Null,
    empty and blank texts have fingerprint 0 and link like any other. Repeated
    rows fall into one group. Other columns are not read.
    """
    prints = saved(docs.select(F.col("doc_id").alias("doc_id"), fingerprints(F.col("text"), words).alias("fp")), "simhash")
    groups = near_groups(prints, distance)
    # One row per distinct fingerprint before any row of a large group moves.
    low = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    named = saved(low.join(groups.hint("merge"), "fp"), "simhash-groups")
    ids = saved(named.groupBy("component").agg(F.min("low").alias("component_id")), "simhash-ids")
    of = saved(named.join(broadcast_if_small(ids), "component").select("fp", "component_id"), "simhash-groups")
    return prints.join(broadcast_if_small(of), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest doc_id.

    Returns the columns of ``docs``. Of rows that repeat a doc_id one stays.
    Rows without a doc_id stay, since no decision can name them.
    """
    found = saved(near_duplicates(docs, words, distance), "near-duplicates")
    drop = saved(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(broadcast_if_small(drop), "doc_id", "left_anti")
    repeated = saved(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
                          .select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
