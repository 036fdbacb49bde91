"""Phrases whose words stand together more often than apart.

Phrases are mined from a sample first. A phrase can only be frequent if all but
its last word and all but its first word are, so the sample's frequent phrases
say what to count in the whole corpus: every phrase with such a beginning and
end. That includes the border, phrases that the sample missed. If one of the
border turns out frequent, longer phrases built on it are counted in a further
pass, until nothing frequent is left whose extensions were not counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanstat.llm.tables import saved

#: Longest phrase, in words.
LONGEST = 4
#: Share of the documents in the sample.
SAMPLED = 0.2
#: Bytes of text whose phrases a task counts at once.
CHUNK = 1 << 22
#: Bits of a filter: per phrase, at least and at most (16 MB).
BITS_EACH, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 27
#: Parts in which the best phrases of a language are found first.
PARTS = 32

#: Marks and line ends that no phrase crosses; each becomes a full stop.
_STOPS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)
_CUT = re.compile(rb"[. \t]")
_NEXT_WORDS = re.compile(rb"(?:[ \t]+[^. \t]+){0,%d}" % (LONGEST - 1))

_COUNTS = "lang string, words int, phrase string, count long"


class PhraseFilter:
    """Which phrases are frequent, as two bits for each in an array of bounded size.

    It may take a phrase for frequent that is not, which only costs a count. It
    never loses one.
    """

    def __init__(self, size: int = 0):
        self.bits = np.zeros(size // 64, np.uint64)

    @classmethod
    def for_phrases(cls, n: int) -> PhraseFilter:
        size = LEAST_BITS
        while size < min(n * BITS_EACH, MOST_BITS):
            size *= 2
        return cls(size)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(64 * len(self.bits) - 1)
        return hashes & mask, (hashes >> np.uint64(32)) & mask

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.bits):
            return np.zeros(len(hashes), bool)
        a, b = (self.bits[p >> np.uint64(6)] >> (p & np.uint64(63)) for p in self.places(hashes))
        return (a & b & np.uint64(1)).astype(bool)

    def with_phrases(self, phrases: DataFrame) -> PhraseFilter | None:
        """This filter and the phrases of a table; None if it holds them all."""
        def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.array([_phrase_hash(lang, phrase.split(b" ")) for lang, phrase in
                                   zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())], np.uint64)
                at = np.concatenate(self.places(hashes[~self.holds(hashes)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["cell", "bits"])

        cells = (phrases.select("lang", F.col("phrase").cast("binary").alias("phrase"))
                        .mapInArrow(missing, "cell long, bits long")
                        .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas())  # at most MOST_BITS / 64 rows
        if cells.empty:
            return None
        grown = PhraseFilter(64 * len(self.bits))
        grown.bits[:] = self.bits
        grown.bits[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().astype(np.int64).view(np.uint64)
        return grown


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    mixed = (hashes ^ (words * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def _phrase_hash(lang: str, words: list[bytes]) -> np.uint64:
    h, start = _word_hashes([lang.encode(), *words]), np.zeros(1, np.uint64)
    for i in range(len(h)):
        start = _extended(start, h[i:i + 1])
    return start[0]


def _numbered_words(data: bytes) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word of a text, and the words of these numbers. Number 0 is a stop."""
    text = np.frombuffer(b"." + data, np.uint8)
    blank, stop = (text == 32) | (text == 9), text == 46
    begins = ~blank
    begins[1:] &= stop[1:] | stop[:-1] | blank[:-1]
    # Without blanks, each word reaches from its own beginning to the next one's.
    offsets = np.flatnonzero(begins[~blank])
    packed = text[~blank]
    ends = np.append(offsets, len(packed)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()


def _phrase_counts(lang: str, data: bytes, context: int, frequent: PhraseFilter, before: PhraseFilter | None):
    """(words, phrases, counts) of a text, for each length of phrase.

    Counts every phrase whose beginning and end ``frequent`` holds, but not those
    of which ``before`` held both. Without ``before``, also counts all words; with
    it, phrases that were never counted pass for frequent, so their extensions
    count at once. The last ``context`` words only complete phrases that begin
    before them.
    """
    text, words = _numbered_words(data)
    starts, names = len(text) - context, np.array(words, object)
    word_hashes = _word_hashes(names)
    hashes = _extended(_extended(np.zeros(1, np.uint64), _word_hashes([lang.encode()])), word_hashes)
    if before is None:
        counts = np.bincount(text[:starts], minlength=len(names))
        counts[0] = 0
        yield 0, np.array([b""], object), counts.sum(keepdims=True)
        yield 1, names[counts > 0], counts[counts > 0]
    first_pass, before = before is None, before or PhraseFilter()

    singles = names
    # For each place in the text: the number of the phrase that starts there, and who holds it.
    number, held, known = text, frequent.holds(hashes), before.holds(hashes)
    held[0] = known[0] = False
    held, known = held[text], known[text]
    for size in range(2, LONGEST + 1):
        at = np.flatnonzero(held[:-1] & held[1:])
        if not len(at):
            return
        old = known[at] & known[at + 1]
        code, pairs = pd.factorize(number[at] << 32 | text[at + size - 1])
        first, last = pairs >> 32, pairs & 0xFFFFFFFF
        hashes = _extended(hashes[first], word_hashes[last])
        fresh = (at < starts) & ~old
        counts = np.bincount(code[fresh], minlength=len(pairs))
        names = names[first] + b" " + singles[last]
        yield size, names[counts > 0], counts[counts > 0]
        if size == LONGEST:
            return
        number, is_held, is_known = np.zeros(len(text), np.int64), np.zeros(len(text), bool), np.zeros(len(text), bool)
        # An earlier pass only came to a phrase if it also held both of its parts.
        number[at], is_known[at] = code, old & before.holds(hashes)[code]
        is_held[at] = frequent.holds(hashes)[code] | (False if first_pass or not len(before.bits) else ~old)
        held, known = is_held, is_known


def _parts(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A long text in parts, each with the number of words it shares with the next."""
    at = 0
    while len(text) - at > CHUNK:
        end = text.find(b".", at + CHUNK // 2, at + CHUNK)
        if end < 0:
            cut = _CUT.search(text, at + CHUNK)
            end = cut.start() if cut else len(text)
        shared = _NEXT_WORDS.match(text, end).group()
        yield text[at:end] + shared, len(shared.split())
        at = end
    yield text[at:], 0


def _counted(texts: DataFrame, frequent: PhraseFilter, before: PhraseFilter | None = None) -> DataFrame:
    """Counts of phrases over all texts: (lang, words, phrase, count); words 0 counts all words."""
    filters = texts.sparkSession.sparkContext.broadcast((frequent, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def rows(lang: str, data: bytes, context: int = 0) -> Iterator[pa.RecordBatch]:
            for size, phrases, counts in _phrase_counts(lang, data, context, *filters.value):
                for i in range(0, len(phrases), 50_000):
                    n = len(phrases[i:i + 50_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * n, pa.string()), pa.array(np.full(n, size, np.int32)),
                         pa.array(phrases[i:i + n], pa.binary()).cast(pa.string()),
                         pa.array(counts[i:i + n].astype(np.int64))], ["lang", "words", "phrase", "count"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                lang, text = lang.as_py(), text.as_py()  # one by one: a batch may be large
                text = text.lower().translate(_STOPS)  # of bytes: A to Z only
                if len(text) > CHUNK:
                    for part, context in _parts(text):
                        yield from rows(lang, part, context)
                    continue
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sizes[lang] > CHUNK or sum(sizes.values()) > 2 * CHUNK:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield from rows(largest, b".".join(waiting.pop(largest)))
        for lang, held in waiting.items():
            yield from rows(lang, b".".join(held))

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(texts: DataFrame, least: int, longest: int = LONGEST,
                     guess: PhraseFilter | None = None) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times, counted exactly.

    Takes (lang, text as bytes) without nulls; returns (lang, words, phrase,
    count), with the number of all words under ``words`` 0. ``guess`` holds phrases that are likely
    frequent. Whatever it misses is found by further passes; a phrase counts in
    exactly one of them.
    """
    enough = (F.col("count") >= least) | (F.col("words") == 0)
    held, found = guess or PhraseFilter(), saved(_counted(texts, guess or PhraseFilter()).where(enough), "phrases")
    latest = found
    while True:
        base = latest.where(F.col("words").between(1, longest - 1))
        start = held if len(held.bits) else PhraseFilter.for_phrases(8 * base.count())
        grown = start.with_phrases(base)
        if grown is None:
            return found
        latest = saved(_counted(texts, grown, held).where(enough), "phrases")
        found = found.unionByName(latest)
        if len(held.bits):
            return found  # that pass counted whatever hangs on a missed phrase, so nothing is left
        held = grown


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of 2 to 4 words of each language that belong together most.

    Returns (lang, rank, phrase, a, l, r, n, score), the first ``top`` of each
    language by score, then ``a``, then phrase. ``a`` is how often the phrase
    occurs, overlaps included; ``l`` and ``r`` are the counts of its two parts at
    the cut where floor(2,000,000 a / (l + r)), the score, is lowest (of equal
    ones the earliest cut); ``n`` is the number of words in the language.

    Letters A to Z count as small ones. Words end at blanks and tabs, and no
    phrase crosses a mark (.,;:!?) or line end. Phrases with fewer than ``least``
    occurrences are left out, as are those of which at least ``absorbed`` per
    cent lie in one longer phrase. Null texts are empty; a null language is
    ``und``. Repeated rows count as often as they are there. Very long texts are
    counted in parts that share their last words. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    sample = texts.sample(SAMPLED, seed=1)
    likely = frequent_phrases(sample, max(1, int(least * SAMPLED * 0.75)), LONGEST - 1).where(
        F.col("words").between(1, LONGEST - 1))
    guess = PhraseFilter.for_phrases(likely.count()).with_phrases(likely)
    found = saved(frequent_phrases(texts, least, guess=guess), "frequent-phrases")

    totals = found.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = found.where("words >= 2").select("lang", "words", "phrase", F.col("count").alias("a"))
    words = F.split("phrase", " ", -1)
    joined = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    # Longer phrases around each one: those with one more word are enough, as they are at least as frequent.
    around = (phrases.where("words > 2")
                     .select("lang", "a", F.explode(F.array(joined(F.lit(1), F.col("words") - 1),
                                                            joined(F.lit(2), F.col("words") - 1))).alias("phrase"))
                     .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    # Counts of both parts at each cut.
    cuts = F.sequence(F.lit(1), F.col("words") - 1)
    parts = phrases.select("lang", "phrase", "a", "words", F.explode(cuts).alias("k")).select(
        "lang", "phrase", "a", "k", F.explode(F.array(
            F.struct(F.lit(True).alias("left"), joined(F.lit(1), F.col("k")).alias("part")),
            F.struct(F.lit(False).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("part")))).alias("p"))
    known = found.where("words between 1 and 3").select("lang", F.col("phrase").alias("part"), "count")
    sides = (parts.select("lang", "phrase", "a", "k", "p.left", "p.part").join(known, ["lang", "part"])
                  .groupBy("lang", "phrase", "a").agg(*[
                      F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("count"))).alias(f"{side}{k}")
                      for k in range(1, LONGEST) for side, left in (("l", True), ("r", False))]))
    # Decimals: products may pass 64 bits.
    cut = lambda k: F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"cast(a AS decimal(20,0)) * 2000000 div (cast(l{k} AS decimal(20,0)) + r{k})").alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    scored = (sides.withColumn("cut", F.least(*map(cut, range(1, LONGEST))))
                   .join(around, ["lang", "phrase"], "left")
                   .where(f"around IS NULL OR 100 * cast(around AS decimal(20,0)) < {int(absorbed)} * cast(a AS decimal(20,0))")
                   .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
                 .where(F.col("rank") <= top).join(totals, "lang")
                 .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
