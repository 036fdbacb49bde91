"""Token ids as wavelet matrices, one compressed file per shard of documents.

A shard holds the ids of consecutive documents as bit-planes, highest bit
first. Each plane stably sorts the ids by its bit for the next one, so with
counts of ones per block a token can be read, counted up to a position, or
found by its number of occurrence without unpacking the shard.

Shards are Parquet files of one row each: Spark commits them, so a lost task
leaves no half-written shard and any store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanstat.llm.bpe import SharedBpe

#: Bits between two entries of a plane's directory of ones.
BLOCK = 512

SHARD_SCHEMA = ("part int, seq int, doc_ids array<long>, lengths array<int>, n_tokens long, "
                "planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """Rank and select over a sequence of ids, from packed bit-planes."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        levels = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)  # half the bytes to move
        for level in reversed(range(levels)):
            bits = (ids & ids.dtype.type(1 << level)).astype(bool)
            packed = np.packbits(bits)
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8),
                                     dtype=np.int64) if len(packed) else np.zeros(0, np.int64)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes, ones)

    def _rank1(self, level: int, i: int) -> int:
        """Ones of a plane before position i."""
        block, plane = i // BLOCK, self.planes[level]
        whole = np.bitwise_count(plane[block * BLOCK // 8:i // 8]).sum(dtype=np.int64)
        rest = int(plane[i // 8]) >> (8 - i % 8) if i % 8 else 0
        return int(self.ones[level][block]) + int(whole) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][i // 8]) >> (7 - i % 8) & 1
            one = self._rank1(level, i)
            i = self.zeros[level] + one if bit else i - one
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low = 0
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, low), self._rank1(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, end = low - a, end - b
        return low, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: all)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        low, high = self._range(token, self.n)
        at = np.arange(low, high)
        for level in reversed(range(len(self.planes))):
            if not len(at):
                break
            bits = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            one = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(bits)[at - self.zeros[level]] if one else np.flatnonzero(~bits)[at]
        return at

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (0-based) of a token."""
        return int(self.positions(token)[k])

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            before = np.empty_like(out)
            before[~bits], before[bits] = out[:self.zeros[level]], out[self.zeros[level]:]
            before |= bits.astype(out.dtype) << out.dtype.type(len(self.planes) - 1 - level)
            out = before
        return out.astype(np.uint32)


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                 shard_tokens: int = 1 << 21) -> None:
    """Encode whole texts and write their ids to shard files in ``path``.

    Documents are in ascending ``doc_id`` order over all shards (null first).
    ``end_id`` closes each document. A shard is closed by the document that
    brings it to ``shard_tokens``, so a task holds that many ids and one
    document. Null texts count as empty; other columns are not read.
    """
    shared = SharedBpe(docs.sparkSession, tokenizer_path)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part, seq = shared.get(), TaskContext.get().partitionId(), 0
        doc_ids, held = [], []

        def row() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), "<u4"))
            return pd.DataFrame([{
                "part": part, "seq": seq, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in held],
                "n_tokens": matrix.n, "planes": [p.tobytes() for p in matrix.planes],
                "ones": [o.tobytes() for o in matrix.ones]}])

        size = 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None), frame["text"]):
                doc_ids.append(doc_id)
                held.append(bpe.encode(text) + end)
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield row()
                    doc_ids, held, size, seq = [], [], 0, seq + 1
        if held:
            yield row()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInPandas(shards, SHARD_SCHEMA)
         .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids back from the shard files: one row per document.

    doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), part and seq of its shard.
    """
    shards = read_shards(spark, path)
    # One row per shard of millions of ids, so the running total is over few rows.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "seq", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                data = WaveletMatrix(s.n_tokens, list(s.planes), list(s.ones)).ids().astype("<u4").tobytes()
                ends = np.cumsum(np.asarray(s.lengths, np.int64))
                first = ends - np.asarray(s.lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array(s.doc_ids, "Int64") if None in s.doc_ids else s.doc_ids,
                    "offset": first, "n_tokens": ends - first,
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first, ends)],
                    "part": s.part, "seq": s.seq})

    rows = shards.mapInPandas(documents, "doc_id long, offset long, n_tokens long, ids_crc32 long, part int, seq int")
    return rows.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "part", "seq")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of a token in all shards: doc_id and position in the document."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                at = WaveletMatrix(s.n_tokens, list(s.planes), list(s.ones)).positions(token)
                ends = np.cumsum(np.asarray(s.lengths, np.int64))
                k = np.searchsorted(ends, at, side="right")
                ids = pd.Series(list(s.doc_ids), dtype="Int64")
                yield pd.DataFrame({"doc_id": ids.iloc[k].reset_index(drop=True),
                                    "position": at - (ends - np.asarray(s.lengths))[k]})

    return read_shards(spark, path).mapInPandas(find, "doc_id long, position long")
