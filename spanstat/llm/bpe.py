"""Byte-level BPE encoding and decoding with the tokenizers library.

A byte-level vocabulary names its tokens in characters: each of the 256 bytes
has one printable character. :class:`ByteBpe` holds a tokenizer together with
that table, so ids turn back into the exact bytes, also where a character is
split between tokens.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters per piece of a long text, and half the remembered chunks per Python worker.
PIECE_CHARS = 1_000_000
MEMORY_CHUNKS = 400_000
#: The same where the table itself also takes memory: about 90 MB less in each worker.
FEW_CHUNKS = 100_000

#: A single blank between two other characters always starts a new token.
_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Letters that the split pattern keeps together, and marks after them that it cuts off in one piece.
_LETTERS = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([]!\"#$%&()*+,./:;<=>?@[^_`{|}~-]*)")
_RARE_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def ranks_to_json(lines: bytes) -> str:
    """A tokenizers definition equal to a rank file (``base64-token rank`` lines).

    A rank file merges any neighbours whose join is a token, lowest rank first,
    so every way to split a token in two tokens becomes a merge.
    """
    chars = byte_characters()
    named = lambda token: "".join(chars[b] for b in token)
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    merges = [[named(token[:i]), named(token[i:])]
              for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return json.dumps({
        "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {named(token): rank for token, rank in ranks.items()}, "merges": merges}})


def read_definition(path: str) -> str:
    """The tokenizer definition in a ``.json`` or ``.tiktoken`` file, without post-processing."""
    with open(path, "rb") as file:
        data = file.read()
    return ranks_to_json(data) if path.endswith(".tiktoken") else json.dumps(json.loads(data) | {"post_processor": None})


class _Chunks(dict):
    """Ids, as little-endian 32-bit bytes, of words that follow a blank (or, without one, a line end).

    When it is full, its words go to ``before``, where those still in use are found again.
    """

    def __init__(self, tokenizer, chars, blank: str = " ", most: int | None = None):
        super().__init__()
        self.most = most
        self.tokenizer, self.model, self.blank = tokenizer, tokenizer.model, blank
        self.chars, self.before = dict(enumerate(chars)), {}
        self.first = _Chunks(tokenizer, chars, "", most) if blank else self

    def __missing__(self, word: str) -> bytes:
        out = self.before.get(word)
        if out is None:
            out = self._encoded(word)
        if len(self) >= (self.most or MEMORY_CHUNKS):
            self.before = dict(self)
            self.clear()
        self[word] = out
        return out

    def _encoded(self, word: str) -> bytes:
        if plain := _LETTERS.fullmatch(word):
            letters, marks = plain.groups()
            return self[letters] + self.first[marks] if marks else self._piece(word)
        head, line_end, tail = word.partition("\n")
        if line_end and head and tail and not (head[-1].isspace() or tail[0].isspace()):
            return self[head] + self.first[line_end] + self.first[tail]
        return array("I", self.tokenizer.encode(self.blank + word, add_special_tokens=False).ids).tobytes()

    def _piece(self, letters: str) -> bytes:
        """Ids of letters only, which the split pattern would not cut."""
        named = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.chars)
        blank = self.chars[32] if self.blank else ""
        return array("I", [t.id for t in self.model.tokenize(blank + named)]).tobytes()


def _words(text: str) -> list[str]:
    """Cut at every single blank between two other characters."""
    # With blanks and line ends only, and none in a row, every blank is such a cut.
    if len(text.split()) == text.count(" ") + text.count("\n") + 1 and not any(c in text for c in _RARE_SPACES):
        return text.split(" ")
    return _BLANK.split(text)


class ByteBpe:
    """One tokenizer in one Python process, remembering ``most`` words twice (default: MEMORY_CHUNKS)."""

    def __init__(self, definition: str, most: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        chars = byte_characters()
        byte_of = {c: b for b, c in enumerate(chars)}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        self.chunks = _Chunks(self.tokenizer, chars, most=most)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for null."""
        out, at, text = [], 0, text or ""
        while at < len(text):
            cut = _BLANK.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
            first, *rest = _words(text[at:cut.start() if cut else len(text)])
            out.append((self.chunks if at else self.chunks.first)[first])
            out += map(self.chunks.__getitem__, rest)
            at = cut.end() if cut else len(text)
        return b"".join(out)

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for. Tokens may end inside a character, so
        only the joined bytes of all ids can be read as UTF-8."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def offsets(self, ids) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token in the text.

        A character split between tokens belongs to each of them.
        """
        ids = list(ids)
        data = np.frombuffer(self.decode(ids), np.uint8)
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        starts = np.concatenate([[0], ends[:-1]]) if len(ids) else ends
        first = np.where((data[np.minimum(starts, max(len(data) - 1, 0))] & 0xC0) == 0x80,
                         leads[starts] - 1, leads[starts]) if len(ids) else starts
        return first, leads[ends]


@lru_cache(maxsize=2)
def _load(definition: str, most: int | None) -> ByteBpe:
    return ByteBpe(definition, most)


class SharedBpe:
    """A definition sent to the executors once; each Python worker builds it once.

    Its size is that of one vocabulary file, whatever the number of documents.
    """

    def __init__(self, spark, path: str, most: int | None = None):
        self.definition, self.most = spark.sparkContext.broadcast(read_definition(path)), most

    def get(self) -> ByteBpe:
        return _load(self.definition.value, self.most)


def encoded(docs: DataFrame, path: str, text: str = "text", id_col: str = "doc_id",
            offsets: bool = False) -> DataFrame:
    """Encode whole texts: (doc_id, ids array<int>, and with ``offsets`` starts, ends).

    One row per input row. Null and empty texts have no ids. Only ``id_col``
    and ``text`` are read, so other columns may have any name.
    """
    shared = SharedBpe(docs.sparkSession, path)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared.get()
        for frame in frames:
            ids = [np.frombuffer(bpe.encode(t), "<u4").astype(np.int32) for t in frame["text"]]
            out = {"doc_id": frame["doc_id"], "ids": ids}
            if offsets:
                spans = [bpe.offsets(x) for x in ids]
                out |= {"starts": [s for s, _ in spans], "ends": [e for _, e in spans]}
            yield pd.DataFrame(out)

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, ids array<int>" + ", starts array<long>, ends array<long>" * offsets)


def decoded(docs: DataFrame, path: str, ids: str = "ids", id_col: str = "doc_id") -> DataFrame:
    """Turn ids back into bytes and text: (doc_id, data, text).

    Bytes that are not UTF-8, as from a cut sequence, show as U+FFFD in text
    and stay whole in data. Null ids give empty bytes.
    """
    shared = SharedBpe(docs.sparkSession, path)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared.get()
        for frame in frames:
            data = [b"" if x is None else bpe.decode(x) for x in frame["ids"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "data": data,
                                "text": [x.decode("utf-8", "replace") for x in data]})

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(ids).alias("ids")).mapInPandas(
        decode, f"doc_id {kind}, data binary, text string")


def token_ids(text: Column, spark, path: str) -> Column:
    """Ids of each whole text as an array of integers; null and empty texts have none.

    A batch is held once as texts and once as ids.
    """
    shared = SharedBpe(spark, path, FEW_CHUNKS)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.get()
        for batch in batches:
            held, ends = bytearray(), [0]
            for text in batch:
                held += bpe.encode(text.as_py())
                ends.append(len(held) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(held, "<i4")))

    return ids(text)


def round_trip(text: Column, spark, path: str) -> Column:
    """Encode and decode each whole text in one step, keeping digests of both.

    A struct of n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 and exact (the bytes came back unchanged).
    Null counts as empty text.
    """
    shared = SharedBpe(spark, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = shared.get()
        for batch in batches:
            rows = []
            for value in batch:
                ids = bpe.encode(value)
                data = bpe.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(data).hexdigest(), data == (value or "").encode()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    return digests(text)
