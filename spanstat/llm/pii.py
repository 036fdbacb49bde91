"""Personal data: base patterns, and identifiers found through their context.

Base patterns mark e-mail addresses, IP addresses, card and phone numbers.
Context finds more: the words before known entities (seeds) become lexical
patterns; patterns and the identifier-like words they introduce form a graph on
which Spark scores both in turn; patterns that mostly introduce known or
well-supported entities then mark identifiers that no base pattern describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.llm.tables import numbered, saved

KINDS = ("email", "ip", "card", "phone")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # long numbers are tried from their start only
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A stretch that may hold an IP address, card or phone number: all of their characters.
_NUMERIC = re.compile(r"[+0-9][\x20().0-9+-]{5,}")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Words that may be identifiers: at least 6 characters with a digit in them.
_CODE = re.compile(r"(?<![0-9A-Za-z_+/=-])[A-Za-z_+/=-]*+[0-9][0-9A-Za-z_+/=-]*")
_WORD = re.compile(r"[^\W\d_]+|[^\s\w]")
#: Seeds besides the base kinds: long hexadecimal strings with letters and digits.
_SECRET = re.compile(r"(?=[0-9]*[a-f])[0-9a-f]{32,}")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the base patterns, by kind in the order of KINDS, then start.

    Each kind is matched from left to right without overlaps; a match that fails
    its check (parts up to 255, 16 to 19 digits that pass Luhn, 8 to 15 digits)
    is dropped.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    at, done = text.find("@"), 0
    while at >= 0:
        # A match holds one @, so each is tried once, from the first character that can belong to it.
        left = at
        while left > done and text[left - 1] in _LOCAL:
            left -= 1
        if left < at and (m := EMAIL.match(text, left)):
            found["email"].append(m.span())
            done = m.end()
        at = text.find("@", at + 1)
    for zone in _NUMERIC.finditer(text):
        a, b = zone.span()
        found["ip"] += [m.span() for m in IP.finditer(text, a, b) if all(map(_byte, m[0].split(".")))]
        for m in CARD.finditer(text, a, b):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
        found["phone"] += [m.span() for m in PHONE.finditer(text, a, b) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def _context(text: str, start: int) -> str | None:
    """The last words or marks (two or three) before a position, in lower case; None at the start of a text."""
    words = _WORD.findall(text[max(0, start - 60):start].lower())[-3:]
    return " ".join(words) if len(words) >= 2 else None


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, str | None, int, int]]:
    """Seeds and identifier-like words with their context: (pattern, value, kind, start, end).

    kind is None for a word that is no seed. Words that touch a base span are
    left to it.
    """
    out = []
    for kind, a, b in spans:
        if pattern := _context(text, a):
            out.append((pattern, text[a:b].lower(), kind, a, b))
    taken = sorted((a, b) for _, a, b in spans)
    k, last = 0, 0
    for m in _CODE.finditer(text):
        a, b = m.span()
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if b - a < 6 or a < last or k < len(taken) and taken[k][0] < b:
            continue
        last = b
        if pattern := _context(text, a):
            out.append((pattern, m[0].lower(), "secret" if _SECRET.fullmatch(m[0]) else None, a, b))
    return out


_FOUND = ("base array<struct<kind:string,start:int,stop:int>>, "
          "mentions array<struct<pattern:string,value:string,kind:string,start:int,stop:int>>")


def _searched(docs: DataFrame) -> DataFrame:
    """Base spans and mentions of each whole text, and a key for each row."""

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                spans = base_spans(text or "")
                rows.append((spans, mentions(text or "", spans)))
            yield pd.DataFrame(rows, columns=["base", "mentions"])

    return docs.withColumn("found", search("text"))


def confident_patterns(edges: DataFrame, passes: int = 3, support: int = 5, precision: float = 0.8) -> DataFrame:
    """Score patterns and values in turn: (pattern, kind, score) of reliable patterns.

    ``edges`` has (pattern, value, kind); kind is null for values that are no
    seed. A seed scores 1. A pattern scores the mean of its distinct values; any
    other value then gets the kind and score of the best pattern that at least
    ``support`` distinct values support, weakened by 0.9 a pass. A pattern has
    the most common kind of its values. A reliable one has that support and a
    score of at least ``precision``.
    """
    graph = saved(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-graph")
    # A pattern without any seed or supported value can't score; the rest may.
    values = graph.groupBy("value").agg(F.max("kind").alias("kind")).withColumn(
        "score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for k in range(passes):
        scored = graph.select("pattern", "value").join(values, "value").groupBy("pattern").agg(
            F.avg("score").alias("score"), F.count("*").alias("n"), F.mode("kind", True).alias("kind"))
        patterns = saved(scored.where((F.col("n") >= support) & (F.col("score") > 0)), "pattern-scores")
        if k + 1 < passes:
            best = patterns.select("pattern", F.struct("score", "kind").alias("best"))
            values = saved(graph.join(best, "pattern", "left").groupBy("value").agg(
                F.max("kind").alias("seed"), F.max("best").alias("best")).select(
                "value", F.coalesce("seed", "best.kind").alias("kind"),
                F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.9 * F.coalesce("best.score", F.lit(0.0))).alias("score")),
                "value-scores")
    return patterns.where((F.col("score") >= precision) & F.col("kind").isNotNull()).select("pattern", "kind", "score")


def found_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All spans of personal data in whole texts, one row per input row.

    The columns ``keep`` (default: doc_id), base and spans: arrays of
    (kind, start, stop) in code points, stop exclusive. ``spans`` holds the base
    spans and those found by context, by kind, then start. Null texts have none.
    """
    keep = ["doc_id"] if keep is None else keep
    rows = saved(numbered(_searched(docs.select(F.struct(*keep).alias("kept_columns"), F.col("text").alias("text"))))
                 .select("row_key", "kept_columns", "found"), "personal-data")
    mention = rows.select("row_key", F.explode("found.mentions").alias("m")).select("row_key", "m.*")
    patterns = confident_patterns(mention.select("pattern", "value", "kind"))
    # Seeds of the base kinds are in the base spans already.
    more = (mention.where(F.col("kind").isNull() | (F.col("kind") == "secret"))
                   .join(patterns.select("pattern", F.col("kind").alias("as_kind")), "pattern")
                   .groupBy("row_key").agg(F.collect_list(F.struct(F.col("as_kind").alias("kind"), "start", "stop")).alias("more")))
    order = F.expr("array_sort(concat(found.base, coalesce(more, array())), (x, y) -> "
                   f"CAST(CASE WHEN x.kind <> y.kind THEN {_by_kind('x')} - {_by_kind('y')} ELSE x.start - y.start END AS INT))")
    return rows.join(more, "row_key", "left").select("kept_columns.*", F.col("found.base").alias("base"), order.alias("spans"))


def _by_kind(name: str) -> str:
    return f"array_position(array({', '.join(map(repr, (*KINDS, 'secret')))}), {name}.kind)"


def digest(spans) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """Replace all personal data by its kind in brackets, as in ``[EMAIL]``.

    Returns the columns and rows of ``docs``; n_chars, if there, is counted
    again. Overlapping spans are replaced together under the first one's kind.

    The texts are searched twice, for the patterns and then with them, which is
    far cheaper than to keep and shuffle them. Only the reliable patterns, each
    a few words, are sent to all executors.
    """
    # A plain explode would filter out texts without mentions first, and search every text twice for that.
    mention = _searched(docs.select("text")).select(F.explode_outer("found.mentions").alias("m")).where("m.pattern IS NOT NULL")
    patterns = confident_patterns(mention.select("m.pattern", "m.value", "m.kind"))
    kind_of = docs.sparkSession.sparkContext.broadcast({r["pattern"]: r["kind"] for r in patterns.toLocalIterator()})

    def replaced(text: str | None) -> str | None:
        base = base_spans(text or "")
        # Seeds of the base kinds are in the base spans already.
        spans = base + [(kind_of.value[pattern], a, b) for pattern, _, kind, a, b in mentions(text or "", base)
                        if kind in (None, "secret") and pattern in kind_of.value]
        if not spans:
            return text
        parts, at = [], 0
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= at:
                parts += [text[at:a], f"[{kind.upper()}]"]
            at = max(at, b)
        return "".join(parts) + text[at:]

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([replaced(text) for text in texts], dtype=object)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), replace("text").alias("new_text"))
    value = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        value["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[value.get(c, F.col("document")[c]).alias(c) for c in docs.columns])
