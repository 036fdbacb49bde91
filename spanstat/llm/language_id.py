"""Language of web pages from several kinds of evidence.

The text's likelihood under each language is combined, by Bayes' rule, with the
language that the markup declares, the address suffix and a prior of the host.
What a declaration or suffix is worth, and each host's prior, come from grouped
sums over all pages. A host with few pages leans on its domain, and a domain on
the whole table.
"""

from __future__ import annotations

import html as html_lib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanstat.llm.features import SIZE, gram_codes
from spanstat.llm.site_style_tree import host_of
from spanstat.llm.tables import saved
from spanstat.workspace import broadcast_if_small

_HIDDEN = re.compile(r"<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.S | re.I)
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's byte trigrams in lower case, letters only, and how often each occurs."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    codes = gram_codes(np.frombuffer(f" {words} ".encode() if words else b"", np.uint8), 3)
    return np.unique(codes, return_counts=True)


class TextModel:
    """Log-probabilities of trigrams in each language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    def log_likelihood(self, text: str | None, evidence: float = 30.0) -> np.ndarray:
        """Per language, for at most ``evidence`` independent trigrams.

        Neighbouring trigrams overlap, so a long text is no proof by its length
        alone; its mean log-probability counts ``evidence`` times.
        """
        codes, n = _counts(text)
        total = n.sum()
        if not total:
            return np.zeros(len(self.languages))
        return (self.logs[:, codes] @ n) * (min(total, evidence) / total)


def train(docs: DataFrame, sample_rows: int = 1000, min_rows: int = 5) -> TextModel:
    """Learn from at most ``sample_rows`` documents of each language, chosen by a hash of doc_id.

    Languages with fewer than ``min_rows`` documents are not learnt. Each task
    sends one row of counts per language and chunk of texts.
    """
    # A limit on the hash leaves about twice the sample of each language, so no language fills a task.
    sizes = saved(docs.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    few = docs.select("doc_id", "lang").join(broadcast_if_small(sizes), "lang").where(share * F.col("size") <= 2 * sample_rows)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = saved(few.select("doc_id", "lang", place.alias("place"))
                       .where(F.col("place") <= sample_rows).select("doc_id", "lang"), "language-sample")
    known = [r["lang"] for r in chosen.groupBy("lang").count().where(F.col("count") >= min_rows).orderBy("lang").collect()]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["language"], frame["text"]):
                codes, n = _counts(text)
                sums.setdefault(lang, np.zeros(SIZE, np.int64))[codes] += n
        yield pd.DataFrame({"language": list(sums), "counts": [s.tobytes() for s in sums.values()]}, dtype=object)

    texts = docs.select("doc_id", "text").join(
        F.broadcast(chosen.where(F.col("lang").isin(known)).select("doc_id", F.col("lang").alias("language"))), "doc_id")
    totals = {lang: np.zeros(SIZE, np.int64) for lang in known}
    for row in texts.repartition(8, "doc_id").mapInPandas(count, "language string, counts binary").toLocalIterator():
        totals[row["language"]] += np.frombuffer(row["counts"], np.int64)
    smooth = np.array([totals[lang] + 0.1 for lang in known]).reshape(len(known), SIZE)
    return TextModel(known, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32))


def _suffix(host: Column) -> Column:
    """Last label of a host; empty for addresses in numbers."""
    return F.regexp_extract(host, r"\.([^.0-9][^.]*)$", 1)


def _domain(host: Column) -> Column:
    return F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1)


def identified(pages: DataFrame, model: TextModel, strength: float = 10.0) -> DataFrame:
    """Language of every page: (page_id, url, language, probability, text_language).

    One row per input row. ``text_language`` goes by the text alone and is null
    for pages without letters. ``strength`` is the number of pages that a prior
    weighs against a host's own pages; a page never counts for its own prior.
    Null addresses, pages and declarations are evidence of no kind. Without any
    language in the model the results are null. Other columns are not read.
    """
    n = len(model.languages)
    if not n:
        empty = F.lit(None).cast("string")
        return pages.select("page_id", "url", empty.alias("language"), F.lit(None).cast("double").alias("probability"),
                            empty.alias("text_language"))
    shared = pages.sparkSession.sparkContext.broadcast(model)  # fixed size per language

    @F.pandas_udf("array<double>")
    def likelihoods(html: pd.Series) -> pd.Series:
        return pd.Series([shared.value.log_likelihood(html_lib.unescape(_HIDDEN.sub(" ", h or ""))) for h in html], dtype=object)

    host = host_of(F.col("url"))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    rows = saved(pages.select(
        "page_id", "url", host.alias("host"), _domain(host).alias("domain"), _suffix(host).alias("suffix"),
        F.coalesce(declared, F.lit("")).alias("declared"), likelihoods("html").alias("logs")), "language-evidence")
    # Each page's share of every language by its text alone.
    rows = rows.withColumn("p", F.expr("transform(logs, x -> exp(x - array_max(logs)))"))
    rows = rows.withColumn("p", F.expr("transform(p, x -> x / aggregate(p, 0D, (a, y) -> a + y))"))

    def sums(*by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("p")[i]) for i in range(n)]).alias(f"{by[0]}_sums" if by else "all_sums"))

    total = saved(sums(), "language-totals")
    by_value = {k: saved(sums(k), f"language-{k}") for k in ("declared", "suffix", "domain", "host")}
    rows = rows.crossJoin(F.broadcast(total))  # one row
    for k, table in by_value.items():
        rows = rows.join(F.broadcast(table) if table.count() <= 50_000 else table, k)

    def prior(i: int) -> Column:
        """Share of language i on the host, then its domain, then everywhere, without the page itself."""
        own, size = F.col("p")[i], lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x) - 1
        share = (F.col("all_sums")[i] - own + 1) / (size("all_sums") + n)
        for level in ("domain_sums", "host_sums"):
            share = (F.col(level)[i] - own + strength * share) / (size(level) + strength)
        return F.greatest(share, F.lit(1e-9))

    def evidence(i: int, kind: str) -> Column:
        """How much likelier language i is where the value occurs than everywhere; 1 for no value."""
        own = F.col("p")[i]
        here, everywhere = F.col(f"{kind}_sums"), F.col("all_sums")
        size = F.aggregate(here, F.lit(0.0), lambda a, x: a + x) - 1
        base = (everywhere[i] - own + 1) / (F.aggregate(everywhere, F.lit(0.0), lambda a, x: a + x) - 1 + n)
        ratio = (here[i] - own + strength * base) / (size + strength) / base
        return F.when(F.col(kind) == "", 1.0).otherwise(F.greatest(ratio, F.lit(1e-9)))

    scores = F.array(*[F.struct((F.col("logs")[i] + F.ln(prior(i)) + F.ln(evidence(i, "declared")) + F.ln(evidence(i, "suffix")))
                                .alias("score"), F.lit(lang).alias("language")) for i, lang in enumerate(model.languages)])
    rows = rows.select("page_id", "url", "logs", scores.alias("scores")).withColumn("best", F.array_max("scores"))
    names = F.array(*map(F.lit, model.languages))
    return rows.select(
        "page_id", "url", F.col("best.language").alias("language"),
        F.expr("1 / aggregate(scores, 0D, (a, s) -> a + exp(s.score - best.score))").alias("probability"),
        F.when(F.array_min("logs") < 0, F.element_at(names, F.array_position("logs", F.array_max("logs")).cast("int")))
         .alias("text_language"))
