"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject very short and very repetitive texts. Further rules
reject a document if a measure exceeds a cutoff. A cutoff is used only if the
labelled documents prove, with an exact binomial bound, that it rejects at most
a given share of good documents of its stratum. All cutoffs that are tried share
the allowed probability of error, so the proof holds for all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanstat.llm.tables import SPACE_CLASS, saved, words_of

#: Window of words that counts as repeated, and the base rules' limits.
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30

#: Measures and the cutoffs tried for each.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.3],       # symbols per character of words
    "repeat_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],      # words in repeated windows
    "line_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],          # repeated lines per line
}


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts of each whole text to the columns ``keep`` (default: doc_id).

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines and n_dup_lines (lines with a word, and those equal
    to an earlier one) and n_repeat_words (words in 8-word windows found twice
    or more, the first included). Null counts as a text without words.
    """
    keep = ["doc_id"] if keep is None else keep
    # Columns of the input sit in one struct, so their names can't clash with the counts.
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    # A window's hash is that of its words' hashes.
    rows = rows.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
    rows = rows.withColumn("windows", F.expr(
        f"if(size(hashes) < {WINDOW}, array(), "
        f"transform(sequence(1, size(hashes) - {WINDOW - 1}), i -> xxhash64(slice(hashes, i, {WINDOW}))))"))
    # Few texts repeat a window; only those sort their windows to find where.
    rows = rows.withColumn("repeats", F.expr("size(windows) > size(array_distinct(windows))"))
    sorted_windows = "sort_array(transform(windows, (w, i) -> struct(w AS w, i AS i)))"
    repeated = (f"transform(array({sorted_windows}), s -> array_sort(transform(filter(s, (x, i) -> "
                "(i > 0 AND s[i - 1].w = x.w) OR (i < size(s) - 1 AND s[i + 1].w = x.w)), x -> x.i)))[0]")
    covered = (f"transform(array({repeated}), p -> aggregate(p, struct(0L AS n, {-WINDOW} AS last), (a, i) -> "
               f"struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last), a -> a.n))[0]")
    lines = f"filter(split(text, '\n', -1), l -> l rlike '[^{SPACE_CLASS}]')"
    return rows.withColumn("lines", F.expr(lines)).select(
        "row.*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{SPACE_CLASS}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr(f"if(repeats, {covered}, 0L)").alias("n_repeat_words"))


def _with_measures(counts: DataFrame) -> DataFrame:
    return counts.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
    })


def _tail(k: str, n: str, p: float) -> str:
    """SQL for P(X <= k) of a binomial (n, p), summed in logarithms from P(X = 0)."""
    odds = f"ln({p!r}D / {1 - p!r}D)"
    start = f"{n} * ln({1 - p!r}D)"
    return (f"exp(aggregate(sequence(1L, greatest({k}, 1L)), struct({start} AS term, {start} AS total), (a, i) -> "
            f"transform(array(if(i > {k}, a.term, a.term + ln(({n} - i + 1) / i) + {odds})), t -> struct(t AS term, "
            f"if(i > {k}, a.total, greatest(a.total, t) + ln(1 + exp(-abs(a.total - t)))) AS total))[0], a -> a.total))")


def certified_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05,
                      cost: float = 5.0) -> DataFrame:
    """The cutoff of each stratum and measure: (stratum, measure, cutoff).

    ``labelled`` has stratum, good (boolean) and the measures of documents that
    pass the base rules. For every stratum, measure and cutoff tried, the share
    of good documents over the cutoff is tested against ``risk`` divided by the
    number of measures, each test at ``error`` divided by the number of tests.
    Then with probability 1 - ``error`` no stratum loses more than ``risk`` of
    its good documents. Of the proven cutoffs the one that rejects most bad
    documents wins, a good document counting ``cost`` times; one that gains
    nothing is not used.
    """
    tries = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(float(c)).alias("cutoff"), (F.col(m) > c).alias("over"))
                      for m, cuts in CUTOFFS.items() for c in cuts])
    counts = (labelled.select("stratum", "good", F.explode(tries).alias("t"))
                      .groupBy("stratum", "t.measure", "t.cutoff")
                      .agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("t.over")).alias("k"),
                           F.count_if(~F.col("good") & F.col("t.over")).alias("bad")))
    tests = counts.select(F.count("*").alias("tests"))  # one row
    limit = risk / len(CUTOFFS)
    # Where k exceeds the expected number the tail is over a third: never small enough.
    proven = (counts.crossJoin(tests)
                    .where((F.col("n") > 0) & (F.col("k") <= F.col("n") * limit) & (F.col("bad") > cost * F.col("k")))
                    .where(F.expr(_tail("k", "n", limit)) <= error / F.col("tests")))
    best = F.max_by(F.col("cutoff"), F.struct(F.col("bad") - cost * F.col("k"), F.col("cutoff")))
    return proven.groupBy("stratum", "measure").agg(best.alias("cutoff"))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep: list[str] | None = None,
           risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measure all documents and decide which to keep.

    Returns the columns ``keep`` (default: doc_id), the counts of
    :func:`measured`, base_failed and kept, one row per input row. ``labels``
    has (doc_id, quality), 1 for good. Strata without enough labelled good
    documents get the base rules only, and so does a null stratum.
    """
    keep = ["doc_id"] if keep is None else keep
    row = docs.select(F.struct(*keep).alias("kept_columns"), F.col("doc_id").alias("doc_id"),
                      F.col(stratum).cast("string").alias("stratum"), F.col("text").alias("text"))
    rows = _with_measures(saved(measured(row, keep=["kept_columns", "doc_id", "stratum"]), "quality-counts"))
    good = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    known = rows.where(~F.col("base_failed") & F.col("stratum").isNotNull()).select("doc_id", "stratum", *CUTOFFS)
    cutoffs = certified_cutoffs(known.join(good, "doc_id"), risk, error)
    # One row per stratum; the number of measures is fixed.
    limits = cutoffs.groupBy("stratum").pivot("measure", list(CUTOFFS)).agg(F.first("cutoff"))
    limits = saved(limits.select("stratum", *[F.col(m).alias(f"{m}_limit") for m in CUTOFFS]), "quality-cutoffs")
    if limits.count() <= 10_000:
        limits = F.broadcast(limits)
    over = F.lit(False)
    for m in CUTOFFS:
        over = over | F.coalesce(F.col(m) > F.col(f"{m}_limit"), F.lit(False))
    return rows.join(limits, "stratum", "left").select(
        "kept_columns.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~over).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Only the documents that the rules keep, with the columns of ``docs``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "text", "lang")
    return judged(whole, labels, keep=["document"]).where("kept").select("document.*")
