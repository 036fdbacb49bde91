"""Find benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, names and units of measurement turn into typed
placeholders, punctuation and case go. Windows of template words are joined by
their hash. Where an item's windows line up in a document, the words behind the
placeholders are compared: a re-parameterised question replaces equal words by
equal words, so each value of the item must stand for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanstat.llm.tables import saved

#: Words per template window.
WINDOW = 5

#: Units that follow a number.
UNITS = ("mm cm m km in ft yd mi miles mile metres meters g kg mg lb lbs oz tons l ml litres liters s sec seconds "
         "min minutes h hours hour days day weeks week months years mph kmh km/h percent dollars euros cents usd eur "
         "degrees °c °f c f w kw v a hz").split()


#: Before a capitalised word that may be a name or the first word of a sentence.
OPENER = "\x01"


def _marked(text: Column) -> Column:
    """Words of a text, one blank between them, with ``@`` before names, OPENER before possible names and ``~`` before units."""
    units = "|".join(sorted((u for u in UNITS if u.isalpha()), key=len, reverse=True))
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{Ll})", OPENER)
    # A capitalised word after a word or comma is no first word, so a name.
    text = F.regexp_replace(text, rf"([\p{{Ll}},;][\s\p{{Z}}]++){OPENER}", "$1@")
    text = F.regexp_replace(text, rf"(?<=[0-9])[\s\p{{Z}}]*+(?=(?:{units})(?![\p{{L}}0-9]))", " ~")
    text = F.regexp_replace(F.lower(text), r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.trim(F.regexp_replace(text, rf"[^\p{{L}}\p{{M}}\p{{N}}@~{OPENER}]+", " "))


def _template(marked: Column) -> Column:
    """Placeholders for what stands behind the marks, but for possible names; as many words as before."""
    out = F.regexp_replace(marked, r"@[^ ]*", "@")
    out = F.regexp_replace(out, r"~[^ ]*", "~")
    return F.regexp_replace(out, r"(?<![^ ])\p{N}[^ ]*", "0")


def _windows(name: str) -> Column:
    """Hashes of all windows of a template column, in order of their first word.

    Each is an array: the hash with possible names as words and, if there are
    any, the one with them as names.
    """
    # Each word is hashed once, and a window is a hash of such numbers.
    hashed = "transform(split({}, ' '), x -> xxhash64(x))".format
    words = (f"struct({hashed(f"translate({name}, '{OPENER}', '')")} AS w, "
             f"{hashed(f"regexp_replace({name}, '{OPENER}[^ ]*', '@')")} AS n)")
    # Words are taken one by one: within a lambda, a slice copies the whole array each time.
    window = "xxhash64({})".format
    w, n = (window(", ".join(f"t.{side}[i + {j}]" for j in range(WINDOW))) for side in "wn")
    return F.expr(f"transform(array({words}), t -> if(size(t.w) < {WINDOW}, array(), transform(sequence(0, size(t.w) - {WINDOW}), "
                  f"i -> array_distinct(array({w}, {n})))))[0]")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a saved table of up to half a million short rows; larger ones shuffle."""
    return F.broadcast(df) if df.count() <= 500_000 else df


def _text_key() -> Column:
    """Tells documents apart by content, so that two passes over the texts agree."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
                 consistency: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: one row per distinct document and item.

    doc_id, item_id, coverage (share of the item's words inside template windows
    that the document has as well), consistency (share of its placeholder words
    that stand for a single word of the document; 1 without placeholders) and
    text_key, a hash of the text. Both shares must reach their limit at one place
    of the document; the best such place is reported. Items of
    fewer than 5 words have no window and are never found. Null texts count as
    empty, repeated rows once; other columns are not read.
    """
    # Equal items are searched once and reported under each of their ids.
    named = benchmark.select(F.col("item_id").alias("item_id"), _marked(F.col("text")).alias("marked")).distinct()
    items = saved(named.select("marked").distinct().withColumn("template", _template(F.col("marked")))
                       .select(F.xxhash64("marked").alias("item"), F.split("marked", " ").alias("item_words"),
                               _windows("template").alias("windows")).where(F.size("windows") > 0), "items")
    keys = _small(saved(items.select(F.explode(F.flatten("windows")).alias("h")).distinct(), "item-windows"))

    # First pass: which documents share any window with an item.
    texts = docs.select(F.col("doc_id").alias("doc_id"), _text_key().alias("text_key"), F.col("text").alias("text"))
    candidates = saved(
        texts.select("doc_id", "text_key", _template(_marked(F.col("text"))).alias("template"))
             .select("doc_id", "text_key", F.explode(F.flatten(_windows("template"))).alias("h"))
             .join(keys, "h", "left_semi").select("doc_id", "text_key").distinct(), "candidates")

    # Second pass: all windows of the candidates, with the words behind them. An outer
    # explode, or Spark would filter by its array and so prepare every text before the join.
    c = _small(candidates).toDF("c_id", "c_key")
    chosen = texts.join(c, F.col("doc_id").eqNullSafe(F.col("c_id")) & (F.col("text_key") == F.col("c_key")), "left_semi")
    chosen = (chosen.select("doc_id", "text_key", _marked(F.col("text")).alias("marked")).distinct()
                    .withColumn("template", _template(F.col("marked")))
                    .select("doc_id", "text_key", F.split("marked", " ").alias("words"), _windows("template").alias("windows"))
                    .select("doc_id", "text_key", F.posexplode_outer("windows").alias("j", "hashes"), "words")
                    .select("doc_id", "text_key", "j", F.explode_outer("hashes").alias("h"), "words")
                    .select("doc_id", "text_key", "j", "h", F.slice("words", F.col("j") + 1, WINDOW).alias("words")))
    places = items.select("item", F.posexplode("windows").alias("i", "hashes"), "item_words").select(
        "item", "i", F.explode("hashes").alias("h"), "item_words").select(
        "item", "i", "h", F.size("item_words").alias("n"), F.slice("item_words", F.col("i") + 1, WINDOW).alias("item_words"))
    # A first word that stayed the same is evidence about a name, but no value of its own.
    slots = F.expr(f"transform(filter(arrays_zip(item_words, words), p -> p.item_words rlike '^([@~{OPENER}]|[0-9])'), p -> struct("
                   f"ltrim('@{OPENER}', p.item_words) AS a, ltrim('@{OPENER}', p.words) AS b, "
                   f"NOT (p.item_words LIKE '{OPENER}%' AND ltrim('@{OPENER}', p.words) = substr(p.item_words, 2)) AS counts))")
    # One alignment: the item's words at a fixed distance from the document's.
    aligned = (chosen.join(_small(saved(places, "item-places")), "h")
                     .groupBy("doc_id", "text_key", "item", "n", (F.col("j") - F.col("i")).alias("shift"))
                     .agg(F.collect_set(F.struct("i", slots.alias("pairs"))).alias("hits")))
    # One place: a single alignment, or all that start within a stretch of two item lengths.
    # Stretches overlap by half, so alignments up to an item's length apart always share one.
    stretch = F.floor(F.col("shift") / F.col("n"))
    place = F.array(*[F.struct(F.lit(alone).alias("alone"), at.cast("long").alias("at"))
                      for alone, at in ((True, F.col("shift")), (False, stretch), (False, stretch - 1))])
    key = ["doc_id", "text_key", "item", "n", "place"]
    # Each window of the item counts once a place, in the alignment that has the most windows.
    found = (aligned.withColumn("place", F.explode(place))
                    .select(*key, F.struct(F.size("hits").alias("size"), "shift").alias("rank"), F.explode("hits").alias("hit"))
                    .groupBy(*key, F.col("hit.i").alias("i")).agg(F.max_by("hit.pairs", "rank").alias("pairs"))
                    .groupBy(*key).agg(F.collect_list("i").alias("at"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs")))
    covered = F.expr(f"size(array_distinct(flatten(transform(at, i -> sequence(i, i + {WINDOW - 1})))))")
    found = found.withColumn("slots", F.expr("array_distinct(filter(pairs, p -> p.counts).a)"))
    single = F.expr("size(filter(slots, a -> size(array_distinct(filter(pairs, p -> p.a = a).b)) = 1))")
    scored = found.select("doc_id", "text_key", "item", (covered / F.col("n")).alias("coverage"),
                          F.when(F.size("slots") == 0, 1.0).otherwise(single / F.size("slots")).alias("consistency"))
    return (scored.where((F.col("coverage") >= coverage) & (F.col("consistency") >= consistency))
                  .groupBy("doc_id", "text_key", "item").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
                  .select("doc_id", "text_key", "item", "best.*")
                  .join(named.select("item_id", F.xxhash64("marked").alias("item")), "item")
                  .select("doc_id", "item_id", "coverage", "consistency", "text_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that hold no benchmark item, with the columns of ``docs``.

    Null and empty texts hold none. Repeated rows stay or go together.
    """
    found = saved(contaminated(docs, benchmark).select("doc_id", "text_key").distinct(), "contaminated")
    # Conditions name their table: documents may have columns of any name.
    return docs.alias("docs").join(_small(found).alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (
        F.xxhash64(F.coalesce(F.col("docs.text"), F.lit(""))) == F.col("found.text_key")), "left_anti")
