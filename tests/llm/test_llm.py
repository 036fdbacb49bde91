"""Every text operator on small made-up rows, odd ones included, against plain Python."""

import base64
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from spanstat import workspace
from spanstat.llm import (
    bpe,
    decontamination,
    language_id,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    site_style_tree,
    wavelet,
)
from spanstat.operators import components as component_passes
from spanstat.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row_key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["river", "stone", "walks", "über", "naïve", "light", "of", "the", "and", "paper", "seven", "cloud"]
    text = lambda n: " ".join(rng.choice(words, n)) + "."
    base = text(60)
    return [None, "", " \n\t ", "word", base, base, base + " End", text(40) + "\n" + text(40), "日本 € 😀  two  blanks\r\n",
            "again and again " * 30, text(9000), text(50).upper(), "the same line\nthe same line\nother"]


@pytest.fixture(scope="module")
def docs(spark):
    """Column names that the operators use inside themselves are there to clash."""
    rows = [(i, t, "en", "made up", len(t or ""), "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None)], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_tiktoken():
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_comes_back(spark, docs):
    path, plain = vocabulary("byte_bpe_multi_50k.tiktoken"), plain_tiktoken()
    ids = bpe.encoded(docs, path, offsets=True)
    rows = {r["doc_id"]: r for r in ids.collect()}
    back = {r["doc_id"]: r["text"] for r in bpe.decoded(ids, path).collect()}
    for i, text in enumerate(made_up_texts()):
        assert rows[i]["ids"] == plain.encode_ordinary(text or "")
        assert back[i] == (text or "")
        assert all(a < b for a, b in zip(rows[i]["starts"], rows[i]["ends"]))
    assert all(r["exact"] for r in docs.select(bpe.round_trip(F.col("text"), spark, path).alias("d")).select("d.*").collect())


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 70, 3000).astype(np.uint32)
    m = wavelet.WaveletMatrix.build(ids)
    assert (m.ids() == ids).all()
    for i in (0, 7, 511, 512, 513, 2999):
        assert m.access(i) == ids[i]
        assert m.rank(5, i) == (ids[:i] == 5).sum()
    assert (m.positions(5) == np.flatnonzero(ids == 5)).all() and m.select(5, 2) == np.flatnonzero(ids == 5)[2]
    assert m.rank(500) == 0 and wavelet.WaveletMatrix.build(ids[:0]).rank(0) == 0


def test_token_shards(spark, docs, scratch):
    path = f"{scratch}/shards"
    wavelet.write_shards(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2, shard_tokens=500)
    b = bpe.ByteBpe(bpe.read_definition(vocabulary("byte_bpe_50k.json")))
    start, end = 0, np.array([2], "<u4").tobytes()
    for r in wavelet.document_index(spark, path).orderBy("start").collect():
        data = b.encode("no id here" if r["doc_id"] is None else made_up_texts()[r["doc_id"]]) + end
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(data) // 4, zlib.crc32(data))
        start += r["n_tokens"]
    assert wavelet.find_token(spark, path, 2).count() == docs.count()


def test_simhash_groups(docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    for i, r in rows.items():
        assert r["component_id"] == min((x for x in group[i] if x is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 4 in ids and 5 not in ids and None in ids and 0 in ids and 1 not in ids
    assert simhash.drop_near_duplicates(docs.union(docs).where("doc_id = 4")).count() == 1


def test_linked_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(1 << 63), (1 << 63) - 1, 12)
    values = {int(v) for v in seeds}
    for v in seeds:
        for n in (1, 2, 4, 5, 6):
            mask = sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            x = (int(v) & (1 << 64) - 1) ^ mask
            values.add(x - (1 << 64) if x >> 63 else x)
    found = {tuple(r) for r in simhash.linked(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    assert found == {(a, b) for a in values for b in values if a < b and near(a, b)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components(links.where("a = 7 AND b = 7")).count() == 0


def test_quality_counts(docs):
    rows = {r["doc_id"]: r for r in quality_rules.measured(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        n = Counter(windows)
        repeated = {j for k, w in enumerate(windows) if n[w] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["n_dup_lines"], rows[i]["word_chars"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)), sum(map(len, words)))


def test_cutoffs_are_certified_only_with_enough_proof(spark):
    def labelled(n):
        rows = [("en", True, 0.0, 0.0, 0.0)] * n + [("en", False, 0.25, 0.0, 0.0)] * (n // 10)
        return spark.createDataFrame(rows, "stratum string, good boolean, symbol_share double, repeat_share double, line_share double")
    assert quality_rules.certified_cutoffs(labelled(200)).count() == 0
    (cutoff,) = quality_rules.certified_cutoffs(labelled(2000)).collect()
    assert cutoff["measure"] == "symbol_share" and cutoff["cutoff"] == 0.2
    tail = spark.range(1).select(F.expr(quality_rules._tail("3L", "100L", 0.05))).first()[0]
    assert tail == pytest.approx(0.2578386)  # P(X <= 3) for 100 trials at 5 %


def test_shards_are_minimax(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    text = {i: t or "" for i, t in enumerate(made_up_texts())} | {None: "no id here"}
    homes, slots = {}, {}
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]].encode()) + 1, zlib.crc32(text[r["doc_id"]].encode()))
        assert homes.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_least_capacity_equals_search_over_all(spark):
    rng = np.random.default_rng(9)
    groups = [(int(h), int(s)) for h, s in zip(rng.integers(-(1 << 63), (1 << 63) - 1, 300), rng.integers(1, 900, 300))]
    groups[10] = (groups[10][0], 40_000)
    capacity, cuts = sharding.minimax_cuts(spark.createDataFrame(groups, "h long, size long"), 8)

    def shards(limit):
        n, held = 1, 0
        for _, s in sorted(groups):
            n, held = (n + 1, s) if held + s > limit else (n, held + s)
        return n
    largest = max(s for _, s in groups)
    assert capacity == next(c for c in range(largest, 10 ** 6) if shards(c) <= 8) and len(cuts) <= 7


def test_benchmark_items_with_other_values(spark):
    item = "A train covers 120 km in 3 hours while Anna waits near the old bridge and counts 7 red boats"
    other = "Then: a train covers 95 km in 2 hours while Maria waits near the old bridge and counts 4 red boats. Yes."
    rows = [(1, "Intro. " + item + " More words follow here."), (2, other), (3, "A train waits near the old bridge"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 10), (2, 10)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()) == [3, 4, 5]


def test_short_benchmark_items_at_any_place(spark):
    words = "before all of it there stood some other plain words".split()
    items = spark.createDataFrame([(1, "which planet has most moons"), (2, "which metal melts in a warm hand")], "item_id long, text string")
    rows = [(10 * n + i, " ".join([*words[:n], text, "and so on"])) for n in range(10)
            for i, text in ((1, "which planet has most moons"), (2, "which metal melts in a warm hand"))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 10) for i, _ in rows}


def test_scattered_windows_are_no_benchmark_item(spark):
    words = [f"w{chr(97 + i)}" for i in range(20)]
    scattered = " so ".join(" ".join(words[i:i + 5]) + " then" * 60 for i in range(0, 20, 5))
    broken = " ".join([*words[:10], "then", "again", "as", "before", *words[10:]])
    docs = spark.createDataFrame([(1, scattered), (2, broken)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.contaminated(docs, items).collect()] == [2]


def test_benchmark_items_with_names_at_sentence_starts(spark):
    item = "Tom buys 4 apples. Tom eats 2. Tom sells 1. How many apples does Tom have?"
    rows = [(1, item.replace("Tom", "Anna")), (2, "Well, " + item.replace("Tom", "Anna").replace(" ", "\n")),
            (3, "Tom buys 4 apples. Anna eats 2. Maria sells 1. How many apples does Peter have?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), consistency=1.0)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2]


def test_window_hashes_of_a_long_text_take_time_in_proportion(spark):
    text = spark.range(1).select(F.expr("array_join(transform(sequence(1, 80000), i -> concat('w', i)), ' ')").alias("text"))
    start = time.monotonic()
    row = text.select(F.size(decontamination._windows("text")), F.flatten(decontamination._windows("text"))[79995],
                      F.expr("xxhash64(transform(sequence(79996, 80000), i -> xxhash64(concat('w', i))))")).first()
    assert row[0] == 79996 and row[1] == row[2]
    assert time.monotonic() - start < 20


def test_personal_data(spark):
    # All addresses, numbers and keys are made up for this test.
    key = lambda i: f"{i:02d}" + "ab12cd34" * 4
    texts = [f'note {i} says token = "{key(i)}" here' for i in range(12)] + [
        'then token = "short77key" ends', "mail a.b@example.com or x@y.example, call +1 (555) 010-9999",
        "ip 10.0.0.300 and 10.0.0.1 card 4111 1111 1111 1111", None, "", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text"))
    rows = {r["doc_id"]: r for r in pii.found_spans(docs).collect()}
    kinds = lambda i: [s["kind"] for s in rows[i]["spans"]]
    assert kinds(13) == ["email", "email", "phone"] and kinds(14) == ["ip", "card"]
    assert kinds(12) == ["secret"] and not rows[12]["base"]  # known by its context alone
    assert not kinds(15) and not kinds(16) and not kinds(17)
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(docs).collect()}
    assert clean[12] == 'then token = "[SECRET]" ends' and clean[15] is None and clean[17] == "plain words only"
    assert clean[13] == "mail [EMAIL] or [EMAIL], call [PHONE]"


def test_personal_data_found_through_found_data(spark):
    # All keys and codes are made up for this test.
    texts = [f'my token = "{i:02d}{"ab12cd34" * 4}" here' for i in range(60)]
    texts += [f'my token = "short{i}7key" here, then log in with short{i}7key' for i in range(10)] + ["so log in with other55code"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [s["kind"] for s in pii.found_spans(docs).where("doc_id = 70").first()["spans"]] == ["secret"]


def test_redaction_leaves_texts_in_place(spark):
    # The address and the keys are made up for this test.
    texts = [f'my token = "{i:02d}{"ab12cd34" * 4}" here' for i in range(8)] + ['my token = "short77key" or a.b@example.com', None]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    clean = pii.redacted(docs)
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["text"] or "" for r in clean.collect()) == [
        "", *['my token = "[SECRET]" here'] * 8, 'my token = "[SECRET]" or [EMAIL]']


def test_redaction_looks_for_patterns_once_per_text(spark, monkeypatch):
    # The key is made up for this test.
    docs = spark.createDataFrame([(1, f'my token = "{"ab12cd34" * 4}" here'), (2, "nothing"), (3, None)], "doc_id long, text string")
    plans = []
    monkeypatch.setattr(pii, "saved", lambda df, name: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), workspace.stored(df, name))[1])
    pii.redacted(docs)
    assert plans[0].count("ArrowEvalPython") == 1


def test_personal_data_in_very_long_words():
    # Made-up runs of one character: a search that starts anew at each of them would take hours.
    n = 500_000
    for text in ("9" * n + ".1.1.1", "a" * n, "1" * n, "a" * n + "!", "@" * n):
        assert pii.base_spans(text) == [] and len(pii.mentions(text, [])) <= 1
    assert pii.base_spans("0" * n + "7.1.1.1") == [("ip", 0, n + 7)]
    assert pii.base_spans("x@y.zz_w@v.uu") == [("email", 0, 6), ("email", 6, 13)]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article><h1>Head &amp; more</h1>"
            "<p>One <b>bold</b>\n text {0}<p>Two<script>x('</p>')</script><section class='comments'><p>Nice!</p></section></article>"
            "<footer>Foot</footer></body></html>")
    plain = "<body><div class=x1>Same text everywhere</div><div class=x2><p>Body of page {0}</p></div></body>"
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(3)]
    rows += [(10 + i, "http://b.example/2", plain.format(i)) for i in range(30)]
    rows += [(90, None, None), (91, "", ""), (92, "http://c.example", "<p>unclosed <!-- comment")]
    got = {r["page_id"]: r["text"] for r in site_style_tree.extracted(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & more\n\nOne bold text 1\n\nTwo"
    assert got[12] == "Body of page 2"  # the repeated branch went by its importance
    assert got[90] == "" and got[91] == "" and got[92] == "unclosed"


def main_texts(spark, rows):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    return [r["text"] for r in site_style_tree.extracted(pages).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    article = "<body><article id=post-7><h2>Summary</h2><p>One story</article></body>"
    plain = "<body><div class=x><p>Another story</p></div></body>"
    rows = [(f"http://a.example/?from={i}", article) for i in range(12)] + [(f"http://b.example/?from={i}", plain) for i in range(12)]
    assert main_texts(spark, rows) == ["Summary\n\nOne story"] * 12 + ["Another story"] * 12


def test_layout_classes_keep_the_article(spark):
    pages = ["<div class=with-sidebar><article><p>Story</article><div class=sidebar>Links</div></div>",
             "<main class=has-sidebar><p>Story</p><div class=comments>Nice</div></main>",
             "<article class='post has-comments'><p>Story</article>",
             "<div class='page sidebar-right'><article><p>Story</article></div><p>2020",
             "<article class='comments-open'><p>Story<div class=share>Send</div></article>",
             "<div class='page sidebar-right'><div class=text><p>Story</div><div class=sidebar>Links</div></div>",
             "<div class=post><p>Story</div><ol class=comments><li><article class=comment>Nice</article></ol>"]
    assert main_texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]) == ["Story"] * len(pages)


def test_rare_notices_of_large_sites_go(spark):
    page = "<body><div class=a{0}>{1}</div><div class=text><p>Story {2}</p></div></body>"
    rows = [("http://a.example/", page.format(i % 25, f"Section {i % 25}", i)) for i in range(300)]
    assert main_texts(spark, rows) == [f"Story {i}" for i in range(300)]


def test_quality_classifier(spark):
    rng = np.random.default_rng(4)
    good = lambda: " ".join(rng.choice(["calm", "water", "under", "green", "hills"], 40))
    rows = [(i, good() if i % 2 else good().replace(" ", "### "), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:120]], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in quality_classifier.scored(docs, quality_classifier.train(docs, labels)).collect()}
    assert np.mean([scored[i]["predicted"] == q for i, _, q in rows[120:]]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored.values()) and len(scored) == 202


def test_page_language(spark):
    words = {"en": "the water of this house and that green hill", "de": "das wasser von diesem haus und jener grüne hügel"}
    docs = spark.createDataFrame([(i, words[k], k) for i, k in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(i, f"http://{k}.example/{i}", f"<html lang={k}><p>{words[k]}</p>") for i, k in enumerate(["en", "de"] * 20)]
                                  + [(90, "http://de.example/x", "<html lang=de><p>12</p>"), (91, None, None)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in language_id.identified(pages, language_id.train(docs)).collect()}
    assert all(got[i]["language"] == k for i, k in enumerate(["en", "de"] * 20))
    assert got[90]["language"] == "de" and got[90]["text_language"] is None and len(got) == 42


def test_rare_languages_are_learnt(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                    F.when(F.col("id") < 6, "de").otherwise("en").alias("lang"))
    assert language_id.train(docs, sample_rows=100).languages == ["de", "en"]


def test_pipeline_stages(spark, docs, data_root):
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for rows in (plain, plain.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, f"{data_root}/sf0.001")
            assert rows.columns == plain.columns
        assert "ids" in corpus_pipeline.STAGES[-1][1](spark, rows, f"{data_root}/sf0.001").columns
        rows.count()


def test_site_tree_decides_inside_articles(spark):
    # Made-up pages: one site repeats a notice without a class in each article, the other has copies of one page.
    page = "<body><div>Home</div><article><h2>Summary</h2><p>Text {0} on {0}.</p><div>We use cookies.</div></article><article>Teaser</article></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(30)]
    rows += [(100 + i, f"http://b.org/?x={i}", "<article><p>One story.</p><div class=alert>Mind the gap.</div></article>") for i in range(20)]
    pages = spark.createDataFrame(rows + [(200, None, None), (201, "http://a.org/x", "")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in site_style_tree.extracted(pages).collect()}
    assert texts[3] == "Summary\n\nText 3 on 3."
    assert texts[103] == "One story.\n\nMind the gap."
    assert texts[200] == texts[201] == "" and len(texts) == 52


@pytest.mark.parametrize("part", ["<a ", "<div>", "<!--", "</p><div>"])
def test_unclosed_markup_takes_linear_time(part):
    began = time.process_time()
    site_style_tree.main_text(part * (300_000 // len(part)))
    assert time.process_time() - began < 5


def test_token_ids_after_the_memory_of_words_is_full(spark, monkeypatch):
    b = bpe.ByteBpe(bpe.read_definition(vocabulary("byte_bpe_50k.json")))
    monkeypatch.setattr(bpe, "MEMORY_CHUNKS", 3)
    text = "été_** the,%% the.\nThe a-b don't, x<|>\n\n the été,' one two three four the (one) ªb, the"
    for _ in range(2):
        ids = np.frombuffer(b.encode(text), "<u4").tolist()
        assert ids == b.tokenizer.encode(text, add_special_tokens=False).ids
        assert max(len(b.chunks), len(b.chunks.before)) <= 3


def test_token_id_columns_remember_fewer_words(spark, docs, monkeypatch):
    monkeypatch.setattr(bpe, "FEW_CHUNKS", 3)
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    want = {r["doc_id"]: r["ids"] for r in bpe.encoded(docs, path).collect()}
    got = docs.select("doc_id", bpe.token_ids(F.col("text"), spark, path).alias("ids")).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == want
    b = bpe.ByteBpe(bpe.read_definition(path), 3)
    b.encode("one two three four, five six the end of it")
    assert max(map(len, (b.chunks, b.chunks.before, b.chunks.first))) <= 3


def test_near_duplicates_sort_tables_that_are_too_long_to_broadcast(spark):
    table = workspace.stored(spark.range(1000).toDF("fp"), "test-prints")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan(table.join(workspace.broadcast_if_small(table, 999), "fp"))
    assert "BroadcastHashJoin" in plan(table.join(workspace.broadcast_if_small(table, 1000), "fp"))
    assert "BroadcastHashJoin" not in plan(simhash.linked(table))


def test_components_of_many_links(spark, monkeypatch):
    monkeypatch.setattr(component_passes, "FEW", 2)
    links = [(1, i) for i in range(2, 40)] + [(i, i + 1) for i in range(100, 130)] + [(39, 130)]
    found = {r["node"]: r["component"] for r in component_passes.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 1 for pair in links for n in pair}
