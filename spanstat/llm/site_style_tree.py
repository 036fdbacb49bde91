"""Main text of web pages, cleaned with a style tree per site.

The pages of one host are laid over each other. An element of the merged tree is
important if its layout or its text differs from page to page, and unimportant
if the same few variants come back everywhere, as in menus and notices. Branches
of low importance go from every page, and texts that come back go from articles
too. Tags, classes and roles that declare a menu, advert, form or comments add to
that. A class may also describe the layout around the article, so it never takes
the article or a page's last text.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanstat.llm.tables import numbered, saved

#: Elements whose content is no markup, and elements without content.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var".split())
#: Elements that are never main text, and words that declare it in a class, id or role.
ASIDE = set("nav footer aside form head script style template noscript iframe svg button select textarea dialog menu object "
            "title canvas video audio map".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed|s)?|promo(?:tion|s)?|banner|breadcrumbs?|comments?|"
    r"comment-?list|disqus|respond|reply|replies|cookies?|consent|gdpr|notices?|alert|footer|header|masthead|menu|nav|navbar|"
    r"navigation|newsletter|subscribe|subscription|pagination|pager|popup|modal|overlay|related|recommended|share|sharing|"
    r"social|sidebar|side-?bar|widgets?|toolbar|search|login|signup|contentinfo|complementary|skip-?link)(?:$|[\s_-])", re.I)
#: Classes that say what an element has beside its text, not what it is.
LAYOUT_WORDS = re.compile(r"(?<![^\s_-])(?:has|have|with|without|no|hide|show)[_-][^\s]+", re.I)
MAIN = {"article", "main"}
#: Words that also name parts of an article; within one, they only count against texts that come back.
UNSURE_WORDS = re.compile(r"(?:^|[\s_-])(?:notices?|alert|banner|footer|header|widgets?|respond|reply|search|modal|overlay|toolbar)(?=$|[\s_-])", re.I)
#: Enclosing elements of a text that are looked up in the site's tree, from the inside.
DEPTH = 32
#: Repeats of a site that its pages get as one list.
LISTED = 2000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|"
                    r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: An open element of the first kind ends where one of the second kind starts.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


def _digest(*parts) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(),
                          "big", signed=True)


class _Node:
    """An element. ``marks`` counts the elements from the root to it whose class, id or role declares an aside."""

    __slots__ = ("tag", "path", "above", "aside", "marks", "unsure", "main", "children")

    def __init__(self, tag, path, above, aside, marks, unsure, main):
        self.tag, self.path, self.above, self.aside, self.marks = tag, path, above, aside, marks
        self.unsure, self.main = unsure, main  # in an element of unsure meaning; number of the article around it
        self.children = []


def parse(html: str) -> tuple[list[tuple[_Node, str]], list[_Node]]:
    """Text blocks of a page, each with its element, and all block elements.

    An element's path is a hash of the tags, classes and ids from the root to
    it; equal paths are one node of the site's tree.
    """
    root = _Node("", 0, (), False, 0, False, 0)
    stack, blocks, nodes, held, at = [root], [], [root], [], 0
    opened, last, articles = Counter(), html.rfind(">") + 1, 0

    def flush():
        if held:
            if text := " ".join("".join(held).split()):
                blocks.append((stack[-1], text))
            held.clear()

    while m := _TOKEN.search(html, at, last):  # what is never closed is text
        if m.start() > at:
            held.append(html_lib.unescape(html[at:m.start()]))
        at = m.end()
        if html.startswith("<!--", m.start()) and not html.endswith("-->", m.start(), at):
            at = len(html)  # a comment that is never closed hides the rest
        tag = m[2] or m[5]
        if not tag:
            continue
        tag, closing, attributes = tag.lower(), m[1] or m[4], m[3] or m[6] or ""
        if tag in INLINE:
            continue
        if tag == "br":
            held.append(" ")
            continue
        flush()
        if closing:
            while opened[tag]:
                opened[(gone := stack.pop()).tag] -= 1
                if gone.tag == tag:
                    break
            continue
        # A paragraph ends where any block starts.
        if stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ()):
            opened[stack.pop().tag] -= 1
        marks, hidden = "", False
        if attributes:
            found = {a.lower(): v.strip("\"'") for a, v in _ATTRIBUTE.findall(attributes)}
            hidden = ("hidden" in found or found.get("aria-hidden") == "true"
                      or "display:none" in found.get("style", "").replace(" ", "").lower())
            marks = " ".join(found.get(k, "") for k in ("class", "id", "role")).strip()
        up = stack[-1]
        path = _digest(up.path, tag, marks)
        up.children.append(path)
        aside = up.aside or hidden or tag in ASIDE or tag == "header" and not up.main
        marked = bool(marks and tag not in ("html", "body") and ASIDE_WORDS.search(marks)
                      and ASIDE_WORDS.search(LAYOUT_WORDS.sub("", marks)))
        unsure = marked and up.main and not ASIDE_WORDS.search(UNSURE_WORDS.sub(" ", LAYOUT_WORDS.sub("", marks)))
        articles += tag in MAIN and not up.main
        node = _Node(tag, path, (*up.above[1 - DEPTH:], path), aside, up.marks + (marked and not unsure),
                     up.unsure or bool(unsure), up.main or (articles if tag in MAIN else 0))
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/") or tag in MAIN:
            stack.append(node)
            opened[tag] += 1
    held.append(html_lib.unescape(html[at:].partition("<!--")[0]))
    flush()
    return blocks, nodes


def _key(block: tuple[_Node, str]) -> int:
    """A text at its place in the site's tree."""
    return _digest(block[0].path, block[1])


def main_text(html: str | None, dropped=frozenset()) -> str:
    """Text of the article: its blocks in page order, joined by an empty line.

    ``dropped`` holds unimportant branches, and texts that come back at their
    place. A page with article or main elements gives the longest one's text, any
    other page what is left of it.
    """
    return _joined(parse(html or "")[0], dropped)


def _joined(blocks: list[tuple[_Node, str]], dropped=frozenset()) -> str:
    blocks = [b for b in blocks if not b[0].aside]
    article = _least_marked([b for b in blocks if b[0].main])
    if article:
        sizes = Counter()
        for node, text in article:
            sizes[node.main] += len(text)
        article = _without_notices([b for b in article if b[0].main == max(sizes, key=sizes.get)], dropped)
    if article and not article[0][0].marks:
        return "\n\n".join(text for _, text in article)
    rest = _least_marked([b for b in blocks if not b[0].main and not dropped.intersection(b[0].above)])
    # An article inside a marked element: the page's own, or comments and teasers beside a longer text.
    if article and rest and not rest[0][0].marks and sum(len(t) for _, t in rest) > sum(len(t) for _, t in article):
        article = []
    return "\n\n".join(text for _, text in article or rest)


def _without_notices(article: list[tuple[_Node, str]], dropped) -> list[tuple[_Node, str]]:
    """An article without texts that come back on the site.

    Its headings stay. So does everything if most of the text would go: then the
    site has variants of one article, not notices.
    """
    kept = [b for b in article if re.fullmatch("h[1-6]", b[0].tag) or _key(b) not in dropped]
    if 2 * sum(len(t) for _, t in kept) < sum(len(t) for _, t in article):
        return article
    return kept


def _least_marked(blocks: list[tuple[_Node, str]]) -> list[tuple[_Node, str]]:
    """The blocks inside the fewest marked elements."""
    least = min((node.marks for node, _ in blocks), default=0)
    return [b for b in blocks if b[0].marks == least]


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


#: One row per page: its host, a hash of its main text, and its part of the site's tree. An entry is
#: an element (path) with its layout, or an element with a text below it; ``own`` tells the text's own element.
_PARTS = "host string, content long, entries array<struct<path: long, value: long, is_text: boolean, own: long>>"


def _tree_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        contents, parts = [], []
        for html in frame["html"]:
            blocks, nodes = parse(html or "")
            entries = {(n.path, _digest(*n.children), False, None) for n in nodes[1:] if not n.aside}
            for node, text in blocks:
                if not node.aside:
                    value, own = _digest(text), _key((node, text))
                    entries |= {(path, value, True, own if path == node.path else None) for path in node.above}
            contents.append(_digest(_joined(blocks)))
            parts.append([dict(zip(("path", "value", "is_text", "own"), e)) for e in entries])
        yield pd.DataFrame({"host": frame["host"], "content": contents, "entries": parts})


def site_tree(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the pages of each host: branches (host, path, pages, importance) and
    texts at their own place (host, own, pages, share of the pages there, importance).

    Pages of one host with the same main text are copies and count as one page.
    For a path on m pages, a text found on c of them has the entropy log c / log
    m: 0 if it is unique, 1 if it is everywhere; its importance is 1 minus that.
    A branch's content importance is the mean over the distinct texts below it.
    Presentation importance is the entropy of the layouts (orders of child
    elements), on the same scale. With s layouts the two count 1 - 0.9**s and
    0.9**s. A path on a single page has importance 1.
    """
    # One page of each content before its entries are counted.
    once = (pages.select(host_of(F.col("url")).alias("host"), F.col("html").alias("html"))
                 .mapInPandas(_tree_parts, _PARTS)
                 .groupBy("host", "content").agg(F.first("entries").alias("entries")))
    seen = saved(once.select("host", F.explode("entries").alias("e")).select("host", "e.*")
                     .groupBy("host", "path", "is_text", "value", "own").agg(F.count("*").alias("c")), "site-entries")
    c = F.col("c").cast("double")
    sums = saved(seen.groupBy("host", "path").agg(
        F.sum(F.when(~F.col("is_text"), c)).alias("m"), F.max("c").alias("most"),
        F.count_if(~F.col("is_text")).alias("layouts"), F.count_if("is_text").alias("texts"),
        F.sum(F.when(~F.col("is_text"), c * F.ln(c))).alias("layout_sum"),
        F.sum(F.when(F.col("is_text"), F.ln(c))).alias("text_sum")), "site-tree")
    m = F.greatest("m", F.col("most").cast("double"))
    scale = F.when(m > 1, F.ln(m)).otherwise(1.0)
    content = F.when(F.col("texts") > 0, 1 - F.col("text_sum") / F.col("texts") / scale).otherwise(0.0)
    presentation = F.greatest(F.lit(0.0), F.ln("m") - F.col("layout_sum") / F.col("m")) / scale
    weight = F.pow(F.lit(0.9), F.col("layouts"))
    importance = F.when(m <= 1, 1.0).otherwise((1 - weight) * presentation + weight * content)
    branches = sums.select("host", "path", m.cast("long").alias("pages"), F.greatest(importance, content).alias("importance"))
    texts = (seen.where("own IS NOT NULL AND c > 1").join(sums.select("host", "path", m.alias("m")), ["host", "path"])
                 .select("host", "own", F.col("c").alias("pages"), (F.col("c") / F.col("m")).alias("share"),
                         (1 - F.ln("c") / F.ln("m")).alias("importance")))
    return branches, texts


def extracted(pages: DataFrame, least: float = 0.3, min_pages: int = 10) -> DataFrame:
    """The main text of every page: (page_id, url, text), one row per input row.

    Every site with enough pages gets a tree. Branches outside articles and
    texts inside them go if their importance is below ``least`` and at least
    ``min_pages`` different pages have them. A text inside articles must also be
    on most pages with that place: articles quote the same passages. Null and empty pages have empty text.
    Repeated rows are copies of a page. Other columns are not read.
    """
    branches, texts = site_tree(pages)
    low = (F.col("importance") < least) & (F.col("pages") >= min_pages)
    low = saved(branches.where(low).select("host", F.col("path").alias("key"))
                        .union(texts.where(low & (F.col("share") > 0.5)).select("host", "own")), "site-repeats")

    @F.pandas_udf("string")
    def cleaned(html: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if d is None else d)) for h, d in zip(html, dropped)], dtype=object)

    @F.pandas_udf("array<long>")
    def keys(html: pd.Series) -> pd.Series:
        return pd.Series([sorted({k for b in parse(h or "")[0] if not b[0].aside for k in (*b[0].above, _key(b))})
                          for h in html], dtype=object)

    host = host_of(F.col("url"))
    # The repeats of a host are few for most sites: those travel as one list a host.
    lists = saved(low.groupBy("host").agg(F.count("*").alias("n")), "repeats-per-site")
    short = saved(low.join(lists.where(f"n <= {LISTED}"), "host", "left_semi").groupBy("host")
                     .agg(F.collect_set("key").alias("dropped")), "site-lists")
    few = short.count() <= 20_000
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    long_sites = saved(lists.where(f"n > {LISTED}").select("host"), "long-sites")
    listed = (rows.join(F.broadcast(short) if few else short, "host", "left")
                  .select("page_id", "url", "host", "html", "dropped"))
    if long_sites.isEmpty():
        return listed.select("page_id", "url", cleaned("html", "dropped").alias("text"))
    # Sites with many repeats look up each page's own branches and texts.
    is_long = saved(numbered(rows.join(long_sites, "host", "left_semi")), "pages-of-long-sites")
    found = (is_long.select("row_key", "host", F.explode(keys("html")).alias("key")).join(low, ["host", "key"])
                    .groupBy("row_key").agg(F.collect_set("key").alias("dropped")))
    texts = is_long.join(found, "row_key", "left").select("page_id", "url", cleaned("html", "dropped").alias("text"))
    rest = listed.join(long_sites, "host", "left_anti")
    return rest.select("page_id", "url", cleaned("html", "dropped").alias("text")).union(texts)
