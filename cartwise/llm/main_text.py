"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into text blocks at its block-level tags.  Each block is described by its
number of words and share of linked words, by those of its neighbours, and by the region
of the page it stands in.  A decision tree trained on the labelled blocks below tells
article text from menus, notices and the like; it is applied as a Spark expression.
"""

from __future__ import annotations

import html
import re
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.trees import condition, paths

# Regions: a menu, advert, comment or the like; outside the article of a page that marks one; unmarked; the article.
CLUTTER, OUTSIDE, UNMARKED, ARTICLE = 0, 1, 2, 3
# An article inside an element marked as clutter, until the whole page is known.
WRAPPED = 4
FEATURES = ["region", "words", "links", "words_before", "links_before", "words_after", "links_after"]
# Labelled blocks: the features in this order, then 1 for article text.
LABELLED_BLOCKS = [
    # menus, headers, footers, adverts, forms and comments, short and long
    (CLUTTER, 1, 1.0, 0, 0.0, 1, 1.0, 0), (CLUTTER, 2, 1.0, 1, 1.0, 2, 1.0, 0), (CLUTTER, 12, 0.0, 2, 1.0, 8, 0.0, 0),
    (CLUTTER, 35, 0.0, 12, 0.0, 60, 0.0, 0), (CLUTTER, 90, 0.0, 40, 0.0, 70, 0.0, 0), (CLUTTER, 15, 0.1, 80, 0.0, 0, 0.0, 0),
    # text beside a marked article
    (OUTSIDE, 3, 0.0, 40, 0.0, 0, 0.0, 0), (OUTSIDE, 10, 0.5, 0, 0.0, 30, 0.0, 0), (OUTSIDE, 45, 0.0, 5, 1.0, 60, 0.0, 0),
    (OUTSIDE, 20, 0.0, 90, 0.0, 3, 1.0, 0), (OUTSIDE, 70, 0.0, 50, 0.0, 80, 0.0, 0), (OUTSIDE, 1, 1.0, 2, 1.0, 1, 1.0, 0),
    # pages without marks: runs of links and short lines among them
    (UNMARKED, 1, 1.0, 0, 0.0, 1, 1.0, 0), (UNMARKED, 4, 1.0, 3, 1.0, 5, 1.0, 0), (UNMARKED, 20, 0.8, 2, 1.0, 30, 0.0, 0),
    (UNMARKED, 30, 0.6, 60, 0.0, 4, 1.0, 0), (UNMARKED, 3, 0.0, 2, 1.0, 2, 1.0, 0), (UNMARKED, 4, 0.0, 3, 1.0, 0, 0.0, 0),
    (UNMARKED, 6, 0.0, 1, 1.0, 3, 0.0, 0), (UNMARKED, 5, 0.0, 4, 0.0, 2, 1.0, 0),
    # pages without marks: paragraphs, and headings and short lines beside them
    (UNMARKED, 60, 0.0, 45, 0.0, 70, 0.0, 1), (UNMARKED, 35, 0.1, 5, 0.0, 60, 0.0, 1), (UNMARKED, 20, 0.0, 1, 1.0, 40, 0.0, 1),
    (UNMARKED, 80, 0.2, 70, 0.0, 2, 1.0, 1), (UNMARKED, 5, 0.0, 2, 1.0, 50, 0.0, 1), (UNMARKED, 3, 0.0, 60, 0.0, 55, 0.0, 1),
    (UNMARKED, 6, 0.0, 0, 0.0, 40, 0.0, 1), (UNMARKED, 25, 0.0, 4, 1.0, 3, 1.0, 1),
    # the marked article, whatever the size of its paragraphs
    (ARTICLE, 1, 0.0, 40, 0.0, 30, 0.0, 1), (ARTICLE, 4, 0.0, 8, 0.0, 50, 0.0, 1), (ARTICLE, 50, 0.0, 4, 0.0, 60, 0.0, 1),
    (ARTICLE, 90, 0.1, 2, 0.0, 3, 1.0, 1), (ARTICLE, 2, 0.0, 1, 1.0, 3, 0.0, 1), (ARTICLE, 3, 1.0, 30, 0.0, 40, 0.0, 1),
    (ARTICLE, 12, 0.6, 50, 0.0, 10, 0.0, 1), (ARTICLE, 1, 1.0, 1, 1.0, 1, 1.0, 1),
]
CLUTTER_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Whole class names, ids and roles that mark clutter.
CLUTTER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "comment-body", "comment-form", "comment-list", "comments-area",
    "comments-section", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "footer-widgets", "main-menu",
    "main-nav", "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-signup", "page-footer", "post-navigation",
    "related-articles", "related-posts", "share-buttons", "sharing-buttons", "side-bar", "site-footer", "site-header",
    "site-navigation", "social-links", "social-share", "widget-area",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>=]|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
BLOCK_TYPE = "array<struct<text string, region int, words int, links double>>"


def region_of(tag: str, attributes: str, in_article: bool) -> int | None:
    """The region that an element opens, if any."""
    if tag not in ("html", "body", "main") and "=" in attributes:
        # Numbers at the end, as in "comment-12", are no part of the name.
        names = {name.rstrip("-0123456789") for value in NAMES.findall(attributes)
                 for name in value.strip("\"'").lower().replace("_", "-").split()}
        if names & CLUTTER_NAMES or "header" in names and not in_article:
            return CLUTTER
    if tag in CLUTTER_TAGS or tag == "header" and not in_article:
        return CLUTTER
    return ARTICLE if tag in ("article", "main") else None


def text_blocks(page: str | None) -> list[dict]:
    """The text blocks of a page in order: text, region, words, and share of words in links.

    Inline tags and line breaks don't end a block.  Scripts, styles, comments and the title in
    the head are skipped; an element left open ends with the page.  An article inside an element
    marked as clutter is judged by its own marks if it is longer than what else the page marks as article.
    """
    blocks: list[dict] = []
    parts: list[str] = []
    linked = 0
    opened: list[tuple[str, int | None]] = []
    count: dict[str, int] = {}
    depth = {CLUTTER: 0, ARTICLE: 0, WRAPPED: 0}
    around: list[int] = []  # the clutter around each wrapped article that is open

    def flush() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            region = next((region for region in (CLUTTER, WRAPPED, ARTICLE) if depth[region]), UNMARKED)
            blocks.append({"text": " ".join(words), "region": region, "words": len(words),
                           "links": min(1.0, linked / len(words))})
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if count.get("a"):
                linked += len(text.split())

    def close(tag: str) -> None:
        while count.get(tag):
            name, region = opened.pop()
            count[name] -= 1
            if region is not None:
                depth[region] -= 1
            if region == WRAPPED:
                depth[CLUTTER] = around.pop()
            if name == tag:
                return

    page, at = page or "", 0
    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        if not match["name"]:
            continue
        tag = match["name"].lower()
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE_TAGS:
            flush()
            if not match["end"]:
                close("p")
        if match["end"]:
            region_ends = any(name == tag and region is not None for name, region in opened[-1:])
            if region_ends:
                flush()
            close(tag)
        elif tag not in VOID_TAGS:
            region = region_of(tag, match["attributes"], depth[ARTICLE] + depth[WRAPPED] > 0)
            if region is not None:
                flush()
                if region == ARTICLE and depth[CLUTTER]:
                    region = WRAPPED
                    around.append(depth[CLUTTER])
                    depth[CLUTTER] = 0
                depth[region] += 1
            opened.append((tag, region))
            count[tag] = count.get(tag, 0) + 1
    add(page[at:])
    flush()
    length = {region: sum(block["words"] for block in blocks if block["region"] == region) for region in (ARTICLE, WRAPPED)}
    for block in blocks:
        if block["region"] == WRAPPED:
            block["region"] = ARTICLE if length[WRAPPED] > length[ARTICLE] else CLUTTER
    if any(block["region"] == ARTICLE for block in blocks):
        for block in blocks:
            if block["region"] == UNMARKED:
                block["region"] = OUTSIDE
    return blocks


def _blocks(batches):
    for batch in batches:
        pages = batch["html"].to_pylist()
        kind = pa.list_(pa.struct([("text", pa.string()), ("region", pa.int32()), ("words", pa.int32()),
                                   ("links", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(map(text_blocks, pages), kind)], names=["row", "blocks"])


def block_classifier(spark: SparkSession) -> list:
    """The rules that mark article text, learned from LABELLED_BLOCKS."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in LABELLED_BLOCKS],
                                  ", ".join(f"{name} double" for name in [*FEATURES, "label"])).coalesce(1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    tree = DecisionTreeClassifier(maxDepth=5, seed=1).fit(rows)
    return [rule for rule, label in paths(tree.toDebugString, FEATURES) if label == 1.0]


def is_article(blocks: Column, at: Column, rules: list) -> Column:
    """Whether the block at position ``at`` (from 0) is article text."""
    def value(name: str) -> Column:
        name, _, side = name.partition("_")
        block = F.get(blocks, at + {"": 0, "before": -1, "after": 1}[side])
        return F.coalesce(block[name].cast("double"), F.lit(0.0))

    return reduce(lambda a, b: a | b, [condition(rule, value) for rule in rules])


def main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the article text, one line per block.

    A null or empty page, or one without article text, gives an empty text.  A column named
    ``text`` is replaced; all others stay.
    """
    rules = block_classifier(pages.sparkSession)
    kept = [name for name in pages.columns if name != "text"]
    rows = pages.select(F.struct(*[name for name in kept if name != source]).alias("row"), F.col(source).alias("html"))
    row_type = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_blocks, f"row {row_type}, blocks {BLOCK_TYPE}")
    article = F.filter("blocks", lambda block, at: is_article(F.col("blocks"), at, rules))
    return found.select("row.*", F.array_join(F.transform(article, lambda block: block["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
