"""The main text of web pages: flat text blocks, told from the page's furniture by a decision tree.

A page is cut into blocks at its block-level tags.  Each block has its number of words and the share of them in
links, and so do its neighbours.  Two more features come from the markup: whether the block lies in a part that
its tag, class or id names as furniture, and whether it lies in an article.  The tree learns from a small
labelled table of such blocks and becomes one column expression, so pages are read once and nothing is shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Tags that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# Elements whose content is no text of the page.
UNREAD = set("script style title template noscript iframe textarea object svg math audio video canvas select".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next one of their kind begins.
OPEN_ENDED = set("li dt dd tr td th option p".split())
FURNITURE_TAGS = set("nav footer aside form menu button dialog fieldset".split())
FURNITURE_NAMES = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
                      "navigation breadcrumb breadcrumbs header masthead footer comment comments reply replies discussion cookie cookies "
                      "consent gdpr notice notices alert popup modal newsletter subscribe subscription signup login share sharing social "
                      "related recommended widget toolbar pager pagination copyright disclaimer".split())
ARTICLE_TAGS = {"article", "main"}

ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+"""
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(" + ATTRIBUTES + r")(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
WORD_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ("words_before", "words", "words_after", "links_before", "links", "links_after", "apart", "in_article", "has_article")
BLOCKS = "array<struct<text: string, words: double, links: double, apart: double, in_article: double, has_article: double>>"


class Block(NamedTuple):
    """``links`` is the share of words in links; ``apart`` and ``in_article`` are 0 or 1."""

    text: str
    words: int
    links: float
    apart: int
    in_article: int


class Example(NamedTuple):
    """A labelled block: ``main`` is 1 for main text."""

    words: int
    links: float
    apart: int
    in_article: int
    main: int


SIZES = [(words, links) for words in (1, 4, 12, 40, 150) for links in (0, .2, 1)]
# Blocks of typical pages, in page order.
EXAMPLES = [
    # In and around an article, its blocks are main text whatever their size, those apart from it and outside are not.
    [Example(*size, apart, in_article, int(in_article and not apart)) for size in SIZES for apart, in_article in ((0, 1), (1, 0), (0, 0), (1, 1))],
    [Example(*size, apart, in_article, int(in_article and not apart)) for apart, in_article in ((1, 0), (0, 0), (0, 1), (1, 1)) for size in SIZES],
    # Without an article element, parts that are named as furniture still are.
    [Example(*size, 1, 0, 0) for size in SIZES] + [Example(7, 0, 0, 0, 1), Example(40, 0, 0, 0, 1), Example(95, .1, 0, 0, 1)],
    # Without any names, links and lone short lines give the furniture away.
    [Example(1, 1, 0, 0, 0), Example(2, 1, 0, 0, 0), Example(1, 1, 0, 0, 0), Example(8, 0, 0, 0, 1), Example(35, 0, 0, 0, 1),
     Example(70, .1, 0, 0, 1), Example(3, 0, 0, 0, 1), Example(28, 0, 0, 0, 1), Example(4, .75, 0, 0, 0), Example(3, 1, 0, 0, 0)],
    [Example(3, .67, 0, 0, 0), Example(4, 1, 0, 0, 0), Example(6, 1, 0, 0, 0), Example(5, .8, 0, 0, 0), Example(2, 0, 0, 0, 0),
     Example(4, 1, 0, 0, 0), Example(5, 0, 0, 0, 0), Example(3, 1, 0, 0, 0)],
    [Example(2, 0, 0, 0, 0), Example(3, 1, 0, 0, 0), Example(10, 0, 0, 0, 1), Example(150, 0, 0, 0, 1), Example(22, 0, 0, 0, 1),
     Example(18, .9, 0, 0, 0), Example(16, .85, 0, 0, 0), Example(5, 0, 0, 0, 0)],
    [Example(1, 1, 0, 0, 0), Example(2, 1, 0, 0, 0), Example(5, 0, 0, 0, 1), Example(30, 0, 0, 0, 1), Example(4, 0, 0, 0, 1), Example(45, .2, 0, 0, 1),
     Example(2, 1, 0, 0, 0), Example(1, 1, 0, 0, 0), Example(2, 0, 0, 0, 0)],
    [Example(3, 1, 0, 0, 0), Example(80, .2, 0, 0, 1), Example(2, 1, 0, 0, 0), Example(20, 0, 0, 0, 1), Example(1, 1, 0, 0, 0)],
    # Nothing but text.
    *[[Example(n, 0, 0, 0, 1)] for n in (1, 3, 12, 30, 200)], [Example(6, 0, 0, 0, 1), Example(30, 0, 0, 0, 1), Example(14, .1, 0, 0, 1)],
]


def with_main_text(pages: DataFrame, html_column: str = "html", name: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each in the string column ``name``, which replaces one of that name.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined in page
    order by a line break.  A null or empty page, and one without main text, has an empty text.  Pages that end
    early keep what they have; an unfinished tag is markup.
    """
    main = tree_expression(fitted(pages.sparkSession))
    cut = pages.select(F.struct("*").alias("row"), F.arrow_udf(_blocks, BLOCKS)(F.col(html_column)).alias("blocks"))
    kept = F.filter("blocks", lambda b, i: main(*_features(b, F.get("blocks", i - 1), F.get("blocks", i + 1))))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    done = cut.select("row", text.alias("text"))
    return done.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c != name], F.col("text").alias(name))


def fitted(spark: SparkSession, examples: list[list[Example]] = EXAMPLES):
    """The decision tree that tells main text from furniture, trained on labelled pages."""
    rows = []
    for page in examples:
        has_article = _has_article(page)
        for before, b, after in zip([None, *page], page, [*page[1:], None]):
            words, links = zip(*[(x.words, x.links) if x else (0, 0) for x in (before, b, after)])
            rows.append([float(v) for v in (*words, *links, b.apart, b.in_article, has_article, b.main)])
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.createDataFrame(rows, [*FEATURES, "label"]))
    return DecisionTreeClassifier(maxDepth=8, maxBins=128, seed=1).fit(table)


def _has_article(blocks: list[Block] | list[Example]) -> bool:
    return any(b.in_article and not b.apart for b in blocks)


def tree_expression(model):
    """A fitted binary decision tree as a function from feature columns to a boolean column."""
    def test(node, values: tuple[Column, ...]) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction() == 1)
        split = node.split()
        return F.when(values[split.featureIndex()] <= split.threshold(), test(node.leftChild(), values)).otherwise(test(node.rightChild(), values))

    return lambda *values: test(model._java_obj.rootNode(), values)


def _features(block: Column, before: Column, after: Column) -> list[Column]:
    near = [F.coalesce(b[name], F.lit(0.0)) for name in ("words", "links") for b in (before, block, after)]
    return near + [block["apart"], block["in_article"], block["has_article"]]


def _blocks(pages: pa.Array) -> pa.Array:
    rows = []
    for page in pages:
        found = list(blocks_of(page.as_py() or ""))
        has_article = float(_has_article(found))
        rows.append([{"text": b.text, "words": float(b.words), "links": b.links, "apart": float(b.apart),
                      "in_article": float(b.in_article), "has_article": has_article} for b in found])
    kind = pa.struct([("text", pa.string()), *[(f, pa.float64()) for f in ("words", "links", "apart", "in_article", "has_article")]])
    return pa.array(rows, pa.list_(kind))


def blocks_of(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, without scripts, styles, comments and markup."""
    parts, linked, in_link, at = [], 0, False, 0
    # Open block elements as (tag, apart, in_article), and how many of each tag are among them.
    path, opened = [("", 0, 0)], Counter()

    def block() -> Iterator[Block]:
        nonlocal parts, linked
        words = "".join(parts).split()
        if words:
            yield Block(" ".join(words), len(words), min(linked / len(words), 1.0), *path[-1][1:])
        parts, linked = [], 0

    while at < len(page):
        tag = TAG.search(page, at)
        text = html.unescape(page[at:tag.start() if tag else len(page)])
        parts.append(text)
        linked += len(text.split()) if in_link else 0
        if not tag:
            break
        at, name, closing = tag.end(), (tag[2] or "").lower(), tag[1]
        if name in UNREAD and not closing:
            end = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            yield from block()
            if closing:
                while opened[name]:
                    last = path.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                if path[-1][0] == "p" or path[-1][0] == name and name in OPEN_ENDED:
                    opened[path.pop()[0]] -= 1
                path.append((name, *_place(name, tag[3], *path[-1][1:])))
                opened[name] += 1
    yield from block()


def _place(tag: str, attributes: str, apart: int, in_article: int) -> tuple[int, int]:
    """Whether text in an element is apart from the page's main part, and whether it is in an article."""
    if not apart and tag not in ("html", "body", *ARTICLE_TAGS):
        names = {w.lower() for found in NAMES.findall(attributes) for w in WORD_OF_NAME.findall("".join(found))}
        apart = int(tag in FURNITURE_TAGS or tag == "header" and not in_article or not names.isdisjoint(FURNITURE_NAMES))
    return apart, int(in_article or tag in ARTICLE_TAGS)
