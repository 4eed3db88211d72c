"""Main text of made-up web pages, and of the sample pages, whose text lies in their article element."""

from __future__ import annotations

import html
import re

from encore.llm.main_text import blocks_of, with_main_text
from encore.llm.queries import page_texts

WORDS = "one two three four five six seven eight nine ten".split()


def filler(n):
    return " ".join(WORDS[i % 10] for i in range(n))


def texts(spark, pages, **options):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    return [r.main_text for r in with_main_text(rows, **options).orderBy("page_id").collect()]


def test_sample_pages_give_their_article(spark, corpus_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{corpus_dir}/pages.parquet").collect()}
    found = page_texts(spark, corpus_dir).collect()
    assert {r.page_id for r in found} == set(pages) and len(found) == len(pages)
    for r in found:
        article = pages[r.page_id].html.partition("<article>")[2].partition("</article>")[0]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>?", "", p)).split()) for p in re.split(r"</?(?:p|h1)>|<br>", article)]
        assert r.text == "\n".join(p for p in parts if p)
        assert (r.url, r.n_chars) == (pages[r.page_id].url, len(r.text))


def test_furniture_goes(spark):
    article = f"<header><h1>Title</h1></header><p>{filler(40)}<p>Short.<p>See <a href='x'>this page</a>."
    rest = (f"<header>{filler(12)}</header><nav><a href=/>Home</a></nav><div id='cookieNotice'>{filler(30)}</div>{{}}"
            f"<aside>{filler(50)}</aside><form><label>Name</label><input><button>Send</button></form>"
            f"<div class=\"comments\"><p>{filler(60)}<article>{filler(40)}</article></div><footer>{filler(9)}</footer>")
    main = f"Title\n{filler(40)}\nShort.\nSee this page."
    with_ad = article.replace("<p>Short.", f"<div class='post-ad'>{filler(20)}</div><p>Short.")
    assert texts(spark, [rest.format(f"<article>{article}</article>"), rest.format(f"<main>{with_ad}</main>")]) == [main, main]


def test_pages_without_an_article_element(spark):
    menu = "".join(f"<li><a href='/{i}'>Page {i}</a>" for i in range(8))
    page = f"<ul>{menu}</ul><div><h2>A title of six words here</h2><p>{filler(50)}</p><p>{filler(80)}</p></div><ul>{menu}</ul>"
    assert texts(spark, [page, filler(30)]) == [f"A title of six words here\n{filler(50)}\n{filler(80)}", filler(30)]


def test_odd_pages(spark):
    wrap = "<article>{}</article>".format
    pages = [None, "", "  ", "<p></p>", wrap("a&amp;b &lt;c&gt; &eacute;&#33;&nbsp; d\t\n e"), wrap("x<b>y</b>z<br>w <!-- <p> no --> 1 < 2"),
             wrap('<script>var t = "</p><b>";</script>k<style>p{}</style>'), "<article>cut &quot;off&quot; <a href=\"x", "<article>un<scr",
             wrap('<img alt="a > b">seen<p title=\'"\'>too'), "<script>never closed", "</div></p>" + wrap("after stray ends"),
             wrap("<div>" * 3000 + "deep" + "</i></div>" * 3000), wrap(filler(300_000))]
    assert texts(spark, pages) == ["", "", "", "", "a&b <c> é! d e", "xyz w 1 < 2", "k", 'cut "off"', "un", "seen\ntoo", "",
                                   "after stray ends", "deep", filler(300_000)]


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(None, "<p>a b", "x", "y")], "row string, html string, blocks string, `a.b` string")
    done = with_main_text(rows, name="text")
    assert done.columns == ["row", "html", "blocks", "a.b", "text"]
    assert tuple(done.first()) == (None, "<p>a b", "x", "y", "a b")
    assert with_main_text(rows.limit(0)).count() == 0


def test_blocks_measure_links():
    found = list(blocks_of("<nav><a href=x>To a</a> page</nav><p>Some <a>text"))
    assert [(b.text, b.words, round(b.links, 2), b.apart) for b in found] == [("To a page", 3, 0.67, 1), ("Some text", 2, 0.5, 0)]
