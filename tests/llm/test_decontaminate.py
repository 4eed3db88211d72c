"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re

from encore.llm import decontaminate
from encore.llm.decontaminate import clean, matches
from .conftest import lower

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, items, size=10):
    windows = {}
    for item, text in items:
        found = WORDS.findall(lower(text or ""))
        for k in range(max(1, len(found) - size + 1) if found else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(item)
    lengths = {len(k) for k in windows}
    out = []
    for doc, text in docs:
        found, hit, seen = WORDS.findall(lower(text or "")), set(), set()
        for n in lengths:
            for k in range(len(found) - n + 1):
                if own := windows.get(tuple(found[k:k + n])):
                    hit.update(range(k, k + n))
                    seen |= own
        out.append((doc, len(found), len(hit), sorted(map(str, seen))))
    return sorted(out, key=str)


def result(df):
    return sorted(((r[0], r.n_words, r.n_hit, sorted({str(m["item"]) for m in r.matches})) for r in df.collect()), key=str)


def test_documents_match_a_plain_search(spark, documents, corpus_dir):
    items = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    docs = documents.select("doc_id", "text")
    want = plain(docs.collect(), items.collect())
    assert result(matches(documents, items)) == want
    kept = clean(documents, items)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {w[0] for w in want if not w[2]}


def test_odd_texts_and_blocks(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    items = [(1, passage), (2, "short one"), (3, None), (4, " - "), (5, "W3, w4! w5 w6 w7 w8 w9 w10 w11 w12"), (2, "é"), (6, "a a a a a a a a a a a a a a")]
    docs = [(1, passage.upper()), (2, "x " + passage[4:50] + " short-one"), (None, None), (3, ""), (3, "éé é e"),
            (4, "a " * 4000), (5, "w1 w2 w3 w4 w5 w6 w7 w8 w9 x w10 w11"), (1, "y" * 100_000), (6, "short"), (7, "one short\tONE")]
    items_df = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([(*d, "k", 0) for d in docs], "doc_id long, text string, item string, n_words int")
    want = plain(docs, items)
    assert result(matches(df, items_df)) == want
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 5)
    assert result(matches(df, items_df)) == want
    assert clean(df, items_df).count() == sum(not row[2] for row in want)
    assert result(matches(df, items_df.limit(0))) == plain(docs, [])
    assert matches(df.limit(0), items_df).collect() == []
