"""Repeated passages: the windows against a plain search over all passages, and passages planted in made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from encore.llm import passage_dedup as p
from encore.llm import words as w


def text(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_windows_hold_every_passage_once():
    texts = [" ".join(text(k, n)) for k, n in enumerate([3, 30, 47, 90])] + ["a b c " * 20]
    batch = pa.record_batch({"id": list(range(5)), "text": texts})
    shingles, first = w.windows(w.words(batch.column("text")), 5)
    seen = 0
    for h, found in enumerate(p._windows(iter([batch]), 5, 20)):
        values = w.mix(shingles ^ w.U64(h * 0x2545F491 + 1))
        rows = list(zip(*[found.column(c).to_pylist() for c in ("id", "l", "c", "r")]))
        for i in range(5):
            own = values[first[i]:first[i + 1]]
            for a in range(len(own)):
                for b in range(a + 15, len(own)):
                    holding = [c for j, l, c, r in rows if j == i and l <= a <= c <= b <= r]
                    assert holding == [a + int(np.argmin(own[a:b + 1]))]
                    seen += 1
    assert seen


def test_planted_passages(spark):
    passage, near = text(1, 80), text(2, 100)
    changed = [*near[:50], "other", *near[51:]]
    texts = {1: text(10, 200) + passage + text(11, 50), 2: passage, 3: text(12, 30) + passage + text(13, 400),
             4: near + text(14, 60), 5: text(15, 10) + changed, 6: text(16, 500), 7: passage[:40] + text(17, 100),
             8: [], 9: text(18, 3)}
    rows = [(i, " ".join(t), 0, "k") for i, t in texts.items()] + [(None, " ".join(passage), 0, "k"), (20, None, 0, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, l int, b string")
    found = {(r.doc_id, r.first_doc_id, r.start, r.length) for r in p.repeated_passages(df).collect()}
    assert found == {(2, 1, 0, 80), (3, 1, 30, 80), (5, 4, 10, 100)}
    assert p.repeated_passages(df.limit(0)).collect() == []
    assert {r.doc_id for r in p.repeated_passages(df.unionByName(df)).collect()} == {2, 3, 5}


def test_passages_behind_edited_variants_and_common_lines(spark):
    # Made-up texts: earlier ones hold edited variants of a passage, or some of its lines, but not all of it.
    rows, pick = [], random.Random(5)
    for k in range(60):
        lines = [text(1000 * k + j, 10) for j in range(6)]
        passage = sum(lines, [])
        for v in range(12):
            edited = [word if pick.random() > 0.12 else "edited" + str(pick.random()) for word in passage]
            some = sum((line + text(pick.randrange(10**9), 30) for line in pick.sample(lines, 3)), [])
            rows.append((1000 * k + v, edited if k % 2 else some))
        rows += [(1000 * k + 500 + i, text(pick.randrange(10**9), 40) + passage + text(pick.randrange(10**9), 40)) for i in range(2)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = {r.doc_id for r in p.repeated_passages(df).collect() if r.start <= 40 and r.start + r.length >= 100}
    assert {1000 * k + 501 for k in range(60)} <= found


def test_near_copies_behind_edited_variants(spark):
    # Made-up texts: six edited variants of a passage each, then two copies that differ from each other in two words only.
    rows, pick = [], random.Random(7)
    for k in range(60):
        passage = text(k, 100)
        for v in range(6):
            edited = [word if pick.random() > 0.12 else "edited" + str(pick.random()) for word in passage]
            rows.append((100 * k + v, text(pick.randrange(10**9), 30) + edited))
        changed = [*passage[:33], "other", *passage[34:66], "words", *passage[67:]]
        rows += [(100 * k + 50 + i, text(pick.randrange(10**9), 40) + t + text(pick.randrange(10**9), 40)) for i, t in enumerate((passage, changed))]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id) for r in p.repeated_passages(df).collect() if r.start <= 40 and r.start + r.length >= 140}
    assert {(100 * k + 51, 100 * k + 50) for k in range(60)} <= found
