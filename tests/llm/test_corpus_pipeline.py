"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import distinct_texts


def text(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    near = text(1) + " other"
    rows = [(None, text(2)), (None, text(3)), (None, text(4)), (None, text(4)), (7, text(5)), (7, text(6)), (7, text(6)),
            (3, text(1)), (9, near), (9, text(8, 20)), (None, near), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, text(2)), (None, text(3)), (None, text(4)), (7, text(5)), (7, text(6)), (3, text(1)), (9, text(8, 20)), (4, None), (4, "")]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))
