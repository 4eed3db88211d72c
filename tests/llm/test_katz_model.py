"""The language model: counts against plain Python, probabilities that add up to one, and better held-out scores."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

import numpy as np
import pyarrow as pa

from encore.llm import katz_model as k
from encore.llm.katz_model import fitted, scored
from .conftest import words_of


def test_base_scores_and_held_out_gain(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 7 == 2
    rows = scored(docs, held).collect()
    texts = {r.doc_id: [*words_of(r.text), None] for r in docs.collect()}
    counts = Counter(t for i, text in texts.items() if i % 7 != 2 for t in text)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 7 == 2, len(own), sum(t in counts for t in own), total)
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert math.isclose(r.base_score, want, rel_tol=1e-6)
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_probabilities_add_up_to_one_and_odd_texts(spark):
    train = ["a b a b a b c", "a b c", "b c a b", "", None, "a b " * 2000] + ["c a"] * 3
    rows = [(i, t, False, 1) for i, t in enumerate(train)] + [(None, "a", True, 3), (1, "x" * 9000, True, 2), (1, "A", True, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean, key int")
    out = scored(df, F.col("held")).collect()
    assert len(out) == len(rows) and all(-50_000 < r.score < 0 for r in out)

    parts, tokens, unknown = fitted(df.where("not held").select("text"))
    parts = {r.key: r for r in parts.collect()}
    hashes, first = k._with_ends(pa.array(train))
    words = np.unique(hashes)
    signed = lambda keys: keys.view(np.int64).tolist()
    part = lambda key, name: getattr(parts[key], name) if key in parts else 0.0
    own = lambda key: part(key, "part") - part(key, "backoff")
    assert tokens == len(hashes) and {p.n for p in parts.values()} > {1}
    # All words after every word, and after every pair that occurs.
    contexts = {(a, b) for i, j in zip(first[:-1], first[1:]) for a, b in zip([k.END, *hashes[i:j - 2]], hashes[i:j - 1])}
    for a, b in [(None, b) for b in words] + sorted(contexts):
        pairs = k._joined(np.full(len(words), b), words, 2)
        left = part(signed(np.array([b]))[0], "backoff")
        triples = pairs
        if a is not None:
            context = k._joined(np.array([a]), np.array([b]), 2)
            left += part(signed(context)[0], "backoff")
            triples = k._joined(np.repeat(context, len(words)), pairs, 3)
        after = sum(10 ** (unknown + left + own(x) + own(y) + (own(z) if a is not None else 0.0))
                    for x, y, z in zip(signed(words), signed(pairs), signed(triples)))
        assert math.isclose(after + 10 ** (unknown + left), 1, rel_tol=1e-5)

    assert scored(df.limit(0), F.col("held")).collect() == []
    assert len(scored(df.where("held"), F.col("held")).collect()) == 3


def test_rare_words_count_the_same_without_the_cache(spark, monkeypatch):
    rows = [(i, f"a b rare{i} next{i} c") for i in range(50)] * 2 + [(99, "rare1 next1"), (98, "rare1 next2")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    scores = lambda: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scored(df, F.col("doc_id") > 90).collect()}
    cached = scores()
    assert cached[99][1] == cached[98][1] and cached[99][2] > cached[98][2] + 0.5
    monkeypatch.setattr(k, "CACHED", 4)
    assert scores() == cached
