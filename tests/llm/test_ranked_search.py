"""Ranked search compared with scoring every text for every query."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from encore.llm import ranked_search
from encore.llm.queries import benchmark_neighbours
from tests.llm.conftest import lower

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(lower(text or ""))


def best(docs, queries, k):
    """Ranks by the formula, one text after the other."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n, l = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        hits = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // l if l else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                hits.append((-score, i is None, i or 0, i))
        out += [(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(hits)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k=10):
    texts = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index = ranked_search.indexed(texts)
    rows = ranked_search.ranked(index, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert rows.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_sample_documents_rank_as_by_the_formula(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 300)
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted((tuple(r) for r in benchmark_neighbours(spark, corpus_dir).collect()), key=str) == best(docs, queries, 10)


def test_odd_rows(spark):
    """Texts made up for the test: nulls, no terms, ties, repeated rows and ids, letters outside ASCII, a long text."""
    docs = [(1, "Éa b b"), (2, None), (3, ""), (4, "--- !"), (5, "x y"), (6, "x y"), (6, "x y"), (None, "x y"), (None, "b"),
            (9, "x " * 100_000 + "rare"), (10, "ÉA é"), (7, "X-Y")]
    queries = [(1, "x y"), (1, "x y"), (2, None), (3, ""), (None, "b éa"), (5, "Éa rare absent"), (6, "absent")]
    assert found(spark, docs, queries, 4) == best(docs, queries, 4)
    assert found(spark, docs, queries, 1) == best(docs, queries, 1)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, " ")], [(1, "a")])])
def test_empty_tables(spark, docs, queries):
    assert found(spark, docs, queries) == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from("aaaabbbcdefgh"), max_size=60).map(" ".join), min_size=1, max_size=400),
       st.sets(st.sampled_from("abcdefgh"), min_size=1), st.integers(1, 5), st.integers(1, 3))
def test_skipped_blocks_hold_no_better_text(texts, query, k, block):
    """Small blocks, so that most lists have several."""
    before, ranked_search.BLOCK = ranked_search.BLOCK, block
    try:
        import pyarrow as pa
        shard = ranked_search.shard_of(pa.array(texts))
        if not len(shard.terms):
            return
        df = defaultdict(int, zip(shard.terms.tolist(), shard.found.tolist()))
        n, l = int(np.count_nonzero(shard.lengths)), int(shard.lengths.sum())
        scorer = ranked_search.Scorer(shard, n, l)
        hashes = ranked_search.w.signed(ranked_search.w.words(pa.array([" ".join(sorted(query))])).hashes)
        at, places = ranked_search._lookup(shard.terms, hashes)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df[int(h)] + 1))) for h in hashes[at]], np.int64)
        rows, scores = scorer.top(places, weights, k, 1)
        want = best(list(enumerate(texts)), [(0, " ".join(query))], k)
        assert sorted(((0, r, i, s) for r, (i, s) in enumerate(zip(rows.tolist(), scores.tolist()), 1)), key=str) == want
    finally:
        ranked_search.BLOCK = before
