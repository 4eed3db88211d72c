"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

from encore.llm.components import components
from encore.llm.jaccard_join import similar_texts
from .conftest import words_of


def all_pairs(rows):
    sets = {}
    for i, text in rows:
        found = words_of(text)
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def result(df):
    rows = df.collect()
    found = {r[0]: (r[1], r[2]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_documents_match_all_pairs(documents):
    want = all_pairs([(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()])
    assert result(similar_texts(documents)) == want


def test_odd_texts(spark):
    base = [f"word{i}" for i in range(60)]
    chain = [" ".join(base[k:] + [f"more{j}" for j in range(k)]) for k in range(0, 30, 3)]
    texts = [None, "", " \n ", "a b", "A  B", "a b c", "x" * 5000, "same words " * 3000, "same words " * 2999, *chain]
    rows = [(i, t, 1, "k") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long, shingle string")
    assert result(similar_texts(df)) == all_pairs([r[:2] for r in rows])
    assert similar_texts(df.limit(0)).collect() == []
    twice = result(similar_texts(df.unionByName(df)))
    assert twice == all_pairs([r[:2] for r in rows])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 150)}}
