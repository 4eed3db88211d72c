"""Whitened embeddings compared with numpy on small tables, most of them made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from encore.llm import whitening
from encore.llm.queries import whitened_embeddings
from encore.llm.whitening import whitened


def expected(vectors):
    """Scaled vectors, projections up to their sign, variance shares and deviations."""
    x = np.array([[math.floor(256 * float(c)) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    cov = (fit - mean).T @ (fit - mean) / n
    e, v = np.linalg.eigh(cov)
    e, v = e[::-1][:4], v[:, ::-1][:, :4]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for row in x]
    return n, (x - mean) @ v / np.sqrt(e), e / np.trace(cov), deviation


def test_sample_embeddings(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 640)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rows = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").collect()
    n, values, explained, deviation = expected([r.embedding for r in rows])
    found = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, corpus_dir).collect()}
    assert len(found) == 4 * len(rows)
    signs = np.sign([found[rows[0].vec_id, c].whitened / values[0, c - 1] for c in range(1, 5)])
    for i, r in enumerate(rows):
        for c in range(1, 5):
            got = found[r.vec_id, c]
            assert (got.n, got.deviation) == (n, deviation[i])
            assert got.whitened == pytest.approx(values[i, c - 1] * signs[c - 1], abs=1e-8)
            assert got.explained == pytest.approx(explained[c - 1], rel=1e-9) and got.identity_error < 1e-9


def test_unusable_vectors_go_and_copies_count_once(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(40, 6)).tolist()
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1e300] + [0.0] * 5]
    vectors = good + [good[0]] * 30 + odd
    rows = spark.createDataFrame([(None if i % 3 else i, v, "x", "y") for i, v in enumerate(vectors)],
                                 "at int, embedding array<double>, row string, white string").repartition(5)
    found = whitened(rows).collect()
    n, values, *_ = expected(good)
    assert len(found) == 70 and {r.white.n for r in found} == {40} and {(r.row, len(r)) for r in found} == {("x", 4)}
    copies = [r.white["values"] for r in found if r.embedding == good[0]]
    assert len(copies) == 31 and all(np.allclose(np.abs(c), np.abs(values[0])) for c in copies)


@pytest.mark.parametrize("vectors, n, known", [([], 0, []), ([None, []], 0, []), ([[1.0, 2.0]], 1, [False, False]),
                                               ([[1.0, 2.0], [2.0, 2.0], [1.0, 2.0]], 2, [True, False])])
def test_too_few_directions(spark, vectors, n, known):
    found = whitened(spark.createDataFrame([(v,) for v in vectors], "embedding array<float>")).collect()
    assert all(r.white.n == n and [v is not None for v in r.white["values"]] == known for r in found)
    assert len(found) == len([v for v in vectors if v])
