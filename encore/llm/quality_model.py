"""Text quality as an ordered grade: a cumulative-link regression on hashed text.

One set of weights scores a text, and ordered thresholds on that score separate the grades.  The model gives
each text its expected grade and the probability of reaching a wanted grade, by which texts are selected.

Most features are shares of a text, in which a few rare words drown.  So words that tell one grade from the higher
ones by themselves, such as insults, also count by their mean weight, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm import words as w
from encore.llm.tables import sized, staged

# Texts that a fit reads at most; they are drawn by a hash of their id.
RATED_TEXTS = 8_000
WORD_BITS, PART_BITS = 18, 16
SIZE = (1 << WORD_BITS) + (1 << PART_BITS)
# Bytes of text that a task rates at once; each takes about 40 bytes meanwhile.
RATED_BYTES = 1 << 22
STEPS, BATCH, RATE = 600, 128, 0.1
# A telling word is in this many rated texts, and this many standard deviations off its expected number in a grade.
TELLING_TEXTS, TELLING_DEVIATIONS = 20, 10
# What the telling words of a text count together, where its shares add up to 1.
TELLING_VALUE = 2


class GradeModel(NamedTuple):
    """``weights`` of the hashed words, the hashed character triples and the ``telling`` words; ascending ``thresholds``."""

    weights: np.ndarray
    thresholds: np.ndarray
    telling: np.ndarray


def fit(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        grade_column: str = "grade", limit: int = RATED_TEXTS, seed: int = 7) -> GradeModel:
    """A model of the integer grades 0, 1, ... of ``ratings`` from the texts with the same id.

    It learns from about ``limit`` rated texts, whatever the size of the tables.  Null ids, texts and grades
    and texts without words are left out.  Without any rating, every text gets grade 0.
    """
    rated = ratings.select(F.col(id_column).alias("key"), F.col(grade_column).cast("int").alias("grade")).dropna()
    count = rated.count()
    if count > limit:
        rated = rated.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) < int((1 << 40) * limit / count))
    texts = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")).where("text is not null")
    rated = staged(texts.join(sized(staged(rated, "ratings")), "key").select("key", "grade", "text"), "rated")
    # Only frequent words and, after that, the finished features reach the driver, each of them once.
    counts = rated.mapInArrow(_term_counts, "term long, grade int, n long").groupBy("term", "grade").agg(F.sum("n").alias("n"))
    frequent = counts.groupBy("term").agg(F.sum("n").alias("texts"), F.collect_list(F.struct("grade", "n")).alias("grades"))
    telling = _telling(frequent.where((F.col("texts") >= TELLING_TEXTS) | F.col("term").isNull()).select("term", F.inline("grades")).toArrow())
    table = rated.mapInArrow(lambda rows: _collected(rows, telling), "key string, grade int, slots array<int>, shares array<float>").toArrow()
    if not len(table):
        return GradeModel(np.zeros(SIZE, np.float32), np.zeros(0), np.zeros(0, w.U64))
    order = pa.compute.sort_indices(table, [("key", "ascending"), ("grade", "ascending")]).to_numpy()
    grades = table.column("grade").to_numpy()[order]
    counts = pa.compute.list_value_length(table.column("slots")).to_numpy().astype(np.int64)
    first = np.cumsum(counts) - counts
    slots, shares = (np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks]) for name in ("slots", "shares"))
    del table
    weights, thresholds = _fitted(slots, shares, first[order], counts[order], grades, seed, SIZE + len(telling))
    return GradeModel(weights, thresholds, telling)


def graded(docs: DataFrame, model: GradeModel, wanted: int, text_column: str = "text",
           name: str = "rating") -> DataFrame:
    """``docs`` with a struct ``name``: ``expected`` (the mean grade) and ``tail`` (probability of ``wanted`` or more).

    A null text or one without words has nothing to grade: both are 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double,tail:double>")
    def rate(texts: pa.Array) -> pa.Array:
        parts = [_rated(b.column("text"), sent.value, wanted)
                 for b in w.chunks(iter([pa.record_batch({"text": texts})]), "text", RATED_BYTES)]
        expected, tail = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(tail)], ["expected", "tail"])

    return docs.withColumn(name, rate(F.col(text_column)))


def grade_of(quality: Column, toxic: Column) -> Column:
    """Grades from two flags: 0 for poor text, 1 for good text that is toxic, 2 for good and harmless text."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality.isNotNull(), 2)


def _pooled(texts: pa.Array) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """The words of each text, and the slots and bounds of its character triples."""
    data, offsets = w.utf8(texts)
    codes = data.astype(np.uint32)
    codes[:-2] = (codes[:-2] * 257 + codes[1:-1]) * 257 + codes[2:]
    return w.words(texts), (codes * np.uint32(2654435761)) >> np.uint32(32 - PART_BITS), offsets


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each grade every word occurs; the null word stands for all texts that have words."""
    for batch in w.chunks(batches, "text"):
        usable = w.words(batch.column("text")).counts() > 0
        found = w.distinct(w.words(batch.column("text"), w.SIGNS))
        grades = batch.column("grade").to_numpy()
        own = np.repeat(grades, found.counts())
        for grade in np.unique(grades[usable]):
            terms, n = np.unique(found.hashes[(own == grade) & np.repeat(usable, found.counts())], return_counts=True)
            yield pa.record_batch({
                "term": pa.concat_arrays([pa.array(w.signed(terms)), pa.nulls(1, pa.int64())]),
                "grade": np.full(len(terms) + 1, grade, np.int32), "n": np.append(n, np.sum(grades[usable] == grade))})


def _telling(counts: pa.Table) -> np.ndarray:
    """The sorted words that occur in one grade far more or less often than in the higher ones."""
    texts = counts.filter(pa.compute.is_null(counts.column("term")))
    counts = counts.filter(pa.compute.is_valid(counts.column("term")))
    words, place = np.unique(counts.column("term").to_numpy().view(w.U64), return_inverse=True)
    (grades, n), (grade_of_texts, n_texts) = ((t.column("grade").to_numpy(), t.column("n").to_numpy()) for t in (counts, texts))
    picked = np.zeros(len(words), bool)
    for grade in range(int(grade_of_texts.max(initial=0))):
        above = n_texts[grade_of_texts >= grade].sum()
        share = n_texts[grade_of_texts == grade].sum() / above if above else 0.0
        among = np.bincount(place, n * (grades >= grade), len(words))
        off = np.abs(np.bincount(place, n * (grades == grade), len(words)) - among * share)
        picked |= (among >= TELLING_TEXTS) & (off > TELLING_DEVIATIONS * np.sqrt(among * share * (1 - share)))
    return words[picked]


def _places(terms: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term stands among the telling words, and whether it does."""
    if not len(telling):
        return np.zeros(len(terms), np.int64), np.zeros(len(terms), bool)
    at = np.minimum(np.searchsorted(telling, terms), len(telling) - 1)
    return at, telling[at] == terms


def _told(texts: pa.Array, model: GradeModel) -> np.ndarray:
    """The mean weight of each text's telling words, every word once, times what such words count."""
    found = w.words(texts, w.SIGNS)
    at, held = _places(found.hashes, model.telling)
    rows = np.repeat(np.arange(len(texts)), found.counts())[held]
    once = np.unique(rows * max(len(model.telling), 1) + at[held])
    rows, at = np.divmod(once, max(len(model.telling), 1))
    return np.bincount(rows, model.weights[SIZE + at], len(texts)) * TELLING_VALUE / np.maximum(np.bincount(rows, minlength=len(texts)), 1)


def _collected(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's slots with their share among its words or its character triples, and those of its telling words."""
    for batch in w.chunks(batches, "text"):
        found, parts, offsets = _pooled(batch.column("text"))
        words = w.words(batch.column("text"), w.SIGNS)
        slots, shares, rows = [], [], []
        for i in range(batch.num_rows):
            own = (found.hashes[found.first[i]:found.first[i + 1]] >> w.U64(64 - WORD_BITS)).astype(np.int64)
            if not own.size:
                continue
            a, n = np.unique(own, return_counts=True)
            b, m = np.unique(parts[offsets[i]:max(offsets[i] + 1, offsets[i + 1] - 2)], return_counts=True)
            at, held = _places(np.unique(words.hashes[words.first[i]:words.first[i + 1]]), telling)
            told = at[held] + SIZE
            slots.append(np.concatenate((a, b + (1 << WORD_BITS), told)).astype(np.int32))
            shares.append(np.concatenate((n / n.sum(), m / m.sum(), np.full(len(told), TELLING_VALUE / max(len(told), 1)))).astype(np.float32))
            rows.append(i)
        if rows:
            ends = np.concatenate(([0], np.cumsum([len(s) for s in slots]))).astype(np.int32)
            picked = batch.take(pa.array(rows))
            yield pa.record_batch({
                "key": picked.column("key").cast(pa.string()), "grade": picked.column("grade"),
                "slots": pa.ListArray.from_arrays(ends, np.concatenate(slots)),
                "shares": pa.ListArray.from_arrays(ends, np.concatenate(shares))})


def _fitted(slots: np.ndarray, shares: np.ndarray, first: np.ndarray, lengths: np.ndarray, grades: np.ndarray, seed: int,
            size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by likelihood ascent with per-weight step sizes over small batches of texts.

    Text i has the ``lengths[i]`` slots from ``first[i]``.
    """
    top = int(grades.max())
    order = np.random.default_rng(seed)
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    start = np.array([np.clip(np.mean(grades <= k), 0.01, 0.99) for k in range(top)])
    thresholds, moved = np.log(start / (1 - start)), np.full(top, 1e-2)
    for _ in range(STEPS if top else 0):
        rows = order.integers(0, len(grades), BATCH)
        counts = lengths[rows]
        at = np.repeat(first[rows], counts) + w.ramp(counts)
        own, values = slots[at], shares[at]
        scores = np.add.reduceat(weights[own] * values, np.cumsum(counts) - counts)
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -40, 40)))
        edges = np.hstack((np.zeros((BATCH, 1)), below, np.ones((BATCH, 1))))
        y, each = grades[rows], np.arange(BATCH)
        low, high = edges[each, y], edges[each, y + 1]
        slope = low + high - 1
        gradient = np.bincount(own, np.repeat(slope, counts) * values, size) / BATCH
        seen += gradient ** 2
        weights += RATE * 5 * gradient / np.sqrt(seen)
        share = np.maximum(high - low, 1e-9)
        shift = np.zeros(top + 2)
        np.add.at(shift, y + 1, high * (1 - high) / share)
        np.add.at(shift, y, -low * (1 - low) / share)
        moved += (shift[1:-1] / BATCH) ** 2
        thresholds = np.maximum.accumulate(thresholds + RATE * shift[1:-1] / BATCH / np.sqrt(moved))
    return weights.astype(np.float32), thresholds


def _rated(texts: pa.Array, model: GradeModel, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    told = _told(texts, model)
    found, parts, offsets = _pooled(texts)
    counts, lengths = found.counts(), np.maximum(np.diff(offsets) - 2, 1)

    def mean(values, start, n):
        sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        return (sums[np.minimum(start + n, len(values))] - sums[start]) / np.maximum(n, 1)

    scores = mean(model.weights[(found.hashes >> w.U64(64 - WORD_BITS)).astype(np.int64)], found.first[:-1], counts)
    scores += mean(model.weights[parts.astype(np.int64) + (1 << WORD_BITS)], offsets[:-1], lengths) + told
    above = 1 / (1 + np.exp(np.clip(model.thresholds - scores[:, None], -700, 700)))
    above[counts == 0] = 0
    tail = above[:, wanted - 1] if 0 < wanted <= above.shape[1] else np.where(counts > 0, float(wanted <= 0), 0.0)
    return above.sum(axis=1), tail
