"""A language model of word triples with Katz backoff, counted from a corpus and applied to every text of it.

A triple or pair of words has its Good-Turing discounted count; the probability this sets free goes to all other
words after the same context, in proportion to their probability after the shorter context, down to their own
frequency, so that the probabilities after each context add up to one.

A text's score is then a sum over its words, pairs and triples, each with one fixed part.  Counts and parts of all
of them are tables.  The most frequent ones, a bounded number, are also sent to the tasks, as a cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm import words as w
from encore.llm.key_filter import key_filter, may_hold
from encore.llm.tables import sized, staged

CACHED = 1 << 20
DISCOUNTED = 5
# Bytes of text whose words, pairs and triples a task holds at once.
CHUNK = w.CHUNK_BYTES // 4
END = w.U64(0x0E2D0F7E875A11D3)
# By how many bits the context is turned in the key of a pair and of a triple.
TURNS = {2: 21, 3: 13}


class Cache(NamedTuple):
    """The parts of the most frequent words, pairs and triples by key, and a filter of all keys."""

    keys: np.ndarray
    base: np.ndarray
    part: np.ndarray
    seen: np.ndarray


def scored(docs: DataFrame, held_out: Column, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``held_out`` is false.

    Returns one row per row of ``docs``: ``(id_column, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  Tokens are a text's words, ASCII case ignored, and one end, which also stands before the first
    word.  ``base_score`` takes every token by its own frequency alone, ``n_known`` counts the tokens that the
    training texts have.  A null text is an empty one.  Rows with null or repeated ids have a row each.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"),
                       F.col(text_column).alias("text"))
    parts, tokens, unknown = fitted(rows.where("not held"))
    top = _most_frequent(parts, CACHED).select("key", "base", "part").toArrow()
    keys, base, part = (top.column(c).to_numpy() for c in ("key", "base", "part"))
    order = np.argsort(keys)
    sent = docs.sparkSession.sparkContext.broadcast(Cache(keys[order], base[order], part[order], key_filter(parts, "key")))
    kind = rows.schema["id"].dataType.simpleString()
    events = staged(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        lambda batches: _events(batches, sent.value),
        f"id {kind}, held boolean, row long, size int, key long, n int, known long, base double, score double"), "events")

    rare = events.where("size > 0").select("row", "size", "key").join(parts.select("key", "base", "part"), "key").select(
        "row", (F.col("size") == 1).cast("long").alias("known"), "base", F.col("part").alias("score"))
    texts = events.where("size = 0").select("row", "known", "base", "score", "id", "held", "n")
    out = texts.unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max(F.when(F.col("n").isNotNull(), F.struct("id", "held", "n"))).alias("t"), *[F.sum(c).alias(c) for c in ("known", "base", "score")])
    n = F.col("t.n").cast("long")
    return out.select(F.col("t.id").alias(id_column), F.col("t.held").alias("held_out"), n.alias("n_tokens"),
                      F.col("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                      (F.col("base") + n * unknown).alias("base_score"), (F.col("score") + n * unknown).alias("score"))


def fitted(rows: DataFrame) -> tuple[DataFrame, int, float]:
    """The model of all texts: its parts, the number of tokens, and the log10 frequency of an unknown word.

    The parts are ``(key, n, base, backoff, part)``.  ``base`` is what a word's frequency adds to that of an unknown
    one, ``backoff`` belongs to the words that follow, and ``part`` is all that a word, pair or triple adds to a score.
    """
    counts = rows.mapInArrow(_counts, "size int, context long, shorter long, n long")
    counts = staged(counts.groupBy("size", "context", "shorter").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("size = 1")
    tokens, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*")).first())
    having = {(r["size"], r.n): r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("size", "n").count().collect()}
    total = float(tokens + distinct + 1)
    level = staged(words.select(F.col("shorter").alias("key"), "n", ((F.col("n") + 1) / total).alias("p"),
                                F.log10(F.col("n") + 1).alias("base"), F.log10(F.col("n") + 1).alias("gain")), "words")
    parts = []
    for size in (2, 3):
        kept = [min(1.0, (r + 1) * having.get((size, r + 1), 0) / (r * having[size, r])) if having.get((size, r)) else 1.0
                for r in range(1, DISCOUNTED + 1)]
        # Without any larger count to go by, nothing is taken off.
        share = F.element_at(F.array(*[F.lit(k or 1.0) for k in kept], F.lit(1.0)), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
        side = sized(level.select("key", F.col("n").alias("times"), F.col("p").alias("shorter_p")))
        grams = counts.where(F.col("size") == size).drop("size")
        grams = grams.join(side.select(F.col("key").alias("context"), "times"), "context").join(
            side.select(F.col("key").alias("shorter"), "shorter_p"), "shorter")
        # One more occurrence of the context is left to other words.
        grams = staged(grams.select(_key(size).alias("key"), "context", "n", (share * F.col("n") / (F.col("times") + 1)).alias("p"),
                                    "shorter_p"), "grams")
        left = grams.groupBy("context").agg(F.log10((1 - F.sum("p")) / (1 - F.sum("shorter_p"))).alias("backoff"))
        left = sized(staged(left, "backoff"))
        parts.append(_parts(level, left))
        level = grams.join(left, "context").select(
            "key", "n", "p", F.lit(0.0).alias("base"), (F.log10("p") - F.log10("shorter_p") - F.col("backoff")).alias("gain"))
        level = staged(level, "level")
    parts.append(_parts(level, left.limit(0)))
    return staged(parts[0].unionByName(parts[1]).unionByName(parts[2]), "parts"), tokens, -float(np.log10(total))


def _parts(level: DataFrame, left: DataFrame) -> DataFrame:
    backoff = F.coalesce("backoff", F.lit(0.0))
    return level.join(left.withColumnRenamed("context", "key"), "key", "left").select(
        "key", "n", "base", backoff.alias("backoff"), (F.col("gain") + backoff).alias("part"))


def _key(size: int) -> Column:
    """The key of a pair or triple; :func:`_joined` does the same in numpy."""
    turned = F.shiftleft("context", TURNS[size]).bitwiseOR(F.shiftrightunsigned("context", 64 - TURNS[size]))
    return turned.bitwiseXOR(F.col("shorter"))


def _joined(context: np.ndarray, shorter: np.ndarray, size: int) -> np.ndarray:
    return (context << w.U64(TURNS[size]) | context >> w.U64(64 - TURNS[size])) ^ shorter


def _most_frequent(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, ``limit`` at most.

    The least ``n`` comes from a histogram in steps of an eighth of a doubling, so nothing is sorted.
    """
    step = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > limit:
            break
        least = row.step
    return rows.where(step >= least if least is not None else F.lit(False))


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in order, each text with its end, and the first token of each text."""
    found = w.words(texts)
    counts = found.counts()
    first = found.first + np.arange(len(counts) + 1)
    tokens = np.full(first[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = found.hashes
    return tokens, first


def _grams(tokens: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words, pairs and triples as ``(size, last token's place, context, shorter)``; a word's context is 0.

    ``shorter`` is the key of the same without its first word.  Before a text's first word stands an end.
    """
    places = np.arange(len(tokens))
    yield 1, places, np.zeros(len(tokens), w.U64), tokens
    before = np.concatenate((tokens[:1], tokens[:-1]))
    before[first[:-1]] = END
    yield 2, places, before, tokens
    pairs = _joined(before, tokens, 2)
    later = np.ones(len(tokens), bool)
    later[first[:-1]] = False
    later = np.flatnonzero(later)
    yield 3, later, pairs[later - 1], pairs[later]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.chunks(batches, "text", CHUNK):
        for size, _, context, shorter in _grams(*_with_ends(batch.column("text"))):
            keys = shorter if size == 1 else _joined(context, shorter, size)
            _, at, counts = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch({"size": np.full(len(at), size, np.int32), "context": w.signed(context[at]),
                                   "shorter": w.signed(shorter[at]), "n": counts})


def _events(batches: Iterator[pa.RecordBatch], cache: Cache) -> Iterator[pa.RecordBatch]:
    """Per text its sums over what the task knows (size 0), and its other words, pairs and triples."""
    for batch in w.chunks(batches, "text", CHUNK):
        tokens, first = _with_ends(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        known, base, score = np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))
        for size, places, context, shorter in _grams(tokens, first):
            keys = w.signed(shorter if size == 1 else _joined(context, shorter, size))
            other = may_hold(cache.seen, keys)
            if len(cache.keys):
                at = np.minimum(np.searchsorted(cache.keys, keys), len(cache.keys) - 1)
                held = cache.keys[at] == keys
                known[places[held]] += size == 1
                base[places[held]] += cache.base[at[held]]
                score[places[held]] += cache.part[at[held]]
                other &= ~held
            n = int(other.sum())
            yield _rows(batch, text[places[other]], size, keys[other], np.ones(n, np.int32), np.zeros(n, np.int64), np.zeros(n), np.zeros(n))
        sums = [np.add.reduceat(x, first[:-1]) for x in (known, base, score)]
        yield _rows(batch, np.arange(batch.num_rows), 0, np.zeros(batch.num_rows, np.int64), np.diff(first).astype(np.int32), *sums)


def _rows(batch: pa.RecordBatch, at: np.ndarray, size: int, key, n, known, base, score) -> pa.RecordBatch:
    own = batch.select(["id", "held", "row"]).take(pa.array(at))
    return pa.record_batch({"id": own.column(0), "held": own.column(1), "row": own.column(2),
                            "size": np.full(len(at), size, np.int32), "key": key, "n": n, "known": known, "base": base, "score": score})
