"""Exact similarity join of texts on word shingles, through groups of similar texts.

Comparing every text with every other is out of the question, and so is listing all pairs inside a large
family of near copies.  The join therefore works on groups:

1. Texts with equal shingle sets become one class, known by its smallest id.
2. Classes that share a min-hash are compared with the smallest class of that bucket.  Those that are similar
   form a group with it.
3. The group matrix holds which shingles occur in which groups.  Two similar sets must share one of the first
   fifth of their shingles in any common order, so only those are stored; the order puts shingles that many
   texts repeat last.  Where a shingle belongs to one group only, nothing is left to find.
4. Groups that share a shingle are opened: their texts with that shingle are compared if their sizes and the
   positions of the shingle leave room for enough overlap.  This finds every remaining link between groups.

Similar texts always end up in one component, whatever the order or the estimates say; these only save work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from encore.llm import words as w
from encore.llm.components import components
from encore.llm.pairs import side_by_side
from encore.llm.tables import sized, staged

SKETCH_KEYS = 8
FREQUENT_SHINGLES = 1_000_000


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                  percent: int = 80) -> DataFrame:
    """Each text's component under "shares at least ``percent`` % of all shingles of both".

    Returns one row per id: ``(id_column, n_shingles long, component_id)``.  The shingles of a text are its
    distinct runs of ``size`` words, ASCII case ignored; a shorter text has one, the whole of it.  A null text
    or one without words has none and is only in its own component.  Rows with a null id are left out, and
    repeated ids count once, with the text of the larger set.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    sketches = staged(texts.mapInArrow(
        lambda rows: _sketches(rows, size), f"id {kind}, n long, f1 long, f2 long, keys array<long>"), "sketches")
    classes = staged(sketches.where("n > 0").groupBy("n", "f1", "f2").agg(
        F.min("id").alias("id"), F.min("keys").alias("keys")), "classes")

    heads = classes.select("id", F.explode("keys").alias("key"))
    least = heads.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("m")).where("m > 1").drop("m")
    stars = staged(heads.join(least, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    links = compared(texts, stars, size, percent)
    groups = staged(components(links), "groups")

    rows = _matrix(texts, size, percent)
    rows = rows.join(sized(groups), F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "n", "at", F.coalesce("component", "id").alias("g"))
    rows = staged(rows.join(sized(classes.select("id")), "id", "left_semi"), "matrix")
    shared = rows.groupBy("shingle").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    rows = staged(rows.join(shared.select("shingle"), "shingle", "left_semi"), "open")
    x, y = rows.alias("x"), rows.alias("y")
    room = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.g") < F.col("y.g"))
                   & (F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("y.n") * 100 >= F.col("x.n") * percent)
                   & (room * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent))
    pairs = staged(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")
    links = links.unionByName(compared(texts, pairs, size, percent))

    found = components(links)
    named = classes.select("n", "f1", "f2", "id").join(found, F.col("id") == F.col("node"), "left").select(
        "n", "f1", "f2", F.coalesce("component", "id").alias("component_id"))
    return (sketches.groupBy("id").agg(F.max(F.struct("n", "f1", "f2")).alias("s")).select("id", "s.*")
            .join(named, ["n", "f1", "f2"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def compared(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of a staged table whose texts are similar."""
    kind = pairs.schema["a"].dataType.simpleString()
    rows = side_by_side(texts, pairs)
    return staged(rows.mapInArrow(lambda rows: _similar(rows, size, percent), f"a {kind}, b {kind}"), "similar")


def _shingles(batch: pa.RecordBatch, size: int) -> w.Words:
    return w.distinct(w.windows(w.words(batch.column("text")), size))


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text: its number of shingles, a 128-bit sum of the set, and keys of two min-hashes each."""
    for batch in w.chunks(batches, "text"):
        hashes, first = _shingles(batch, size)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        sums = np.zeros((2, len(counts)), w.U64)
        keys = np.zeros((len(full), SKETCH_KEYS), w.U64)
        if full.size:
            at = first[full]
            sums[0, full] = np.add.reduceat(w.mix(hashes), at)
            sums[1, full] = np.add.reduceat(w.mix(hashes ^ w.STEP), at)
            for k in range(SKETCH_KEYS):
                lows = [np.minimum.reduceat(hashes * w.U64(w.BASE + 2 * j) ^ (hashes >> w.U64(j + 20)), at)
                        for j in (2 * k, 2 * k + 1)]
                keys[:, k] = w.mix(lows[0] * w.STEP + lows[1] + w.U64(k))
        ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, SKETCH_KEYS, 0)))).astype(np.int32)
        yield pa.record_batch({
            "id": batch.column("id"), "n": counts, "f1": w.signed(sums[0]), "f2": w.signed(sums[1]),
            "keys": pa.ListArray.from_arrays(ends, w.signed(keys.ravel()))})


def _matrix(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(shingle, id, n, at)``: the first shingles of each text, as far as another text's hold them too."""
    frequent = texts.mapInArrow(lambda rows: _repeated(rows, size), "shingle long, texts long")
    frequent = frequent.groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = staged(frequent.orderBy(F.desc("texts"), "shingle").limit(FREQUENT_SHINGLES), "frequent").toPandas()
    top = top.sort_values("shingle")
    shared = texts.sparkSession.sparkContext.broadcast((top["shingle"].to_numpy(), top["texts"].to_numpy()))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(lambda rows: _first_shingles(rows, size, percent, shared.value),
                            f"shingle long, id {kind}, n int, at int")
    one = Window.partitionBy("shingle")
    return (rows.withColumn("low", F.min("id").over(one)).withColumn("high", F.max("id").over(one))
            .where("low < high").drop("low", "high"))


def _repeated(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a chunk share, with their number."""
    for batch in w.chunks(batches, "text"):
        found, counts = np.unique(_shingles(batch, size).hashes, return_counts=True)
        many = counts > 2
        yield pa.record_batch({"shingle": w.signed(found[many]), "texts": counts[many]})


def _first_shingles(batches: Iterator[pa.RecordBatch], size: int, percent: int,
                    frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The first shingles of each text: rare ones by hash, then frequent ones by their number of texts.

    A set with ``n`` shingles shares at least ``percent`` % of them with a similar one, so one of the shared
    ones is among the first ``n - ceil(n * percent / 100) + 1``.  A set seen before in this task is left out
    if a smaller id had it, as equal sets have one class.
    """
    seen: dict[tuple[int, int], object] = {}
    for batch in w.chunks(batches, "text"):
        hashes, first = _shingles(batch, size)
        keys = w.signed(hashes)
        ranks = np.zeros(hashes.size, np.int64)
        if len(frequent[0]):
            place = np.minimum(np.searchsorted(frequent[0], keys), len(frequent[0]) - 1)
            ranks = np.where(frequent[0][place] == keys, frequent[1][place], 0)
        ids = batch.column("id").to_pylist()
        out: list[np.ndarray] = []
        ats, rows = [], []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            n = int(b - a)
            if not n:
                continue
            own = hashes[a:b]
            sums = (n, int(own.sum()) ^ int(own[n // 2]))
            if sums in seen and seen[sums] <= ids[i]:
                continue
            seen[sums] = ids[i]
            take = n - -(-n * percent // 100) + 1
            chosen = ranks[a:b]
            if chosen.any():
                own = own[np.argsort(chosen, kind="stable")]
            out.append(own[:take])
            ats.append(np.arange(take))
            rows.append((i, take, n))
        if not out:
            continue
        rows = np.array(rows)
        yield pa.record_batch({
            "shingle": w.signed(np.concatenate(out)), "id": batch.column("id").take(pa.array(np.repeat(rows[:, 0], rows[:, 1]))),
            "n": np.repeat(rows[:, 2], rows[:, 1]).astype(np.int32), "at": np.concatenate(ats).astype(np.int32)})


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compares each text with the one before it that has no ``a``, which is that of ``b``."""
    head = np.zeros(0, w.U64)
    for batch in w.chunks(batches, "text"):
        hashes, first = _shingles(batch, size)
        is_head = batch.column("a").is_null().to_numpy(zero_copy_only=False)
        kept = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            own = hashes[first[i]:first[i + 1]]
            if is_head[i]:
                head = own.copy()
            elif own.size and head.size:
                place = np.minimum(np.searchsorted(head, own), head.size - 1)
                both = int(np.count_nonzero(head[place] == own))
                kept[i] = 100 * both >= percent * (own.size + head.size - both)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(kept))
