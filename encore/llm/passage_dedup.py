"""Passages that texts share with earlier ones, word for word or nearly so, found through compact windows.

For one hash function, the smallest shingle hash of a passage is its signature.  The nodes of a text's
Cartesian tree over these hashes group all passages of a text by signature: node ``c`` with range ``l`` to ``r``
stands for every passage that starts in ``l..c`` and ends in ``c..r``.  Only nodes wide enough for a passage of
the wanted length are kept, which are about two per such length.

Texts with a common signature are paired with the first of them.  A pair stays if the windows of enough hash
functions overlap in both texts.  Its texts are then compared, which gives the exact passages.

The first text with a signature may hold another passage than later ones share.  So what was not found to be
repeated is looked up once more, whatever other texts hold.  Texts with equal passages of the wanted length are
compared with the first that has them.  A near copy of a passage has at least one longer run of words in common with
it, so texts are also compared with every earlier one that has a run of theirs, unless that is itself a mere copy there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from encore.llm import words as w
from encore.llm.key_filter import key_filter, may_hold
from encore.llm.pairs import side_by_side
from encore.llm.tables import sized, staged

HASHES, ENOUGH = 6, 3
# Parts of runs found this often, counting texts near each other that have them several times, are common.
COMMON, SEVERAL = 64, 4


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 50,
                      size: int = 5, percent: int = 80) -> DataFrame:
    """Passages of ``least`` words or more that a text shares with one of a smaller id.

    Returns ``(id_column, start long, length long, first_<id_column>, shared double)``: the passage's first word
    (from 0) and its number of words, the text it repeats, and the share of its shingles of ``size`` words found
    there, ``percent`` % at least.  The text with the smallest id keeps its passage and gets no row, so deleting
    the returned passages leaves one copy.  Overlapping passages with several sources have a row each.  ASCII
    case is ignored.  Rows with a null id or text are left out; of rows with the same id, any one may count.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    kind = texts.schema["id"].dataType.simpleString()
    signatures = texts.mapInArrow(lambda rows: _text_signatures(rows, size, least), f"signature long, id {kind}")
    shared = signatures.groupBy("signature").agg(F.min("id").alias("b"), F.max("id").alias("last"))
    shared = staged(shared.where("b < last").drop("last"), "signatures")
    seen = docs.sparkSession.sparkContext.broadcast(key_filter(shared, "signature"))
    nodes = texts.mapInArrow(lambda rows: _windows(rows, size, least, seen.value),
                             f"signature long, id {kind}, l int, c int, r int")
    nodes = staged(nodes.join(shared, "signature"), "windows")
    heads = nodes.where("id = b").groupBy("signature").agg(F.min(F.struct("c", "l", "r")).alias("head"))
    met = nodes.where("id != b").join(heads, "signature").select(
        F.col("id").alias("a"), "b", F.pmod("signature", F.lit(HASHES)).alias("h"), "l", "c", "r",
        (F.col("head.l") + F.col("c") - F.col("head.c")).alias("bl"), (F.col("head.r") + F.col("c") - F.col("head.c")).alias("br"))
    # Windows of both texts, laid over each other at their common shingle, and cut to blocks of half a passage.
    span = max(1, (least - size + 1) // 2)
    met = met.select("a", "b", "h", F.greatest("l", "bl").alias("from"), F.least("r", "br").alias("to")).where(
        F.col("to") - F.col("from") >= span)
    blocks = met.select("a", "b", "h", F.explode(F.sequence(F.ceil(F.col("from") / span), F.floor(F.col("to") / span))).alias("block"))
    pairs = blocks.groupBy("a", "b", "block").agg(F.count_distinct("h").alias("n")).where(F.col("n") >= ENOUGH)
    compared = lambda pairs: staged(side_by_side(texts, pairs).mapInArrow(
        lambda rows: _passages(rows, size, least, percent), f"id {kind}, start long, length long, b {kind}, shared double"), "passages")
    pairs = staged(pairs.select("a", "b").distinct(), "pairs")
    found = compared(pairs)

    # Whether a known passage is an exact copy is the last bit of its length.
    known = found.groupBy("id").agg(F.collect_set(
        F.shiftleft("start", 32) + F.shiftleft("length", 1) + (F.col("shared") == 1).cast("long")).alias("known"))
    run = _least_run(size, least, percent)
    common = texts.mapInArrow(lambda rows: _common_parts(rows, size, run), "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    common = docs.sparkSession.sparkContext.broadcast(key_filter(staged(common.where(F.col("n") >= COMMON), "common"), "part"))
    parts = staged(texts.join(sized(staged(known, "known")), "id", "left").mapInArrow(
        lambda rows: _open_passages(rows, size, least, run, seen.value, common.value), f"part long, id {kind}, whole boolean, open boolean"), "open")
    heads = parts.groupBy("part", "whole").agg(F.min("id").alias("b"), F.max(F.when(F.col("open"), F.col("id"))).alias("last"))
    heads = staged(heads.where("b < last").drop("last"), "heads")
    parts = staged(parts.join(heads, ["part", "whole"]), "parts")
    same = parts.where("whole and id != b").select(F.col("id").alias("a"), "b")
    runs = parts.where("not whole")
    near = runs.where("open").select("part", F.col("id").alias("a")).distinct().join(
        runs.select("part", F.col("id").alias("b")).distinct(), "part").where("b < a").select("a", "b")
    more = staged(same.unionByName(near).distinct().join(pairs, ["a", "b"], "left_anti"), "pairs")
    return found.unionByName(compared(more)).distinct().withColumnsRenamed({"id": id_column, "b": f"first_{id_column}"})


def _least_run(size: int, least: int, percent: int) -> int:
    """How many shingles in a row any near copy of a passage has in common with it, at least.

    A changed word spoils ``size`` shingles, one left out spoils one less.  So the more changes, the longer a passage
    must be to keep its share.
    """
    width = least - size + 1
    if percent >= 100:
        return width
    kept = [max(percent * width / 100, percent * n * (size - 1) / (100 - percent)) / (n + 1) for n in range(1, width)]
    return max(1, math.ceil(min([width, *kept])))


def _text_signatures(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch, h, _, values, nodes, text in _wide_nodes(batches, size, least):
        yield pa.record_batch({"signature": _signatures(values[nodes], h), "id": batch.column("id").take(pa.array(text))})


def _windows(batches: Iterator[pa.RecordBatch], size: int, least: int, seen: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The wide nodes of each text's Cartesian trees, one tree for each hash function.

    Nodes whose signature is not in the filter ``seen`` are left out.
    """
    for batch, h, first, values, nodes, text in _wide_nodes(batches, size, least):
        left, right = _nearest_smaller(values, nodes, text, first)
        signatures = _signatures(values[nodes], h)
        kept = slice(None) if seen is None else np.flatnonzero(may_hold(seen, signatures))
        start = first[text]
        yield pa.record_batch({
            "signature": signatures[kept], "id": batch.column("id").take(pa.array(text[kept])),
            "l": (left + 1 - start).astype(np.int32)[kept], "c": (nodes - start).astype(np.int32)[kept],
            "r": (right - 1 - start).astype(np.int32)[kept]})


def _wide_nodes(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[tuple]:
    """Per batch and hash function: ``(batch, function, first shingles, hashes, nodes, their texts)``."""
    width = least - size + 1
    for batch in w.chunks(batches, "text"):
        shingles, first = w.windows(w.words(batch.column("text")), size)
        # The smallest hash of every stretch of ``width`` shingles is that of a wide node, and the other way round.
        begins = _begins(first, width)
        if not begins.size:
            continue
        for h in range(HASHES):
            values = w.mix(shingles ^ w.U64(h * 0x2545F491 + 1))
            # Equal hashes are told apart by position, so that each stretch has one smallest.
            nodes = np.unique(_argmin(values, width)[begins])
            yield batch, h, first, values, nodes, np.searchsorted(first, nodes, "right") - 1


def _begins(first: np.ndarray, width: int) -> np.ndarray:
    """Where stretches of ``width`` shingles begin that lie in one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return np.repeat(first[:-1], counts) + w.ramp(counts)


def _signatures(values: np.ndarray, h: int) -> np.ndarray:
    return w.signed((values // w.U64(HASHES) // w.U64(2)) * w.U64(HASHES) + w.U64(h))


def _open_passages(batches: Iterator[pa.RecordBatch], size: int, least: int, run: int, seen: np.ndarray,
                   common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hashes of what may be repeated: whole passages of ``least`` words that lie in none of the text's known ones, and parts
    of runs.

    Of every run of ``run`` shingles, the same part is taken in each text, a common one only if there is no other.
    It is open if it lies in no known passage.  Parts well inside an exact copy are left out, as the text copied there
    has the same.
    """
    width = least - size + 1
    part = _part_size(size, run)
    for batch in w.chunks(batches, "text"):
        shingles, first = w.windows(w.words(batch.column("text")), size)
        spans = pc.list_flatten(batch.column("known")).to_numpy()
        text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch.column("known")), 0).to_numpy())
        # Known passages as their first shingle and the one after their last.
        low = first[text] + (spans >> 32)
        high = low + ((spans & 0xFFFFFFFF) >> 1) - size + 1
        inside = lambda low, high, n: _covered(low, high - n + 1, len(shingles))
        begins = _begins(first, width)
        begins = begins[~inside(low, high, width)[begins]]
        for h in range(ENOUGH):
            if begins.size:
                values = w.mix(shingles ^ w.U64(h * 0x2545F491 + 1))
                begins = begins[may_hold(seen, _signatures(values[_argmin(values, width)[begins]], h))]
        key = np.zeros(len(begins), w.U64)
        for k in (*range(0, width - 1, size), width - 1):
            key = key * w.STEP + shingles[begins + k]
        yield _parts(batch, first, begins, w.mix(key), True, np.ones(len(begins), bool))

        keys = _part_keys(shingles, part)
        order = keys >> w.U64(1) | may_hold(common, w.signed(keys)).astype(w.U64) << w.U64(63)
        places = np.unique(_argmin(order, run - part + 1)[_begins(first, run)])
        long = (np.diff(first) >= width)[np.searchsorted(first, places, "right") - 1]
        is_open = long & ~inside(low, high, part)[places]
        exact = (spans & 1) > 0
        copied = inside(np.where(low == first[text], low, low + width)[exact],
                        np.where(high == first[text + 1], high, high - width)[exact], part)[places]
        kept = is_open | ~copied
        yield _parts(batch, first, places[kept], keys[places[kept]], False, is_open[kept])


def _common_parts(batches: Iterator[pa.RecordBatch], size: int, run: int) -> Iterator[pa.RecordBatch]:
    """The parts of runs that nearby texts have several times, such as those of standard lines, with their number."""
    part = _part_size(size, run)
    for batch in w.chunks(batches, "text"):
        shingles, first = w.windows(w.words(batch.column("text")), size)
        keys = np.sort(_part_keys(shingles, part)[_begins(first, part)])
        starts = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(starts, len(keys)))
        often = counts >= SEVERAL
        yield pa.record_batch({"part": w.signed(keys[starts[often]]), "n": counts[often]})


def _part_size(size: int, run: int) -> int:
    """The number of shingles in a part, so few that the first and the last hold all of its words."""
    return min(size, (run + 1) // 2)


def _part_keys(shingles: np.ndarray, part: int) -> np.ndarray:
    ends = np.concatenate((shingles[part - 1:], np.zeros(part - 1, w.U64)))[:len(shingles)]
    return w.mix(shingles * w.STEP + ends)


def _parts(batch: pa.RecordBatch, first: np.ndarray, places: np.ndarray, keys: np.ndarray, whole: bool, is_open: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(first, places, "right") - 1
    return pa.record_batch({"part": w.signed(keys), "id": batch.column("id").take(pa.array(text)),
                            "whole": np.full(len(places), whole), "open": is_open})


def _covered(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the stretches from ``low`` to before ``high``."""
    edges = np.zeros(n + 1, np.int64)
    some = low < high
    np.add.at(edges, low[some], 1)
    np.add.at(edges, high[some], -1)
    return np.cumsum(edges)[:n] > 0


def _argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the smallest of the ``width`` values from there is; the first of equal ones."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = best[:len(best) - step], best[step:]
        best = np.concatenate((np.where(values[b] < values[a], b, a), best[len(best) - step:]))
        reach += step
    return best


def _nearest_smaller(values: np.ndarray, nodes: np.ndarray, text: np.ndarray,
                     first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next smaller hash to the left and right of each node within its text, or the place beyond its end.

    A smaller neighbour of a wide node is a wide node itself, so only nodes need be looked at.
    """
    own, n = values[nodes], len(nodes)
    sides = []
    for way, edge in ((-1, first[text] - 1), (1, first[text + 1])):
        to = np.arange(n) + way
        open_ = np.arange(n)
        while open_.size:
            at = to[open_]
            inside = (at >= 0) & (at < n)
            inside[inside] = text[at[inside]] == text[open_[inside]]
            at, open_ = at[inside], open_[inside]
            larger = (own[at] > own[open_]) | ((own[at] == own[open_]) & (way > 0))
            open_ = open_[larger]
            to[open_] = to[at[larger]]
        inside = (to >= 0) & (to < n)
        inside[inside] = text[to[inside]] == text[inside]
        sides.append(np.where(inside, nodes[np.clip(to, 0, n - 1)], edge))
    return sides[0], sides[1]


def _passages(batches: Iterator[pa.RecordBatch], size: int, least: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compares each text with the one before it that has no ``a``, which is that of ``b``."""
    head = np.zeros(0, w.U64)
    for batch in w.chunks(batches, "text"):
        hashes, first = w.windows(w.words(batch.column("text")), size)
        is_head = batch.column("a").is_null().to_numpy(zero_copy_only=False)
        rows = []
        for i in range(batch.num_rows):
            own = hashes[first[i]:first[i + 1]]
            if is_head[i]:
                head = np.unique(own)
            elif own.size and head.size:
                place = np.minimum(np.searchsorted(head, own), head.size - 1)
                rows += [(i, *span) for span in _spans(head[place] == own, size, least, percent)]
        at = np.array([r[0] for r in rows], np.int64)
        yield pa.record_batch({
            "id": batch.column("a").take(pa.array(at)), "start": np.array([r[1] for r in rows], np.int64),
            "length": np.array([r[2] for r in rows], np.int64), "b": batch.column("b").take(pa.array(at)),
            "shared": np.array([r[3] for r in rows], np.float64)})


def _spans(known: np.ndarray, size: int, least: int, percent: int) -> list[tuple[int, int, float]]:
    """Stretches of ``least`` words whose shingles are known, up to a few changed words.

    A changed word spoils ``size`` shingles.  Runs of known shingles are joined over such gaps as long as the
    joined stretch keeps the wanted share.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([0], known.astype(np.int8), [0]))))
    out: list[list[int]] = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if out and a - out[-1][1] <= 2 * size and 100 * (out[-1][2] + b - a) >= percent * (b - out[-1][0]):
            out[-1][1:] = [b, out[-1][2] + b - a]
        else:
            out.append([a, b, b - a])
    return [(a, b - a + size - 1, n / (b - a)) for a, b, n in out if b - a + size - 1 >= least]
