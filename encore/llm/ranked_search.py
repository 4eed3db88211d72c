"""Ranked search of texts by their words: the best texts for each query, exactly, by Block-Max MaxScore.

An index is a table of shards.  Each task turns the texts it reads into shards of a few megabytes, so building
one shuffles nothing, and new texts only add shards.  A shard holds the texts' lengths and, for every term, a
list of the texts with it, cut into compressed blocks.  Each block names its highest count and its shortest text,
which bound the score that the block can give.

A search adds up a query's strongest lists first.  Once the others together cannot lift a new text into the best
``k``, they only refine the texts found so far, and a block is decompressed only if its bound leaves one of these
a chance.  Tasks keep the best texts of all their shards, and Spark merges these.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm import words as w
from encore.llm.tables import staged
from encore.session import fresh_work_dir

SHARD_BYTES = 1 << 23
SHARDS_PER_FILE = 16
BLOCK = 128
# Queries are searched in groups of about this many terms; a longer query is a group by itself.
GROUP_TERMS = 500_000
ARRAYS = {"lengths": np.int64, "terms": np.int64, "found": np.int32, "first": np.int32, "most": np.int32, "shortest": np.int64,
          "text_width": np.uint8, "count_width": np.uint8, "texts": np.uint8, "counts": np.uint8}


class Shard(NamedTuple):
    """``found[t]`` texts have ``terms[t]``; their blocks follow each other in the arrays after it."""

    lengths: np.ndarray
    terms: np.ndarray
    found: np.ndarray
    first: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    text_width: np.ndarray
    count_width: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def indexed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index of ``docs``, written under the shared checkpoint folder: one row per shard.

    Terms are runs of letters and digits; every character outside ASCII counts as a letter, and ASCII case is
    ignored.  Whole texts are indexed.  Null texts and texts without a term are in no list.  Rows with null or
    repeated ids are texts of their own.
    """
    kind = docs.schema[id_column].dataType
    fields = [T.StructField("ids", T.ArrayType(kind)), T.StructField("n_texts", T.LongType()), T.StructField("n_terms", T.LongType())]
    schema = T.StructType(fields + [T.StructField(name, T.BinaryType()) for name in ARRAYS])
    path = fresh_work_dir(docs.sparkSession, "search_index")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows.mapInArrow(_shards(to_arrow_type(kind)), schema).write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def ranked(index: DataFrame, queries: DataFrame, k: int = 10, query_column: str = "item_id", text_column: str = "text",
           id_name: str = "doc_id") -> DataFrame:
    """The ``k`` best texts of ``index`` for every row of ``queries``: ``(query_column, rank int, id_name, score long)``.

    With N texts that have a term, L terms in all, a text's n terms and a term found in df texts, tf times in this
    one, a query's distinct terms each add ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where ``w`` is
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m`` is ``10 + 90 * n * N // L``.  Texts with score 0
    are left out.  Equal scores rank by ascending id, null last.  A query without terms finds nothing; rows that
    repeat a query each have their own ranks.  ``k`` is at least 1.
    """
    spark, kind = index.sparkSession, index.schema["ids"].dataType.elementType
    size = index.agg(F.sum("n_texts").alias("n"), F.sum("n_terms").alias("l")).first()
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", kind), T.StructField("score", T.LongType())])
    numbered = staged(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_column).alias("item"), F.col(text_column).alias("text"))
                      .mapInArrow(_query_terms, T.StructType([T.StructField("query", T.LongType()), T.StructField("item", queries.schema[query_column].dataType),
                                                              T.StructField("terms", T.ArrayType(T.LongType()))])), "queries")
    hits = spark.createDataFrame([], schema)
    for numbers, terms in _groups(numbered) if size.l else ():
        sent = spark.sparkContext.broadcast((numbers, terms, _weights(index, terms, size.n), size.n, size.l, k))
        hits = hits.unionByName(staged(index.mapInArrow(_best(sent, to_arrow_type(kind)), schema), "hits"))
        sent.destroy()
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered.select("query", "item"), "query").select(
        F.col("item").alias(query_column), "rank", F.col("id").alias(id_name), "score")


def _shards(id_type: pa.DataType):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.chunks(batches, "text", SHARD_BYTES):
            batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_end"))
            shard = shard_of(batch.column("text"))
            ids = pa.ListArray.from_arrays(np.array([0, batch.num_rows], np.int32), batch.column("id").cast(id_type))
            arrays = {name: getattr(shard, name).astype(kind).tobytes() for name, kind in ARRAYS.items()}
            columns = {"ids": ids, "n_texts": [int(np.count_nonzero(shard.lengths))], "n_terms": [int(shard.lengths.sum())]}
            yield pa.record_batch(columns | {name: pa.array([values], pa.binary()) for name, values in arrays.items()})

    return build


def shard_of(texts: pa.Array) -> Shard:
    """The index of some texts, which are told apart by their place among them."""
    words = w.words(texts, w.SIGNS)
    lengths, terms = words.counts(), w.signed(words.hashes)
    order = np.argsort(terms, kind="stable")
    terms, text = terms[order], np.repeat(np.arange(len(texts)), lengths)[order]
    entries = np.flatnonzero(_changes(terms) | _changes(text))
    counts, terms, text = np.diff(entries, append=len(terms)), terms[entries], text[entries]
    lists = np.flatnonzero(_changes(terms))
    found = np.diff(lists, append=len(terms))
    n_blocks = -(-found // BLOCK)
    start = np.repeat(lists, n_blocks) + BLOCK * w.ramp(n_blocks)
    size = np.diff(start, append=len(terms))
    text_width, text_bytes = packed(text - np.repeat(text[start], size), start, size)
    count_width, count_bytes = packed(counts, start, size)
    most, shortest = (np.maximum.reduceat(counts, start), np.minimum.reduceat(lengths[text], start)) if len(start) else (counts, counts)
    return Shard(lengths, terms[lists], found, text[start], most, shortest, text_width, count_width, text_bytes, count_bytes)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def packed(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of numbers below 2**32, each in as few whole bytes a number as its largest needs: widths and bytes."""
    top = np.maximum.reduceat(values, start) if len(start) else values
    width = 1 + (top > 0xFF) + (top > 0xFFFF).astype(int) + (top > 0xFFFFFF)
    data = np.zeros(int((width * size).sum()), np.uint8)
    each = np.repeat(width, size)
    at = np.cumsum(each) - each
    for k in range(int(width.max(initial=0))):
        on = each > k
        data[at[on] + k] = values[on] >> 8 * k & 0xFF
    return width, data


def unpacked(data: np.ndarray, begin: np.ndarray, width: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of the blocks that begin at the bytes ``begin``."""
    each = np.repeat(width, size).astype(np.int64)
    at = np.repeat(begin, size) + w.ramp(size) * each
    values = np.zeros(len(at), np.int64)
    for k in range(int(width.max(initial=0))):
        on = each > k
        values[on] += data[at[on] + k].astype(np.int64) << 8 * k
    return values


class Scorer:
    """The lists of one shard as parts of scores, for a corpus of ``n`` texts and ``l`` terms.

    A part is still to be multiplied by its term's weight.
    """

    def __init__(self, shard: Shard, n: int, l: int):
        self.shard = shard
        self.slowness = self._slowness(shard.lengths, n, l)
        self.blocks = np.concatenate(([0], np.cumsum(-(-shard.found.astype(np.int64) // BLOCK))))
        self.size = np.full(len(shard.first), BLOCK)
        self.size[self.blocks[1:] - 1] = (shard.found - 1) % BLOCK + 1
        self.text_at, self.count_at = (np.cumsum(x * self.size) - x * self.size for x in (shard.text_width, shard.count_width))
        self.bound = self._part(shard.most.astype(np.int64), self._slowness(shard.shortest, n, l))
        self.best = np.maximum.reduceat(self.bound, self.blocks[:-1]) if len(self.bound) else self.bound
        self.whole = {}

    @staticmethod
    def _slowness(lengths: np.ndarray, n: int, l: int) -> np.ndarray:
        return 10 + 90 * lengths * n // l

    @staticmethod
    def _part(count: np.ndarray, slowness: np.ndarray) -> np.ndarray:
        return 10**9 * count // (1000 * count + 8 * slowness)

    def parts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts in some blocks, decompressed, and what they gain."""
        shard, size = self.shard, self.size[blocks]
        text = np.repeat(shard.first[blocks], size) + unpacked(shard.texts, self.text_at[blocks], shard.text_width[blocks], size)
        return text, self._part(unpacked(shard.counts, self.count_at[blocks], shard.count_width[blocks], size), self.slowness[text])

    def all_parts(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.whole:
            self.whole[term] = self.parts(np.arange(self.blocks[term], self.blocks[term + 1]))
        return self.whole[term]

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the texts with a score of at least ``least``, which is above 0, the best ``k``, and their scores."""
        order = np.argsort(-weights * self.best[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        # rest[i] is the most that the lists from i on can add to a score.
        rest = np.append(np.cumsum((weights * self.best[terms])[::-1])[::-1], 0)
        score, i = np.zeros(len(self.slowness), np.int64), 0
        while i < len(terms) and rest[i] >= least:
            text, part = self.all_parts(terms[i])
            score[text] += weights[i] * part
            least, i = max(least, _kth(score, k)), i + 1
        found = np.flatnonzero(score >= max(least - rest[i], 1))
        for i in range(i, len(terms)):
            low, high = self.blocks[terms[i]], self.blocks[terms[i] + 1]
            block = low + np.searchsorted(self.shard.first[low:high], found, "right") - 1
            gain = np.where(block >= low, weights[i] * self.bound[block], 0)
            hopeful = score[found] + gain + rest[i + 1] >= least
            found, block = found[hopeful], block[hopeful]
            text, part = self.whole[terms[i]] if terms[i] in self.whole else self.parts(np.unique(block[block >= low]))
            score[text] += weights[i] * part
            least = max(least, _kth(score[found], k))
        found = found[score[found] >= least]
        found = found[np.lexsort((found, -score[found]))][:k]
        return found, score[found]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.chunks(batches, "text"):
        terms = w.distinct(w.words(batch.column("text"), w.SIGNS))
        lists = pa.ListArray.from_arrays(terms.first.astype(np.int32), w.signed(terms.hashes))
        yield pa.record_batch({"query": batch.column("query"), "item": batch.column("item"), "terms": lists})


def _groups(queries: DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Numbers and terms of the queries, in groups of a bounded size, read one partition at a time."""
    numbers, terms, n = [], [], 0
    for query, found in queries.where(F.size("terms") > 0).select("query", "terms").toLocalIterator():
        numbers.append(query)
        terms.append(np.array(found))
        n += len(found)
        if n >= GROUP_TERMS:
            yield np.array(numbers), terms
            numbers, terms, n = [], [], 0
    if numbers:
        yield np.array(numbers), terms


def _weights(index: DataFrame, queries: list[np.ndarray], n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The queries' terms that the index has, ascending, and their weights."""
    sent = index.sparkSession.sparkContext.broadcast(np.unique(np.concatenate(queries)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for terms, n in zip(batch.column("terms"), batch.column("found")):
                at, places = _lookup(np.frombuffer(terms.as_buffer(), np.int64), sent.value)
                found[at] += np.frombuffer(n.as_buffer(), np.int32)[places]
        yield pa.record_batch({"term": sent.value[found > 0], "n": found[found > 0]})

    counts = index.select("terms", "found").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_texts) + 2) / (2 * F.col("n") + 1)))
    known = counts.select("term", weight.alias("weight")).orderBy("term").toArrow()
    sent.destroy()
    return known.column("term").to_numpy(), known.column("weight").to_numpy()


def _lookup(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ascending ``terms``, and where."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    at = np.flatnonzero(terms[places] == wanted)
    return at, places[at]


def _best(sent, id_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, queries, (known, weights), n, l, k = sent.value
        codes = [_lookup(known, terms)[1] for terms in queries]
        best = [[] for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = [np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in ARRAYS.items()]
                scorer, ids = Scorer(Shard(*arrays), n, l), batch.column("ids")[row].values
                place = np.full(len(known), -1)
                at, places = _lookup(scorer.shard.terms, known)
                place[at] = places
                for q, code in enumerate(codes):
                    code = code[place[code] >= 0]
                    least = max(1, -best[q][-1][0]) if len(best[q]) == k else 1
                    texts, scores = scorer.top(place[code], weights[code], k, least)
                    if len(texts):
                        hits = [(-s, i is None, i) for s, i in zip(scores.tolist(), ids.take(pa.array(texts)).to_pylist())]
                        best[q] = heapq.nsmallest(k, best[q] + hits, key=lambda h: h[:2] if h[1] else h)
        rows = [(number, i, -s) for number, hits in zip(numbers.tolist(), best) for s, _, i in hits]
        query, ids, scores = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"query": pa.array(query, pa.int64()), "id": pa.array(ids, id_type), "score": pa.array(scores, pa.int64())})

    return search
