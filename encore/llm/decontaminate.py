"""Verbatim passages of benchmark items in training texts, found through suffix arrays of the texts.

Each task sorts the suffixes of its shard of texts and looks every suffix of the benchmark up in them by binary
search.  Nothing is shuffled: texts stay where they are read, and the benchmark, which is the query set, comes
to them in blocks of a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm import words as w

# A longer item is a block by itself.
BLOCK_WORDS = 200_000


class Suffixes(NamedTuple):
    """A block of the benchmark: its vocabulary and, for each distinct suffix start, the words to look for."""

    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    size: int


def matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            item_column: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """The longest passages of each text that repeat benchmark items verbatim, ``size`` words at least.

    Returns one row per row of ``docs``: ``(id_column, n_words long, n_hit long, matches array)``.  A match has
    its ``item``, ``start`` (the first word of the passage in the text, from 0) and ``length`` in words;
    ``n_hit`` counts the text's words inside any match.  Words are runs of letters and digits; every character
    outside ASCII counts as a letter, and ASCII case is ignored.  An item of fewer than ``size`` words matches
    as a whole.  Null or wordless texts and items match nothing.  Rows with null or repeated ids keep a row each.
    """
    item_type = benchmark.schema[item_column].dataType
    kind = T.ArrayType(T.StructType([T.StructField("item", item_type), T.StructField("start", T.IntegerType()),
                                     T.StructField("length", T.IntegerType())]))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = list(_blocks(benchmark, item_column, item_text, size)) or [_suffixes([], [], size)]
    for k, block in enumerate(blocks):
        last = k == len(blocks) - 1
        fields = [f for f in found.schema if not (last and f.name == "text")] + [T.StructField(f"m{k}", kind)]
        if last:
            fields.append(T.StructField("n_words", T.LongType()))
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(_finder(sent, f"m{k}", last, item_type), T.StructType(fields))
    found = found.withColumn("matches", F.concat(*[f"m{k}" for k in range(len(blocks))]))
    return found.select(F.col("id").alias(id_column), "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")


def clean(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
          item_text: str = "text", size: int = 10) -> DataFrame:
    """The rows of ``docs`` without a match as in :func:`matches`, all columns kept.  Rows without words stay."""
    for block in _blocks(benchmark, item_column, item_text, size):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.mapInArrow(_filter(sent, text_column), docs.schema)
    return docs


def _covered(found: Column) -> Column:
    """The number of words inside at least one match."""
    spans = F.array_sort(F.transform(found, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, none, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], s["end"]))).alias("n"),
        F.greatest(x["b"], s["end"]).alias("end")), lambda s: s["n"])


def _blocks(benchmark: DataFrame, item_column: str, item_text: str, size: int) -> Iterator[Suffixes]:
    """The benchmark in blocks, read one partition at a time."""
    ids, texts, n = [], [], 0
    rows = benchmark.select(item_column, item_text).where(F.col(item_text).isNotNull())
    for item, text in rows.toLocalIterator(prefetchPartitions=False):
        ids.append(item)
        texts.append(text)
        n += text.count(" ") + 1
        if n >= BLOCK_WORDS:
            yield _suffixes(ids, texts, size)
            ids, texts, n = [], [], 0
    if ids:
        yield _suffixes(ids, texts, size)


def _suffixes(ids: list, texts: list[str], size: int) -> Suffixes:
    hashes, first = w.words(pa.array(texts, pa.string()), w.SIGNS)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(ids)), n)
    starts = np.repeat(first[:-1], n) + w.ramp(n)
    length = np.minimum(counts[owner], size)
    low = _keys(codes + 1, starts, length, size)
    high = low.view(np.uint8).reshape(-1, 4 * size).copy() if len(low) else np.zeros((0, 4 * size), np.uint8)
    high[np.arange(4 * size) >= 4 * length[:, None]] = 255
    high = high.view(f"S{4 * size}").ravel()
    keep = np.unique(np.array(list(zip(owner, low)), [("o", np.int64), ("k", low.dtype)]), return_index=True)[1]
    items = np.empty(len(ids), object)
    items[:] = ids
    return Suffixes(vocabulary, low[keep], high[keep], length[keep], items[owner[keep]], size)


def _keys(codes: np.ndarray, starts: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """The first words of each suffix as byte strings that sort as the words' codes do."""
    rows = np.zeros((len(starts), size), ">u4")
    for k in range(size):
        on = length > k
        rows[on, k] = codes[starts[on] + k]
    return rows.view(f"S{4 * size}").ravel()


def _search(texts: pa.Array, block: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts, and text, suffix, first word and length of each match, by text."""
    hashes, first = w.words(texts, w.SIGNS)
    counts, size, none = np.diff(first), block.size, np.zeros(0, np.int64)
    if not len(block.low) or not hashes.size:
        return counts, none, none, none, none
    codes = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    codes = np.where(block.vocabulary[codes] == hashes, codes + 1, 0)
    # A suffix reaches up to the end of its text or the next word that no item has.
    stop = np.where(codes == 0, np.arange(hashes.size), hashes.size)
    reach = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], np.repeat(first[1:], counts)) - np.arange(hashes.size)
    starts = np.flatnonzero(reach >= block.length.min())
    keys = _keys(codes, starts, np.minimum(reach[starts], size), size)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    left, right = np.searchsorted(keys, block.low), np.searchsorted(keys, block.high, "right")
    found = np.flatnonzero(right > left)
    n = (right - left)[found]
    suffix = np.repeat(found, n)
    at = starts[np.repeat(left[found], n) + w.ramp(n)]
    text = np.searchsorted(first, at, "right") - 1
    _, item = np.unique(block.item[suffix].astype(str), return_inverse=True)
    order = np.lexsort((at, item, text))
    text, item, at, suffix = text[order], item[order], at[order], suffix[order]
    # Suffixes of one item that start at neighbouring words are one longer match.
    new = np.ones(len(at), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] > at[:-1] + 1)
    heads = np.flatnonzero(new)
    ends = np.maximum.reduceat(at + block.length[suffix], heads) if len(heads) else none
    return counts, text[heads], suffix[heads], at[heads] - first[text[heads]], ends - at[heads]


def _finder(sent, name: str, last: bool, item_type: T.DataType):
    arrow_type = to_arrow_type(item_type)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        for batch in w.chunks(batches, "text"):
            counts, text, suffix, start, length = _search(batch.column("text"), block)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array(block.item[suffix], arrow_type), start.astype(np.int32), length.astype(np.int32)],
                ["item", "start", "length"])
            columns = {n: batch.column(n) for n in batch.schema.names if not (last and n == "text")}
            columns[name] = pa.ListArray.from_arrays(ends, values)
            if last:
                columns["n_words"] = counts
            yield pa.record_batch(columns)

    return find


def _filter(sent, text_column: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.chunks(batches, text_column):
            kept = np.ones(batch.num_rows, bool)
            kept[_search(batch.column(text_column), sent.value)[1]] = False
            yield batch.filter(pa.array(kept))

    return keep
