"""Bringing the texts of candidate pairs into the same tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import sized, staged

PARTNERS_PER_TASK = 512


def side_by_side(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows ``(b, part, a, text)``: each ``b``'s own text with ``a`` null, then those of its partners ``a``.

    ``texts`` has ``id`` and ``text``, ``pairs`` is a staged table with distinct ``a`` and ``b``.  Rows of one
    ``b`` and ``part`` follow each other in one partition.  A ``b`` with many partners is sent to several parts,
    so that none holds more than a few hundred texts.
    """
    kind = pairs.schema["a"].dataType.simpleString()
    parts = (F.floor((F.count("*") - 1) / PARTNERS_PER_TASK) + 1).cast("int")
    heads = staged(pairs.groupBy("b").agg(parts.alias("parts")), "heads")
    tails = staged(pairs.join(sized(heads), "b").select("a", "b", F.pmod(F.hash("a"), "parts").alias("part")), "tails")
    sent = texts.join(sized(tails), texts["id"] == tails["a"]).select("b", "part", "a", "text")
    kept = texts.join(sized(heads), texts["id"] == heads["b"]).select(
        "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast(kind).alias("a"), "text")
    return sent.unionByName(kept).repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())
