"""Mixing the sources of a corpus to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from encore.llm.tables import sized, staged
from encore.llm.text_columns import unit_hash, word_count

MOST_REPEATS = 2.0


def source_rates(docs: DataFrame, weights: list[float], share: float = 1.5, source_column: str = "source",
                 text_column: str = "text", most: float = MOST_REPEATS) -> DataFrame:
    """How often to repeat each source: ``(source, source_size long, target double, rate double)``.

    Sizes are words.  The sources in code-point order, null last, weigh ``weights`` in turn.  They share
    ``share`` times all words by weight, but none gets more than ``most`` times its own size; what is left over
    goes to the others by weight.  There is one row per source, which is all that is ever sorted in one place.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(word_count(F.col(text_column))).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    rows = rows.withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight.  The level is the first at which one doesn't.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("place", F.row_number().over(order))
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    rows = rows.withColumn("level", F.min(free).over(everything)["level"])
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0))


def with_copies(docs: DataFrame, rates: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                name: str = "mix", seed: int = 11) -> DataFrame:
    """``docs`` with a struct ``name``: its source's ``source_size``, ``target`` and ``rate``, and its ``copies``.

    A document gets the whole part of the rate, and one more copy with the fraction as probability.  The draw
    hangs on the id and the seed alone, so reruns agree, and rows with the same id get the same copies.
    """
    plan = sized(staged(rates, "rates").select(F.struct("*").alias(f"{name}_of")))
    joined = docs.join(plan, docs[source_column].eqNullSafe(F.col(f"{name}_of.source")), "left")
    rate = F.col(f"{name}_of.rate")
    copies = F.floor(rate) + (unit_hash(F.col(id_column), F.lit(seed)) < rate - F.floor(rate)).cast("int")
    return joined.select(*[docs[c] for c in docs.columns], F.struct(
        F.col(f"{name}_of.source_size"), F.col(f"{name}_of.target"), rate, copies.cast("int").alias("copies")).alias(name))


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, **columns: str) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its copies say, with the same columns."""
    names = {k: v for k, v in columns.items() if k in ("source_column", "text_column")}
    rates = source_rates(docs, weights, share, **names)
    rows = with_copies(docs, rates, name="mix_", **{k: v for k, v in columns.items() if k != "text_column"})
    each: Column = F.explode(F.array_repeat(F.lit(1), F.col("mix_.copies")))
    return rows.withColumn("mix_", each).drop("mix_")
