"""Quality rules for texts, with cutoffs that are proven to reject few good texts.

Each rule rejects texts on which a measure is above a cutoff.  Labelled good texts show how many of them a
cutoff would reject.  An exact binomial test per language, rule and cutoff then says whether the true share can
still be above the limit, and the strictest cutoff that passes is used.  All calculations are DataFrame columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from encore.llm.tables import sized, staged
from encore.llm.text_columns import BLANKS, WORD, word_list

SYMBOLS = "#*$%&|<>"
WINDOW = 5
RULES = ("symbols", "capitals", "repeated_lines", "repeated_words")
# From lenient to strict.  A cutoff counts only if all more lenient ones pass too, so trying many costs nothing.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.02)


def measured(docs: DataFrame, text_column: str = "text", name: str = "m") -> DataFrame:
    """``docs`` with a struct ``name`` of measures; those of a null or wordless text are all 0.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (words in runs of five words that
    the text has twice or more).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    size = lambda column: F.length(column).cast("long")
    without = lambda signs: size(text) - size(F.translate(text, signs, ""))
    docs = docs.withColumn("words_", word_list(text)).withColumn("lines_", lines)
    starts = F.when(F.size("words_") >= WINDOW, F.sequence(F.lit(1), F.size("words_") - (WINDOW - 1)))
    docs = docs.withColumn("runs_", F.transform(starts, lambda i: F.xxhash64(F.slice(F.col("words_"), i, WINDOW))))
    repeats = F.size(F.array_distinct("runs_")) < F.size("runs_")
    # Runs by hash: equal ones become neighbours.
    docs = docs.withColumn("sorted_", F.when(repeats, F.array_sort(F.transform("runs_", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda x, i: F.coalesce(F.get(F.col("sorted_"), i)["h"] == x["h"], F.lit(False))
    again = F.filter("sorted_", lambda x, i: near(x, i - 1) | near(x, i + 1))
    docs = docs.withColumn("again_", F.array_sort(F.transform(again, lambda x: x["i"])))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("again_", none, lambda s, i: F.struct(
        (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")), lambda s: s["n"])
    return docs.withColumn(name, F.struct(
        F.size("words_").cast("long").alias("n_words"), (size(text) - without(BLANKS)).alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"), without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        F.size("lines_").cast("long").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))).drop(
            "words_", "lines_", "runs_", "sorted_", "again_")


def share(rule: str, m: str = "m") -> Column:
    """The measure that ``rule`` limits, from 0 to 1."""
    part, whole = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
                   "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words")}[rule]
    return F.coalesce(F.try_divide(F.col(f"{m}.{part}"), F.col(f"{m}.{whole}")), F.lit(0.0))


def cutoffs(good: DataFrame, stratum: str = "lang", limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """The strictest safe cutoff of each rule: ``(stratum, rule, cutoff, n long, rejected long)``.

    ``good`` holds labelled good texts with their measures ``m``.  With probability ``1 - risk``, no stratum
    loses more than ``limit`` of its good texts to all rules together: each rule may take an equal part of the
    limit, and the risk is divided by the number of strata and rules.  A rule has no row where no cutoff is safe,
    for example with few labelled texts.
    """
    tries = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), (share(r) > c).alias("over"))
                      for r in RULES for c in CUTOFFS])
    cells = good.select(F.col(stratum).alias("stratum"), F.explode(tries).alias("t")).groupBy(
        "stratum", "t.rule", "t.cutoff").agg(F.count("*").alias("n"), F.sum(F.col("t.over").cast("long")).alias("rejected"))
    cells = staged(cells, "cells")
    strata = max(1, cells.select("stratum").distinct().count())
    part = limit / len(RULES)
    tail = binomial_tail(F.col("n"), F.col("rejected"), part)
    cells = cells.withColumn("safe", tail <= risk / (strata * len(RULES)))
    lenient_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    return cells.withColumn("safe", F.min("safe").over(lenient_first)).where("safe").groupBy("stratum", "rule").agg(
        F.min_by(F.struct("cutoff", "n", "rejected"), "cutoff").alias("c")).select("stratum", "rule", "c.*")


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The exact probability of ``k`` or fewer hits among ``n`` with chance ``p`` each; 1 where ``k`` is above the mean.

    The terms are added up as logarithms, which stay in range for any ``n``.
    """
    odds = math.log(p / (1 - p))
    first = n * math.log(1 - p)
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + odds
        high = F.greatest(term, s["sum"])
        return F.struct(term.alias("term"), (high + F.log(F.exp(term - high) + F.exp(s["sum"] - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k > n * p, 1.0).otherwise(F.exp(F.aggregate(steps, start, add, lambda s: s["sum"])))


def judged(rows: DataFrame, limits: DataFrame, stratum: str = "lang", name: str = "passed") -> DataFrame:
    """``rows``, which have measures ``m``, with ``name``: false if a share is above the cutoff of its stratum."""
    table = limits.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs_"))
    joined = rows.join(sized(staged(table, "cutoffs")), rows[stratum].eqNullSafe(F.col("stratum")), "left")
    over = [F.coalesce(share(r) > F.col("cutoffs_")[r], F.lit(False)) for r in RULES]
    verdict = ~(over[0] | over[1] | over[2] | over[3])
    return joined.select(*[rows[c] for c in rows.columns], verdict.alias(name))
