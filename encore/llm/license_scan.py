"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with known notices.

Two logistic regressions on hashed words read each paragraph.  The first, on the single words that notices consist
of, tells notices from other text.  It learns from varied copies of the notices below, and from half of all paragraphs
of the corpus as the unknown class; how sure it has to be is set on the other half.  Paragraphs with the same such words
count as one with a weight, so that all of them can take part.  The second regression, on single words and pairs, names the
licence family of what the first lets through.  A find counts only if the paragraph also holds most of a notice of that family.  Neighbouring lines are also read joined, since notices are often wrapped.  All calculations are DataFrame columns.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from encore.llm.tables import staged
from encore.llm.text_columns import WORD, ascii_lower, let, unit_hash

# Short public notices by which works state their licence, by family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "BSD": ["Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
COPIES = 40
FEATURES = 1 << 12


def licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: dict[str, list[str]] = NOTICES,
             alike: float = 0.7, false_finds: float = 0.001) -> DataFrame:
    """The licence notices in the texts: ``(id_column, paragraph int, licence, probability, likeness, notice)``.

    ``paragraph`` is the notice's first line, counted from 0 over all lines.  A notice may be wrapped over lines,
    but not over one without a word; of overlapping finds the most alike and then shortest counts.  ``likeness`` is the share of a known notice's
    word pairs that the paragraph has, ``alike`` at least.  Of paragraphs without a notice, about ``false_finds``
    may pass the classifier before that comparison.  Texts without a notice have no row; null texts have none.
    """
    lines = F.posexplode(F.split(F.col(text_column), "\n")).alias("paragraph", "notice")
    paragraphs = docs.select(F.col(id_column).alias("id"), lines).where(F.col("notice").rlike(WORD))
    longest = max(len(text.split()) for texts in notices.values() for text in texts)
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    stretches = rows.select("id", "row", F.explode(_stretches(F.col("text"), longest)).alias("s")).select("id", "row", "s.*")
    spark, families = docs.sparkSession, list(notices)
    known = spark.createDataFrame([(k, text) for k, f in enumerate(families) for text in notices[f]], "family int, text string")

    likeness = {f: _likeness(F.col("words"), notices[f]) for f in families}
    telling = sorted({word for texts in notices.values() for text in texts for word in re.split(r"\W+", text.lower(), flags=re.ASCII) if word})
    single_words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("notice"), r"\W+"), lambda word: word.isin(telling))))
    # Every paragraph that is no notice, by the words that the first regression sees; null stands for notices.
    signs = sorted(set().union(*[_signs(text, alike) for texts in notices.values() for text in texts]))
    closest = let(_terms(F.col("notice")), lambda terms: F.greatest(*[_likeness(terms, texts) for texts in notices.values()], F.lit(0.0)))
    unlike = let(single_words, lambda words: F.when(~F.exists(words, lambda word: word.isin(signs)) | (closest < alike), words))
    unknown = paragraphs.select(unlike.alias("single"), (unit_hash(F.col("notice"), F.lit(4)) < 0.5).alias("taught"))
    unknown = staged(unknown.groupBy("single", "taught").agg(F.count("*").alias("n")), "unknown").dropna()
    taught = unknown.where("taught").agg(F.sum("n")).first()[0] or 1
    # Copies of the notices lack up to a third of their words.
    copies = known.select("family", "text", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    kept = F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word, i: unit_hash(word, i, F.col("copy")) >= F.col("copy") / (3 * COPIES))
    copies = staged(copies.select(F.col("family").cast("double").alias("label"), F.array_join(kept, " ").alias("notice")), "copies")

    single = HashingTF(inputCol="single", outputCol="features", numFeatures=FEATURES, binary=True)
    several = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    # Both classes weigh the same, however large the corpus is.
    each = COPIES * sum(map(len, notices.values())) / taught
    training = copies.select(single_words.alias("single"), F.lit(1.0).alias("label"), F.lit(1.0).alias("weight")).unionByName(
        unknown.where("taught").select("single", F.lit(0.0).alias("label"), (F.col("n") * each).alias("weight")))
    spotter = LogisticRegression(family="binomial", maxIter=12, regParam=0.001, weightCol="weight").fit(
        staged(single.transform(training).select("label", "weight", "features"), "training"))
    namer = LogisticRegression(family="multinomial", maxIter=12, regParam=0.001).fit(
        staged(several.transform(copies.withColumn("words", _terms(F.col("notice")))).select("label", "features"), "training"))
    # The coalesce keeps Spark from adding a null check that would run the model a second time.
    sure = F.coalesce(vector_to_array("probability")[1], F.lit(0.0))
    spotted = lambda rows: spotter.transform(single.transform(rows))
    # Counted in steps, so that no task holds a value for every paragraph.
    steps = spotted(unknown.where("not taught")).groupBy(F.round(sure, 4).alias("sure")).agg(F.sum("n").alias("n"))
    least = steps.agg(F.percentile("sure", F.lit(1 - false_finds), F.col("n"))).first()[0]

    found = spotted(stretches.withColumn("single", single_words)).where(sure > min(max(least or 0.0, 0.5), 0.99))
    found = staged(found.select("id", "row", "paragraph", "last", "notice", _terms(F.col("notice")).alias("words"), sure.alias("sure")), "notices")
    found = namer.transform(several.transform(found)).withColumn("named", vector_to_array("probability"))
    # Written before the comparison, which would otherwise run the model again for each family.
    found = staged(found.select("id", "row", "paragraph", "last", "notice", "words", "sure", "named"), "named").withColumn("p", F.array_max("named"))
    family = F.element_at(F.array(*map(F.lit, families)), F.array_position("named", F.col("p")).cast("int"))
    like = F.coalesce(*[F.when(F.col("licence") == f, likeness[f]) for f in families])
    found = found.withColumn("licence", family).withColumn("likeness", like).where(F.col("likeness") >= alike)
    # A find stays if no better one has any of its lines.
    rank = F.struct("likeness", (F.col("paragraph") - F.col("last")).alias("shortness"))
    lines = found.withColumn("rank", rank).withColumn("line", F.explode(F.sequence("paragraph", "last")))
    lines = lines.withColumn("best", F.max("rank").over(Window.partitionBy("row", "licence", "line")))
    found = lines.withColumn("wins", F.min(F.col("rank") == F.col("best")).over(Window.partitionBy("row", "licence", "paragraph", "last")))
    return found.where(F.col("wins") & (F.col("line") == F.col("paragraph"))).select(
        F.col("id").alias(id_column), "paragraph", "licence", (F.col("sure") * F.col("p")).alias("probability"), "likeness", "notice")


def _stretches(text: Column, longest: int) -> Column:
    """Each line with a word, and the neighbouring lines over which a notice of ``longest`` words may be wrapped.

    Of joined lines, the first and last are cut to the ``longest`` words next to the others.
    """
    kind = "array<struct<last:int,notice:string>>"
    cut = lambda line: F.array_join(F.slice(line, 1, longest), " ")

    def joined(lines: Column, line: Column, i: Column) -> Column:
        tail = F.array_join(F.slice(line, F.greatest(F.size(line) - longest, F.lit(0)) + 1, longest), " ")
        start = F.struct(F.lit(0).alias("n"), tail.alias("text"), F.array().cast(kind).alias("out"))

        def add(s: Column, following: Column) -> Column:
            text = F.concat_ws("\n", s["text"], cut(following))
            last = (i + F.size(s["out"]) + 1).cast("int")
            longer = F.struct((s["n"] + F.size(following)).alias("n"), text.alias("text"), F.concat(
                s["out"], F.array(F.struct(last.alias("last"), text.alias("notice")))).alias("out"))
            closed = F.struct(F.lit(longest).alias("n"), s["text"].alias("text"), s["out"].alias("out"))
            return F.when((s["n"] < longest) & (F.size(following) > 0), longer).otherwise(closed)

        return F.aggregate(F.slice(lines, i + 2, F.lit(longest)), start, add, lambda s: s["out"])

    def every(raw: Column) -> Column:
        words = F.transform(raw, lambda line: F.regexp_extract_all(line, F.lit(WORD), F.lit(0)))
        alone = lambda i: F.array(F.struct(i.cast("int").alias("last"), F.get(raw, i).alias("notice"))).cast(kind)
        return let(words, lambda lines: F.flatten(F.transform(lines, lambda line, i: F.when(F.size(line) > 0, F.transform(
            F.concat(alone(i), joined(lines, line, i)), lambda s: F.struct(i.alias("paragraph"), s["last"], s["notice"]))).otherwise(
                F.array().cast("array<struct<paragraph:int,last:int,notice:string>>")))))

    return let(F.split(text, "\n"), every)


def _terms(text: Column) -> Column:
    """Single words and word pairs, without punctuation; ASCII case is ignored."""
    def with_pairs(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
        return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))

    return let(F.regexp_extract_all(ascii_lower(text), F.lit(r"[\w.+-]*\w"), F.lit(0)), with_pairs)


def _likeness(terms: Column, notices: list[str]) -> Column:
    """The largest share of a notice's word pairs among ``terms``."""
    shares = []
    for notice in notices:
        pairs = _word_pairs(notice)
        shares.append(F.size(F.array_intersect(terms, F.array(*map(F.lit, pairs)))) / len(pairs))
    return F.greatest(*shares, F.lit(0.0))


def _word_pairs(notice: str) -> list[str]:
    words = [word.strip(".,;:()\"") for word in notice.lower().split()]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _signs(notice: str, alike: float) -> set[str]:
    """Long words of a notice of which every text has one that shares ``alike`` of its word pairs."""
    left, signs = set(_word_pairs(notice)), set()
    most, pieces = alike * len(left), lambda pair: re.split(r"\W+", pair, flags=re.ASCII)
    for word in sorted({word for pair in left for word in pieces(pair) if word}, key=lambda word: (-len(word), word)):
        if len(left) < most:
            break
        signs.add(word)
        left = {pair for pair in left if word not in pieces(pair)}
    return signs
