"""Licence notices planted among made-up paragraphs."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.llm.license_scan import NOTICES, licences


def test_planted_notices_and_odd_texts(spark):
    fill = [f"plain words number {i} about the general weather and its public version" for i in range(300)]
    texts = [f"{line}\nmore of it" for line in fill]
    planted = {1000 + k: (f, text) for k, (f, text) in enumerate((f, n[0]) for f, n in NOTICES.items())}
    rows = [(i, t, "x", 0.0) for i, t in enumerate(texts)] + [(i, f"First line\n\n{t}", "x", 0.0) for i, (_, t) in planted.items()]
    odd = [(2000, None, "x", 0.0), (2001, "", "x", 0.0), (None, "LICENSED UNDER THE MIT LICENSE", "x", 0.0), (2002, "long " * 50_000, "x", 0.0)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, words string, probability double")
    found = {(r.doc_id, r.paragraph): r.licence for r in licences(df).collect()}
    assert found == {**{(i, 2): f for i, (f, _) in planted.items()}, (None, 0): "MIT"}
    assert licences(df.limit(0)).collect() == []


def test_wrapped_notices(spark):
    wrapped = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                   "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "MIT": "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this\nsoftware and associated documentation files",
        "BSD": "# Redistribution and use in source and binary forms, with\n# or without modification, are permitted provided that"}
    rows = [(i, f"plain words number {i} about the general weather and its public version\nmore of it") for i in range(300)]
    rows += [(1000 + k, f"Some title\n{text}\nand more\n\n{text}") for k, text in enumerate(wrapped.values())]
    found = sorted((r.doc_id, r.paragraph, r.licence) for r in licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    second = [text.count("\n") + 4 for text in wrapped.values()]
    assert found == sorted((1000 + k, at, f) for k, f in enumerate(wrapped) for at in (1, second[k]))


def test_every_paragraph_counts(spark):
    kinds = F.array(*map(F.lit, ["the public version of this work", "any software", "in source form", "under other terms", "rain"]))
    plain = spark.range(25_000).select("id", F.concat(F.lit("plain line "), "id", F.lit(" with "), F.get(kinds, F.pmod(F.hash("id"), F.lit(5)))).alias("text"))
    notice = spark.createDataFrame([(-1, "Licensed under the MIT License.")], "id long, text string")
    # Every text twice changes nothing in what the paragraphs are like.
    once = plain.unionByName(notice)
    a, b = ({r.probability for r in licences(rows, "id").collect()} for rows in (once, once.unionByName(once)))
    assert max(a | b) - min(a | b) < 1e-6
