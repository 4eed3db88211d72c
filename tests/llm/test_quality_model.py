"""The grade model: held-out accuracy on the labelled sample documents, and texts with nothing to grade."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.llm import quality_model as q


def test_held_out_grades(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    grades = labels.select("doc_id", q.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    model = q.fit(docs, grades.where("doc_id % 3 != 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    rated = q.graded(docs.join(grades.where("doc_id % 3 = 0"), "doc_id"), model, 2).cache()
    kept = {r.grade: r.kept for r in rated.groupBy("grade").agg(
        F.avg((F.col("rating.tail") >= 0.5).cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.99 and kept[0] < 0.4 and kept[1] < 0.5
    assert rated.where("lang = 'en' AND grade = 1 AND rating.tail >= 0.5").count() == 0


def test_odd_texts(spark):
    # Made-up ratings: texts of "good" words and of "bad" ones.
    rows = [(i, ("good fine " if i % 2 else "bad poor ") * (i % 7 + 1), i % 2, "x") for i in range(60)]
    odd = [(100, None, 1, "x"), (101, "", 0, "x"), (102, " \n", 1, "x"), (None, "good", 1, "x"), (103, "good " * 50_000, None, "x"), (104, "a", 1, "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, grade int, rating string")
    model = q.fit(df.drop("grade", "rating"), df.select("doc_id", "grade"))
    out = {r.doc_id: r.q for r in q.graded(df, model, 1, name="q").collect()}
    assert len(out) == len(rows) + len(odd)
    assert all((out[i].tail > 0.5) == bool(i % 2) for i in range(60)) and out[103].tail > 0.5
    assert [tuple(out[i]) for i in (100, 101, 102)] == [(0.0, 0.0)] * 3
    assert q.graded(df.limit(0), model, 1, name="q").collect() == []
    none = q.fit(df.limit(0), df.select("doc_id", "grade"))
    assert all(tuple(r.q) == (0.0, 0.0) for r in q.graded(df, none, 1, name="q").collect())


def test_a_few_telling_words_decide_long_texts(spark):
    # Made-up ratings: every other text has one of three insults among 300 random words.
    plain = lambda i: " ".join(f"w{random.Random(1000 * i + k).randrange(5000)}" for k in range(300))
    rows = [(i, plain(i) + (f" {('fool', 'Dolt', 'knave')[i % 3]}, " if i % 2 else ""), i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, insult int")
    grades = df.select("doc_id", (1 - F.col("insult")).alias("grade"))
    out = q.graded(df.where("doc_id >= 800"), q.fit(df, grades.where("doc_id < 800")), 1)
    assert out.where((F.col("rating.tail") >= 0.5) == (F.col("insult") == 1)).count() == 0


def test_only_features_of_texts_reach_the_driver(spark, monkeypatch):
    # Made-up ratings of texts whose words are all different, so no word tells anything.
    df = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 500), k -> hex(1000 * id + k))) AS text", "int(id % 2) AS grade")
    tables, collect = [], type(df).toArrow
    monkeypatch.setattr(type(df), "toArrow", lambda rows: tables.append(collect(rows)) or tables[-1])
    assert not len(q.fit(df, df).telling)
    features = sum(len(x) for t in tables if "slots" in t.column_names for x in t.column("slots"))
    assert features > 200 * 500 and sum(t.nbytes for t in tables) < 8.5 * features
