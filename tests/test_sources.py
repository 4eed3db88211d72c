"""Readers, staging, quarantine, layouts and result order on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators.relational import sort_composite, sort_rows
from encore.operators.sinks import TableStore, reset_tables, write_distributed
from encore.session import fresh_work_dir


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i, t) for i, t in enumerate(texts)],
                                 "file_path string, line_no int, line string")


LINES = [
    '{"song":"A \\u00e9 \\/ B","sessionId":"139","itemInSession":3,"userId":"","ts":1541106106796,'
    '"length":2.5,"registration":1.5E12}',
    '{"firstname":"Lower","extra":1,"length":-2.5,"userId":"7"}',
    "",
    "   \t",
    '{"song":"cut sh',
    "[1, 2]",
    "42",
    '{"song":"x"} trailing',
    "null",
]


def test_reset_and_distributed_layouts(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-layouts"))
    reset_tables(store, {"time": "start_time timestamp_ntz, hour int", "users": "user_id int"})
    assert store.read("time").count() == 0 and store.read("users").columns == ["user_id"]
    rows = spark.createDataFrame([(dt.datetime(2018, 11, 1, h), h) for h in range(24)],
                                 "start_time timestamp_ntz, hour int")
    write_distributed(store, "time", rows, "start_time", "start_time", buckets=4)
    assert store.read("time").count() == 24
    users = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "user_id int")
    write_distributed(store, "users", users, None, "user_id")
    assert sorted(r.user_id for r in store.read("users").collect()) == [1, 3, 5, 9]
    assert len(store.versions("time")) == 2


def test_result_order(spark):
    df = spark.createDataFrame([("8", 2), ("10", 1), ("10", 0), ("9", 5)], "user_id string, session_id int")
    assert [tuple(r) for r in sort_composite(df, ["user_id", "session_id"]).collect()] == [
        ("10", 0), ("10", 1), ("8", 2), ("9", 5)]
    assert [r.session_id for r in sort_rows(df, "session_id", descending=True).collect()] == [5, 2, 1, 0]


def test_appends_must_fit_the_table(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-append"))
    store.write("users", spark.range(2).selectExpr("id AS user_id", "'free' AS level"))
    store.write("users", spark.range(2).selectExpr("'paid' AS level", "id AS user_id"), "append")
    for wrong in (["id AS user", "'free' AS level"], ["id AS user_id"], ["'1' AS user_id", "'free' AS level"]):
        with pytest.raises(ValueError, match="do not fit table users"):
            store.write("users", spark.range(2).selectExpr(*wrong), "append")
    assert sorted(tuple(r) for r in store.read("users").collect()) == [(0, "free"), (0, "paid"), (1, "free"), (1, "paid")]


def test_folder_values_keep_empty_text_and_null_apart(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-folders"))
    rows = [("", 1), (None, 2), ("AR/1=%", 3), ("\x01", 4), ("\x01x", 5), (" ", 6)]
    df = spark.createDataFrame(rows, "artist_id string, n int")
    store.write("songs", df, partition_by=["artist_id"])
    store.write("songs", df, "append", partition_by=["artist_id"])
    read = store.read("songs", schema="n int, artist_id string")
    assert sorted(map(str, (tuple(r) for r in read.select("artist_id", "n").collect()))) == sorted(str(r) for r in rows * 2)
    plan = read.where("artist_id = ''")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and read.where("artist_id = ''").count() == 2
