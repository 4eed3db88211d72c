"""Joins, fact and dimension builders, merges, keyed tables and checks on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.operators import dimensions as dims
from encore.operators import keyed
from encore.operators.relational import preview, sort_composite, tasks_for
from encore.operators.sinks import TableStore, insert_ignore, load_dimension, upsert
from encore.session import fresh_work_dir
from encore.streaming.songplays import with_ids
from helpers import log_df, play


def test_user_changing_level(spark):
    events = log_df(spark, [play(level="free", line_no=0), play(level="paid", line_no=1),
                            play(user="11", page="Home", line_no=2)])
    latest = dims.users_latest(events).collect()
    assert [(r.user_id, r.level) for r in latest] == [(10, "paid")]
    assert dims.users_distinct_keyed(events).count() == 2
    assert dims.users_distinct(events).count() == 2


def test_logged_out_play_has_null_user(spark):
    events = log_df(spark, [play(user="")])
    assert dims.users_distinct(events, "int").first().user_id is None
    assert dims.users_distinct(events).first().user_id == ""
    assert dims.users_distinct_keyed(events).count() == 0


def test_time_first_takes_hour_of_first_arrival(spark):
    events = log_df(spark, [
        play(ts=1541106106796, file_path="log_data/a.json", line_no=0),   # 21:01 UTC
        play(ts=1541030400000, file_path="log_data/a.json", line_no=1)])  # 00:00 UTC, earlier
    row = dims.time_first(events).first()
    assert (str(row.start_time), row.hour, row.weekday) == ("2018-11-01", 21, "Thursday")


def test_load_dimension_modes(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-load-dim"))
    rows = spark.createDataFrame([(1, "a")], "user_id int, first_name string")
    load_dimension(store, "users", rows, "append")
    load_dimension(store, "users", rows, "append")
    assert store.read("users").count() == 2
    load_dimension(store, "users", rows, "truncate_insert")
    load_dimension(store, "users", rows, "truncate_insert")
    assert store.read("users").count() == 1
    before = store.path("users")
    with pytest.raises(ValueError):
        load_dimension(store, "users", rows, "merge")
    assert store.path("users") == before


def test_keyed_tables_latest_wins_and_lookups_prune(spark):
    csv = spark.createDataFrame([
        ("Band A", "Ann", "F", "10", "Lee", "100.5", "free", "X", "7", "Tune", "3", "d1.csv", 0),
        ("Band B", "Ann", "F", "2", "Lee", "495.3073", "free", "X", "7", "Hymn", "3", "d1.csv", 1),
        ("Band C", "Ann", "F", "10", "Lee", "1.0", "free", "X", "7", "Late", "3", "d2.csv", 0),
        ("Band A", "Bo", "M", "0", "Lee", "1.0", "free", "X", "8", "Tune", "4", "d2.csv", 1),
        ("Band A", "Bo", "M", "1", "Lee", "1.0", "free", "X", "8", "Tune", "4", "d2.csv", 2),
        ("Band A", "Ann", "F", "0", "Lee", "1.0", "free", "X", "9", "Tune", "5", "d2.csv", 3),
        ("", "Cy", "M", "0", "Ng", "1.0", "free", "X", "9", "Tune", "6", "d2.csv", 4),
    ], "artist string, firstName string, gender string, itemInSession string, lastName string, "
       "length string, level string, location string, sessionId string, song string, userId string, "
       "file_name string, line_no int")
    store = TableStore(spark, fresh_work_dir(spark, "test-keyed"))
    keyed.build_lookup_tables(store, keyed.play_history_extract(csv), buckets=8)
    one = keyed.song_at_session_item(store, 7, 10).collect()
    assert [(r.artist, r.song_title) for r in one] == [("Band C", "Late")]
    playlist = keyed.session_playlist(store, 3, 7).collect()
    assert [r.itemInSession for r in playlist] == [2, 10]
    listeners = keyed.song_listeners(store, "Tune").collect()
    assert [tuple(r) for r in listeners] == [("Ann", "Lee"), ("Bo", "Lee"), ("Ann", "Lee")]
    plan = keyed.song_listeners(store, "Tune")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert keyed.song_at_session_item(store, 7, 2).first().song_length == pytest.approx(
        495.30731201171875)


def test_preview_is_repeatable_key_order(spark):
    df = spark.createDataFrame([("SO3",), ("SO1",), ("SO2",)], "song_id string")
    assert [r.song_id for r in preview(df, "song_id", 2).collect()] == ["SO1", "SO2"]
    assert preview(df, "song_id", 0).count() == 0


def test_upsert_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows = spark.createDataFrame([(2, "c", 0), (2, "d", 1), (3, "e", 0)], "k int, v string, o int")
    got = sorted(tuple(r) for r in upsert(target, rows, ["k"], ["o"]).collect())
    assert got == [(1, "a"), (2, "d"), (3, "e")]
    kept = sorted(tuple(r) for r in insert_ignore(target, rows, ["k"], ["o"]).collect())
    assert kept == [(1, "a"), (2, "b"), (3, "e")]


def test_results_do_not_depend_on_partition_count(spark, small):
    from encore.jobs.dimensions import oltp_users_merge, time_first
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, time_first(spark, small).collect()))
        b = sorted(map(tuple, oltp_users_merge(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert a == sorted(map(tuple, time_first(spark, small).collect()))
        assert b == sorted(map(tuple, oltp_users_merge(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_where_the_plan_filters_the_log(spark, small):
    from encore.jobs.quality import check_references
    plan = check_references(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_sort_is_shared_by_more_tasks_for_more_rows(spark):
    rows = spark.range(1000).select(F.lit("7").alias("user_id"), F.lit(1).alias("session_id"), (F.col("id") * 7 % 1000).alias("start_time"))
    tasks = tasks_for(rows, 100)
    ordered = sort_composite(rows, ["user_id", "session_id", "start_time"], tasks)
    sizes = [n for n in ordered.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert len(sizes) > 8 and max(sizes) < 250
    assert [r.start_time for r in ordered.collect()] == list(range(1000))


def test_instants_are_told_apart_by_more_tasks_for_more_plays(spark, monkeypatch):
    monkeypatch.setattr(dims, "INSTANTS", 100)
    events = spark.range(2000).select(F.lit("NextSong").alias("page"), (F.col("id") % 1000 * 86_400_000).alias("ts"))
    rows = dims.time_from_plays(events)
    sizes = [n for n in rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert sum(sizes) == 1000 and len(sizes) > 8 and max(sizes) < 250


def test_stream_ids_need_no_shuffle(spark):
    rows = with_ids(spark.range(0, 1000, 1, 7), 5 << 40)
    ids = [r.songplay_id for r in rows.collect()]
    assert len(set(ids)) == 1000 and min(ids) == 5 << 40 and max(ids) < 6 << 40
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
