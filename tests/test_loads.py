"""End-to-end loads and streams on small JSON and CSV files the tests write."""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from encore.operators.sinks import TableStore
from encore.plans import lookup
from encore.operators.dimensions import songs_distinct
from encore.session import fresh_work_dir
from encore.streaming import session_items, songplays, users
from helpers import LOG_KEYS, play, record

SONG_KEYS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
             "artist_name", "song_id", "title", "duration", "year"]
CSV_KEYS = [k for k in LOG_KEYS if k != "userAgent"]


def _write_json(root, rel, rows, keys):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps({k: r[k] for k in keys}, ensure_ascii=False) + "\n")


def _inputs(tmp):
    """A catalogue of three files and a log of two days, with a repeated and a late line."""
    songs, logs = os.path.join(tmp, "song_data"), os.path.join(tmp, "log_data")
    _write_json(songs, "A/A/TRA.json", [record(song_id="SO1", title="Tune A", artist_id="AR1", name="Band A"),
                                        record(song_id="SO5", title="Extra", artist_id="AR5", name="Band E")],
                SONG_KEYS)
    _write_json(songs, "A/B/TRB.json", [record(song_id="SO2", title="Tune A", artist_id="AR2",
                                               name="Band B", duration=180.0)], SONG_KEYS)
    _write_json(songs, "B/A/TRC.json", [record(song_id="SO3", title="Hymn", artist_id="AR1", name="Band A",
                                               duration=99.5, lat=None, lon=None, location="")], SONG_KEYS)
    day1 = [play(song="Tune A", artist="Band A", length=200.0, ts=1541106106796, level="free"),
            play(song="Tune A", artist="Band A", length=200.0, ts=1541106106796, level="free", item=0),
            play(song="Hymn", artist="Band A", length=99.6, ts=1541106306796, level="paid", item=1),
            play(page="Home", ts=1541106406796, item=2),
            play(song="Gone", artist="Nobody", length=1.0, ts=1541106506796, user="", item=3)]
    day2 = [play(song="Tune A", artist="Band B", length=180.0, ts=1541192506796, user="12", first="Cy",
                 session=140),
            play(song="Hymn", artist="Band A", length=99.5, ts=1541106606796, level="free", item=4)]
    _write_json(logs, "2018/11/2018-11-01-events.json", day1, LOG_KEYS)
    _write_json(logs, "2018/11/2018-11-02-events.json", day2, LOG_KEYS)
    return songs, logs


@pytest.fixture(scope="module")
def inputs():
    return _inputs(tempfile.mkdtemp(prefix="encore-inputs-"))


def _land(root, rel, rows):
    _write_json(root, rel, rows, LOG_KEYS)


def test_session_item_stream_matches_latest_row(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    work = fresh_work_dir(spark, "test-stream-csv")
    store = TableStore(spark, f"{work}/tables")

    def land(name, rows):
        with open(landing / name, "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
            w.writerow(CSV_KEYS)
            for r in rows:
                w.writerow([None if r[k] is None else str(r[k]) for k in CSV_KEYS])

    def run():
        q = session_items.start_session_item_stream(spark, str(landing), store, f"{work}/ck", 1, buckets=4)
        q.awaitTermination()
        q.stop()

    land("2018-11-01-events.csv", [play(song="Old", item=1), play(song="Other", item=2)])
    run()
    land("2018-11-02-events.csv", [play(song="New", item=1)])
    run()
    got = {(r.sessionId, r.itemInSession): r.song_title for r in session_items.read_items(store).collect()}
    assert got == {(139, 1): "New", (139, 2): "Other"}


def test_command_line_runs_a_load(spark, inputs, capsys):
    from encore.__main__ import main

    songs_root, logs = inputs
    out = fresh_work_dir(spark, "test-cli")
    assert main(["refresh", "--songs", songs_root, "--logs", logs, "--out", out]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["songplays"] == "6" and printed["time"] == "6"


def test_command_line_builds_lookup_tables(spark, tmp_path, capsys):
    from encore.__main__ import main

    root = tmp_path / "csv"
    root.mkdir()
    with open(root / "2018-11-01-events.csv", "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
        w.writerow(CSV_KEYS)
        for r in [play(item=0), play(item=1), play(page="Home", item=2)]:
            w.writerow([None if r[k] is None else str(r[k]) for k in CSV_KEYS])
    assert main(["lookup", "--csv", str(root), "--out", fresh_work_dir(spark, "test-cli-lookup"),
                 "--buckets", "4"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed == {"extract": "2", "session_item": "2", "user_session": "2", "song_listeners": "1"}


def test_session_item_log_compacts_and_prunes(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    work = fresh_work_dir(spark, "test-stream-compact")
    store = TableStore(spark, f"{work}/tables")

    def land(name, rows):
        with open(landing / name, "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
            w.writerow(CSV_KEYS)
            for r in rows:
                w.writerow([None if r[k] is None else str(r[k]) for k in CSV_KEYS])

    for day, song in enumerate(["One", "Two", "Three"], start=1):
        land(f"2018-11-0{day}-events.csv", [play(song=song, item=1), play(song=song, session=200 + day)])
    q = session_items.start_session_item_stream(spark, str(landing), store, f"{work}/ck", 1, buckets=4,
                                                compact_every=2)
    q.awaitTermination()
    q.stop()
    assert len(store.versions(session_items.TABLE)) == 2   # the seed and one compaction
    got = {(r.sessionId, r.itemInSession): r.song_title for r in session_items.read_items(store).collect()}
    assert got == {(139, 1): "Three", (201, 0): "One", (202, 0): "Two", (203, 0): "Three"}
    hit = session_items.song_at_session_item(store, 139, 1)
    assert [r.song_title for r in hit.collect()] == ["Three"]
    plan = hit._jdf.queryExecution().executedPlan().toString()
    scans = plan.count("FileScan parquet")
    assert scans >= 2 and plan.count("PartitionFilters: [isnotnull(bucket") == scans


def test_every_lookup_reads_one_folder(spark, tmp_path):
    from encore.operators import keyed

    csv_rows = spark.createDataFrame(
        [("Band", "Ann", "F", str(i % 5), "Lee", "1.0", "free", "X", str(100 + i % 7), f"Song {i % 3}",
          str(i % 4), "d.csv", i) for i in range(60)],
        "artist string, firstName string, gender string, itemInSession string, lastName string, "
        "length string, level string, location string, sessionId string, song string, userId string, "
        "file_name string, line_no int")
    store = TableStore(spark, fresh_work_dir(spark, "test-pruning"))
    keyed.build_lookup_tables(store, keyed.play_history_extract(csv_rows), buckets=8)
    for df in (keyed.song_at_session_item(store, 101, 1),
               keyed.session_playlist(store, 1, 101),
               keyed.song_listeners(store, "Song 1")):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan
        files = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert files and all("PartitionFilters: [isnotnull(bucket" in line for line in files)


def test_command_line_runs_a_stream_once(spark, inputs, tmp_path):
    from encore.__main__ import main

    _, logs = inputs
    stored = str(tmp_path / "stored_users")
    spark.createDataFrame([(99, "Keep", "Me", "M", "paid")],
                          "user_id bigint, first_name string, last_name string, gender string, level string"
                          ).write.parquet(stored)
    out = fresh_work_dir(spark, "test-cli-stream")
    assert main(["stream-users", "--landing", logs, "--stored-users", stored, "--out", out,
                 "--checkpoint", f"{out}-checkpoint", "--once"]) == 0
    got = {r.user_id: r.level for r in users.read_users(TableStore(spark, out)).collect()}
    assert got == {10: "free", 12: "free", 99: "paid"}


def test_a_stopped_compaction_adds_no_rows(spark):
    from encore.streaming.keyed_state import KeyedLog

    log = KeyedLog(TableStore(spark, fresh_work_dir(spark, "test-stopped-state")), "t", ["k"], ["f", "n"])
    log.seed(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["string", "int"])
    log.read().write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(log.store.version_path("t", 2))
    log.compact()
    assert sorted(tuple(r) for r in log.store.read("t").select("k", "v").collect()) == [(1, "a"), (2, "b")]
    assert log.store.versions("t") == ["v000001", "v000003"]


def test_session_item_stream_keeps_its_first_bucket_count(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    work = fresh_work_dir(spark, "test-stream-buckets")
    store = TableStore(spark, f"{work}/tables")
    for day, (song, buckets) in enumerate([("One", 4), ("Two", 8)], start=1):
        with open(landing / f"2018-11-0{day}-events.csv", "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
            w.writerow(CSV_KEYS)
            for session in range(100, 120):
                row = play(song=song, session=session, item=1)
                w.writerow([None if row[k] is None else str(row[k]) for k in CSV_KEYS])
        q = session_items.start_session_item_stream(spark, str(landing), store, f"{work}/ck", 1,
                                                    buckets=buckets, compact_every=2)
        q.awaitTermination()
        q.stop()
    got = [(r.sessionId, r.song_title) for r in session_items.read_items(store).collect()]
    assert sorted(got) == [(session, "Two") for session in range(100, 120)]
    assert session_items.song_at_session_item(store, 111, 1).first().song_title == "Two"


def test_extract_values_keep_line_breaks(spark):
    from encore.operators.sinks import write_csv_quoted
    from encore.schemas import EXTRACT_COLUMNS

    store = TableStore(spark, fresh_work_dir(spark, "test-line-breaks"))
    rows = [tuple(f'{c} "{i}"\nnext, line' for c in EXTRACT_COLUMNS) for i in range(3)]
    write_csv_quoted(store, "extract", spark.createDataFrame(rows, lookup.EXTRACT_SCHEMA))
    assert sorted(tuple(r) for r in lookup.read_extract(store).collect()) == rows
