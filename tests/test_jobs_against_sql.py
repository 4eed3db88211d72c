"""Each data-set job against SQL that states its expected result, run in DuckDB, over the smallest data set
and over the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from encore.jobs import dimensions as d
from encore.jobs import facts
from encore.jobs import lookups as lk
from encore.jobs import quality as q
from encore.jobs import reports
from encore.jobs import staging as st
from conftest import assert_same_rows

CASES = [
    (d.users_distinct_keyed, d.USERS_DISTINCT_KEYED_SQL),
    (d.users_distinct, d.USERS_DISTINCT_SQL),
    (d.users_distinct_refresh, d.USERS_DISTINCT_REFRESH_SQL),
    (d.songs_distinct_keyed, d.SONGS_DISTINCT_KEYED_SQL),
    (d.songs_distinct, d.SONGS_DISTINCT_SQL),
    (d.songs_distinct_refresh, d.SONGS_DISTINCT_REFRESH_SQL),
    (d.artists_distinct_keyed, d.ARTISTS_DISTINCT_KEYED_SQL),
    (d.artists_distinct, d.ARTISTS_DISTINCT_SQL),
    (d.artists_distinct_refresh, d.ARTISTS_DISTINCT_REFRESH_SQL),
    (d.time_first, d.TIME_FIRST_SQL),
    (d.time_from_plays, d.TIME_FROM_PLAYS_SQL),
    (d.time_from_fact_warehouse, d.TIME_FROM_FACT_WAREHOUSE_SQL),
    (d.time_from_fact_refresh, d.TIME_FROM_FACT_REFRESH_SQL),
    (d.songplay_id_repeats, d.SONGPLAY_ID_REPEATS_SQL),
    (d.load_dimension, d.LOAD_DIMENSION_SQL),
    (d.load_from_select, d.LOAD_FROM_SELECT_SQL),
    (d.oltp_users_merge, d.OLTP_USERS_MERGE_SQL),
    (d.oltp_songs_merge, d.OLTP_SONGS_MERGE_SQL),
    (d.oltp_artists_merge, d.OLTP_ARTISTS_MERGE_SQL),
    (d.preview, d.PREVIEW_SQL),
    (d.find_song, d.FIND_SONG_SQL),
    (reports.song_popularity, reports.SONG_POPULARITY_SQL),
    (reports.track_match_report, reports.TRACK_MATCH_REPORT_SQL),
    (reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    (q.quality_gate, q.QUALITY_GATE_SQL),
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_references, q.CHECK_REFERENCES_SQL),
    (q.check_max_length, q.CHECK_MAX_LENGTH_SQL),
    (st.refresh_stage_events, st.REFRESH_STAGE_EVENTS_SQL),
    (st.warehouse_stage_events, st.WAREHOUSE_STAGE_EVENTS_SQL),
    (st.log_line_quarantine, st.LOG_LINE_QUARANTINE_SQL),
    (st.refresh_stage_songs, st.REFRESH_STAGE_SONGS_SQL),
    (st.warehouse_stage_songs, st.WAREHOUSE_STAGE_SONGS_SQL),
    (lk.session_item_table, lk.SESSION_ITEM_TABLE_SQL),
    (lk.user_session_table, lk.USER_SESSION_TABLE_SQL),
    (lk.song_listeners_table, lk.SONG_LISTENERS_TABLE_SQL),
    (lk.song_at_session_item, lk.SONG_AT_SESSION_ITEM_SQL),
    (lk.session_playlist, lk.SESSION_PLAYLIST_SQL),
    (lk.song_listeners, lk.SONG_LISTENERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sorted_plays_match_sql_and_have_ids(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = facts.songplays_sorted(spark, data_dir)
    assert_same_rows(rows.drop("songplay_id"), data_dir, facts.SONGPLAYS_SORTED_SQL)
    assert rows.select("songplay_id").distinct().count() == rows.count()


def test_sorted_plays_follow_user_text_then_session(spark, data_root):
    rows = facts.songplays_sorted(spark, os.path.join(data_root, "sf0.001")).collect()
    keys = [(r.user_id or "", r.session_id or 0) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) > 1
