"""Listening reports over a data set's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import new_store, table
from encore.operators import reports


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's played songs, ranked by their number of plays, with their number of listeners."""
    store = new_store(spark, "song_popularity")
    store.write("song_play_counts", reports.song_play_counts(table(spark, data_dir, "activity_log"), table(spark, data_dir, "song_records")))
    return reports.ranked_by_count(store.read("song_play_counts"), "play_count")


def track_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalogue songs each match rule of the star loads finds for every track played, to show gaps and doubles."""
    return reports.track_matches(table(spark, data_dir, "activity_log"), table(spark, data_dir, "song_records"))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's level over time, one row per unbroken span on a level."""
    return reports.level_history(table(spark, data_dir, "activity_log"))


SONG_POPULARITY_SQL = """
WITH plays AS (
    SELECT DISTINCT song, artist, ts, CAST(NULLIF(userId, '') AS BIGINT) AS user, sessionId FROM activity_log WHERE page = 'NextSong'
), songs AS (SELECT DISTINCT song_id, title, artist_name FROM song_records WHERE song_id IS NOT NULL)
SELECT song_id, title, artist_name, count(*) AS play_count, count(DISTINCT user) AS listener_count,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM plays JOIN songs ON song = title AND artist = artist_name
GROUP BY song_id, title, artist_name
"""

TRACK_MATCH_REPORT_SQL = """
SELECT a.song, a.artist, a.length, a.play_count, count(DISTINCT s.song_id) AS by_title,
       count(DISTINCT s.song_id) FILTER (s.artist_name = a.artist) AS by_artist,
       count(DISTINCT s.song_id) FILTER (s.artist_name = a.artist
           AND CAST(s.duration AS DECIMAL(18,0)) = CAST(a.length AS DECIMAL(18,0))) AS by_rounded_length,
       count(DISTINCT s.song_id) FILTER (s.artist_name = a.artist AND s.duration = a.length) AS by_exact_length
FROM (SELECT song, artist, length, count(*) AS play_count FROM activity_log WHERE page = 'NextSong' GROUP BY ALL) a
LEFT JOIN song_records s ON s.title = a.song
GROUP BY a.song, a.artist, a.length, a.play_count
"""

USER_LEVEL_HISTORY_SQL = """
WITH plays AS (
    SELECT CAST(userId AS BIGINT) AS user_id, ts, last(level ORDER BY file_path, line_no) AS level
    FROM activity_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1, 2
), starts AS (
    SELECT *, lag(ts) OVER w IS NULL OR lag(level) OVER w IS DISTINCT FROM level AS new FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to, level
FROM starts WHERE new
"""
