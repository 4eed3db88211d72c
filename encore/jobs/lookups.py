"""Keyed lookup-table jobs over the CSV activity export, and the three lookups.

Without parameters, each lookup job picks a key from the data so that it has
work to do: the session item logged most often, the user session with the
most items, the song with the most listeners (ties go to the smallest key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import new_store, table
from encore.operators import keyed
from encore.operators.sinks import TableStore


def _built(spark: SparkSession, data_dir: str, job: str, layout: dict) -> tuple[TableStore, DataFrame]:
    extract = keyed.play_history_extract(table(spark, data_dir, "activity_csv"))
    store = new_store(spark, job)
    _, build = keyed.BUILDERS[layout["name"]]
    keyed.write_lookup_table(store, layout, build(extract))
    return store, extract


def session_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of the play at each (sessionId, itemInSession), latest row winning."""
    store, _ = _built(spark, data_dir, "session_item_table", keyed.SESSION_ITEM)
    return keyed.read_lookup_table(store, keyed.SESSION_ITEM)


def user_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of the plays of each (userId, sessionId, itemInSession), latest row winning."""
    store, _ = _built(spark, data_dir, "user_session_table", keyed.USER_SESSION)
    return keyed.read_lookup_table(store, keyed.USER_SESSION)


def song_listeners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table of the listeners of each song, one row per (song, userId)."""
    store, _ = _built(spark, data_dir, "song_listeners_table", keyed.SONG_LISTENERS)
    return keyed.read_lookup_table(store, keyed.SONG_LISTENERS)


def song_at_session_item(spark: SparkSession, data_dir: str, session_id: int | None = None,
                         item: int | None = None) -> DataFrame:
    """Artist, title and length of the song heard at one session and item."""
    store, extract = _built(spark, data_dir, "song_at_session_item", keyed.SESSION_ITEM)
    if session_id is None:
        session_id, item = keyed.sample_lookups(extract).get("song_at_session_item", (-1, -1))
    return keyed.song_at_session_item(store, session_id, item)


def session_playlist(spark: SparkSession, data_dir: str, user_id: int | None = None,
                     session_id: int | None = None) -> DataFrame:
    """The songs one user heard in one session, in item order."""
    store, extract = _built(spark, data_dir, "session_playlist", keyed.USER_SESSION)
    if user_id is None:
        user_id, session_id = keyed.sample_lookups(extract).get("session_playlist", (-1, -1))
    return keyed.session_playlist(store, user_id, session_id)


def song_listeners(spark: SparkSession, data_dir: str, song: str | None = None) -> DataFrame:
    """First and last names of the users who listened to one song, in user id order."""
    store, extract = _built(spark, data_dir, "song_listeners", keyed.SONG_LISTENERS)
    if song is None:
        (song,) = keyed.sample_lookups(extract).get("song_listeners", ("",))
    return keyed.song_listeners(store, song)


_EXTRACT_CTE = """
e AS (
    SELECT artist, song, firstName, lastName, length, file_name, line_no,
           coalesce(TRY_CAST(trim(userId) AS INTEGER),
                    TRY_CAST(TRY_CAST(trim(userId) AS DOUBLE) AS INTEGER)) AS uid,
           coalesce(TRY_CAST(trim(sessionId) AS BIGINT),
                    TRY_CAST(TRY_CAST(trim(sessionId) AS DOUBLE) AS BIGINT)) AS sid,
           coalesce(TRY_CAST(trim(itemInSession) AS INTEGER),
                    TRY_CAST(TRY_CAST(trim(itemInSession) AS DOUBLE) AS INTEGER)) AS item
    FROM activity_csv
    WHERE artist IS NOT NULL AND artist <> ''
)"""

SESSION_ITEM_TABLE_SQL = f"""
WITH {_EXTRACT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY sid, item ORDER BY file_name DESC, line_no DESC) AS rn
      FROM e WHERE sid IS NOT NULL AND item IS NOT NULL)
SELECT sid AS sessionId, item AS itemInSession, artist, song AS song_title,
       TRY_CAST(NULLIF(trim(length), '') AS FLOAT) AS song_length
FROM r WHERE rn = 1
"""

USER_SESSION_TABLE_SQL = f"""
WITH {_EXTRACT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY uid, sid, item ORDER BY file_name DESC, line_no DESC) AS rn
      FROM e WHERE uid IS NOT NULL AND sid IS NOT NULL AND item IS NOT NULL)
SELECT uid AS userId, sid AS sessionId, item AS itemInSession, artist, song, firstName, lastName
FROM r WHERE rn = 1
"""

SONG_LISTENERS_TABLE_SQL = f"""
WITH {_EXTRACT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY song, uid ORDER BY file_name DESC, line_no DESC) AS rn
      FROM e WHERE song IS NOT NULL AND uid IS NOT NULL)
SELECT song, uid AS userId, firstName, lastName
FROM r WHERE rn = 1
"""

SONG_AT_SESSION_ITEM_SQL = f"""
WITH {_EXTRACT_CTE},
k AS (SELECT sid, item FROM e WHERE sid IS NOT NULL AND item IS NOT NULL
      GROUP BY sid, item ORDER BY count(*) DESC, sid, item LIMIT 1),
r AS (SELECT e.*, row_number() OVER (ORDER BY file_name DESC, line_no DESC) AS rn
      FROM e JOIN k ON e.sid = k.sid AND e.item = k.item)
SELECT artist, song AS song_title, TRY_CAST(NULLIF(trim(length), '') AS FLOAT) AS song_length
FROM r WHERE rn = 1
"""

SESSION_PLAYLIST_SQL = f"""
WITH {_EXTRACT_CTE},
v AS (SELECT * FROM e WHERE uid IS NOT NULL AND sid IS NOT NULL AND item IS NOT NULL),
k AS (SELECT uid, sid FROM v GROUP BY uid, sid ORDER BY count(DISTINCT item) DESC, uid, sid LIMIT 1),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.item ORDER BY file_name DESC, line_no DESC) AS rn
      FROM v JOIN k ON v.uid = k.uid AND v.sid = k.sid)
SELECT item AS itemInSession, artist, song, firstName, lastName
FROM r WHERE rn = 1 ORDER BY item
"""

SONG_LISTENERS_SQL = f"""
WITH {_EXTRACT_CTE},
v AS (SELECT * FROM e WHERE song IS NOT NULL AND uid IS NOT NULL),
k AS (SELECT song FROM v GROUP BY song ORDER BY count(DISTINCT uid) DESC, song LIMIT 1),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.uid ORDER BY file_name DESC, line_no DESC) AS rn
      FROM v JOIN k ON v.song = k.song)
SELECT firstName, lastName FROM r WHERE rn = 1 ORDER BY uid
"""
