"""Dimension jobs: the users, songs, artists and time tables of each load profile,
their merges into stored dimensions, and catalogue look-ups.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that load a
table write it to a fresh store under the checkpoint root and return what was
written, read back.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import conform_types
from encore.functions.time import epoch_ms_to_timestamp
from encore.jobs.common import new_store, seeded_store, table
from encore.operators import dimensions as dims
from encore.operators import facts
from encore.operators.merges import merge_artists, merge_songs, merge_users
from encore.operators.quality import check_unique
from encore.operators.relational import filter_plays, preview as preview_rows
from encore.operators.sinks import load_dimension as load_dim
from encore.operators.sinks import load_from_select as insert_selected
from encore.schemas import REFRESH_EVENTS_SPEC, REFRESH_SONGS_SPEC

SONGS_SCHEMA = "song_id string, title string, duration double, year int, artist_id string"
TIME_SCHEMA = ("start_time timestamp_ntz, hour int, day int, week int, weekday int, "
               "year int, month int")


# --- warehouse, lake and reload users ---------------------------------------------------

def users_distinct_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse users: distinct user rows of plays that carry a user id."""
    return dims.users_distinct_keyed(table(spark, data_dir, "activity_log"))


USERS_DISTINCT_KEYED_SQL = """
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong' AND NULLIF(userId, '') IS NOT NULL
"""


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake users: distinct user rows of all plays, the id kept as logged text."""
    return dims.users_distinct(table(spark, data_dir, "activity_log"), None)


USERS_DISTINCT_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong'
"""


def users_distinct_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload users: distinct user rows of all staged plays, id as a number, NULL ids kept.

    Loaded in truncate_insert mode (the table is emptied, then filled).
    """
    store = new_store(spark, "users_distinct_refresh")
    load_dim(store, "users", dims.users_distinct(table(spark, data_dir, "activity_log"), "int"),
             "truncate_insert")
    return store.read("users")


USERS_DISTINCT_REFRESH_SQL = """
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong'
"""


# --- songs ------------------------------------------------------------------------------

def songs_distinct_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse songs: distinct song rows of records that carry a song id."""
    return dims.songs_distinct_keyed(table(spark, data_dir, "song_records"))


SONGS_DISTINCT_KEYED_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records
WHERE song_id IS NOT NULL
"""


def songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake songs: distinct song rows of the whole catalogue, written partitioned by
    (year, artist_id) and read back."""
    store = new_store(spark, "songs_distinct")
    store.write("songs", dims.songs_distinct(table(spark, data_dir, "song_records")),
                partition_by=["year", "artist_id"], spread="values")
    return store.read("songs", schema=SONGS_SCHEMA).select(
        "song_id", "title", "artist_id", "year", "duration")


SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records
"""


def songs_distinct_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload songs: distinct staged song rows, durations rounded to whole seconds first."""
    store = new_store(spark, "songs_distinct_refresh")
    load_dim(store, "songs", dims.songs_distinct(table(spark, data_dir, "song_records"), rounded=True),
             "truncate_insert")
    return store.read("songs")


SONGS_DISTINCT_REFRESH_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM song_records
"""


# --- artists ----------------------------------------------------------------------------

def artists_distinct_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse artists: distinct artist rows of records that carry an artist id."""
    return dims.artists_distinct_keyed(table(spark, data_dir, "song_records"))


ARTISTS_DISTINCT_KEYED_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
WHERE artist_id IS NOT NULL
"""


def artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake artists: distinct artist rows of the whole catalogue, NULL ids included."""
    return dims.artists_distinct(table(spark, data_dir, "song_records"))


ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""


def artists_distinct_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload artists: distinct staged artist rows, coordinates rounded to whole degrees first."""
    store = new_store(spark, "artists_distinct_refresh")
    load_dim(store, "artists",
             dims.artists_distinct(table(spark, data_dir, "song_records"), rounded=True),
             "truncate_insert")
    return store.read("artists")


ARTISTS_DISTINCT_REFRESH_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM song_records
"""


# --- time -------------------------------------------------------------------------------

def time_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-grain time: one row per play date, hour of that date's first play in arrival order."""
    return dims.time_first(table(spark, data_dir, "activity_log"))


TIME_FIRST_SQL = """
WITH p AS (
    SELECT make_timestamp(ts * 1000) AS t,
           row_number() OVER (PARTITION BY CAST(make_timestamp(ts * 1000) AS DATE)
                              ORDER BY file_path, line_no) AS rn
    FROM activity_log WHERE page = 'NextSong'
)
SELECT CAST(t AS DATE) AS start_time, CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       dayname(t) AS weekday
FROM p WHERE rn = 1
"""


def time_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake time: distinct play instants with calendar parts, Sunday = 1; written
    partitioned by (year, month) and read back."""
    store = new_store(spark, "time_from_plays")
    store.write("time", dims.time_from_plays(table(spark, data_dir, "activity_log")),
                partition_by=["year", "month"], spread="none")
    return store.read("time", schema=TIME_SCHEMA).select(
        "start_time", "hour", "day", "week", "month", "year", "weekday")


TIME_FROM_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT make_timestamp(ts * 1000) AS t FROM activity_log WHERE page = 'NextSong')
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM p
"""


def time_from_fact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse time: distinct instants of plays that match a catalogue record on title and
    artist name; weekday as text, Sunday '0'."""
    plays = filter_plays(table(spark, data_dir, "activity_log"))
    records = table(spark, data_dir, "song_records").select("title", "artist_name")
    matched = plays.join(records, (plays["song"] == records["title"])
                         & (plays["artist"] == records["artist_name"]), "left_semi")
    instants = matched.select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return dims.time_from_fact(instants, distinct=True, weekday_style="sunday0")


TIME_FROM_FACT_WAREHOUSE_SQL = """
WITH p AS (
    SELECT DISTINCT make_timestamp(a.ts * 1000) AS t
    FROM activity_log a
    WHERE a.page = 'NextSong'
      AND EXISTS (SELECT 1 FROM song_records s WHERE s.title = a.song AND s.artist_name = a.artist)
)
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM p
"""


def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reload profile's song-play fact over the stored log and catalogue."""
    events = conform_types(table(spark, data_dir, "activity_log"), REFRESH_EVENTS_SPEC)
    songs = conform_types(table(spark, data_dir, "song_records"), REFRESH_SONGS_SPEC)
    return facts.songplays_refresh(events, songs)


def time_from_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload time: one row per fact row, duplicates kept, every part as text."""
    return dims.time_from_fact(refresh_fact(spark, data_dir), distinct=False,
                               weekday_style="sunday0", as_text=True)


_REFRESH_FACT_CTE = """
f AS (
    SELECT md5(CAST(a.sessionId AS VARCHAR)
               || strftime(make_timestamp((a.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           make_timestamp((a.ts // 1000) * 1000000) AS t
    FROM activity_log a
    LEFT JOIN song_records s
      ON s.title = a.song AND s.artist_name = a.artist
     AND CAST(s.duration AS DECIMAL(18,0)) = CAST(a.length AS DECIMAL(18,0))
    WHERE a.page = 'NextSong'
)"""

TIME_FROM_FACT_REFRESH_SQL = f"""
WITH {_REFRESH_FACT_CTE}
SELECT t AS start_time, CAST(hour(t) AS VARCHAR) AS hour, CAST(day(t) AS VARCHAR) AS day,
       CAST(weekofyear(t) AS VARCHAR) AS week, CAST(month(t) AS VARCHAR) AS month,
       CAST(year(t) AS VARCHAR) AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM f
"""


def songplay_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash ids of the reload fact that occur on more than one fact row."""
    return check_unique(refresh_fact(spark, data_dir), ["songplay_id"])


SONGPLAY_ID_REPEATS_SQL = f"""
WITH {_REFRESH_FACT_CTE}
SELECT songplay_id, count(*) AS row_count FROM f
WHERE songplay_id IS NOT NULL
GROUP BY songplay_id HAVING count(*) > 1
"""


# --- loads and merges into stored dimensions -------------------------------------------

def load_dimension(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Load the distinct users of all plays into the stored users table in ``append`` or
    ``truncate_insert`` mode; returns the table as written."""
    rows = dims.users_distinct(table(spark, data_dir, "activity_log"), "bigint")
    store = seeded_store(spark, data_dir, "load_dimension", {"users": "stored_users"})
    load_dim(store, "users", rows, mode)
    return store.read("users")


LOAD_DIMENSION_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM stored_users
UNION ALL
SELECT DISTINCT CAST(NULLIF(userId, '') AS BIGINT), firstName, lastName, gender, level
FROM activity_log WHERE page = 'NextSong'
"""


def _merge_job(spark, data_dir, job, name, stored_name, merge, source, null_cols):
    store = seeded_store(spark, data_dir, job, {name: stored_name})
    merged = merge(store.read(name), table(spark, data_dir, source))
    store.write(name, merged)
    result = store.read(name)
    nulls = result.where(F.exists(F.array(*[F.col(c) for c in null_cols]), lambda x: x.isNull()))
    store.write(f"{name}_null_report", nulls)
    return result


def oltp_users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each play's user into the stored users; writes a new version, reports NULL names."""
    return _merge_job(spark, data_dir, "oltp_users_merge", "users", "stored_users", merge_users,
                      "activity_log", ["first_name", "last_name", "gender"])


OLTP_USERS_MERGE_SQL = """
WITH p AS (
    SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name,
           gender, level,
           row_number() OVER (PARTITION BY CAST(userId AS BIGINT)
                              ORDER BY file_path DESC, line_no DESC) AS rn
    FROM activity_log WHERE page = 'NextSong' AND userId <> ''
), latest AS (SELECT user_id, first_name, last_name, gender, level FROM p WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT s.user_id, s.first_name, s.last_name, s.gender, s.level FROM stored_users s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = s.user_id)
"""


def oltp_songs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new songs from each song file's first record into the stored songs."""
    return _merge_job(spark, data_dir, "oltp_songs_merge", "songs", "stored_songs", merge_songs,
                      "song_records", ["title"])


OLTP_SONGS_MERGE_SQL = """
WITH r AS (
    SELECT song_id, title, artist_id, year, duration,
           row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
    FROM song_records WHERE line_no = 0 AND song_id IS NOT NULL
)
SELECT song_id, title, artist_id, year, duration FROM stored_songs
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_songs s WHERE s.song_id = r.song_id)
"""


def oltp_artists_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new artists from each song file's first record into the stored artists."""
    return _merge_job(spark, data_dir, "oltp_artists_merge", "artists", "stored_artists",
                      merge_artists, "song_records", ["name"])


OLTP_ARTISTS_MERGE_SQL = """
WITH r AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS rn
    FROM song_records WHERE line_no = 0 AND artist_id IS NOT NULL
)
SELECT artist_id, name, location, latitude, longitude FROM stored_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude FROM r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_artists s WHERE s.artist_id = r.artist_id)
"""


# --- catalogue look-ups -----------------------------------------------------------------

def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` stored songs with the smallest song_id, in song_id order."""
    return preview_rows(table(spark, data_dir, "stored_songs"), "song_id", n)


PREVIEW_SQL = "SELECT * FROM stored_songs ORDER BY song_id LIMIT 5"


def find_track(records: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Distinct (song_id, artist_id) of records with a song id and exactly this title,
    artist name and duration."""
    return (records.where(F.col("song_id").isNotNull() & (F.col("title") == F.lit(title))
                          & (F.col("artist_name") == F.lit(name))
                          & (F.col("duration") == F.lit(duration).cast("double")))
            .select("song_id", "artist_id").distinct())


def sample_track(records: DataFrame):
    """A track to look up: among tracks that several song ids share (twins), the one of the
    lowest song id; else the track of the lowest song id."""
    full = records.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                         & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
    twins = (full.groupBy("title", "artist_name", "duration")
             .agg(F.count_distinct("song_id").alias("_ids")).where(F.col("_ids") > 1)
             .select("title", "artist_name", "duration", F.lit(0).alias("_pri")))
    ranked = full.join(twins, ["title", "artist_name", "duration"], "left").select(
        "title", "artist_name", "duration", "song_id", F.coalesce("_pri", F.lit(1)).alias("_pri"))
    return ranked.orderBy("_pri", "song_id").select("title", "artist_name", "duration").first()


def find_song(spark: SparkSession, data_dir: str, title: str | None = None, name: str | None = None,
              duration: float | None = None) -> DataFrame:
    """Song and artist ids of one track; without parameters, a twin track of the catalogue."""
    records = table(spark, data_dir, "song_records")
    if title is None:
        pick = sample_track(records)
        if pick is None:
            return records.select("song_id", "artist_id").limit(0)
        title, name, duration = pick["title"], pick["artist_name"], pick["duration"]
    return find_track(records, title, name, duration)


FIND_SONG_SQL = """
WITH full_r AS (
    SELECT * FROM song_records
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
), twins AS (
    SELECT title, artist_name, duration, 0 AS pri FROM full_r
    GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) > 1
), pick AS (
    SELECT r.title, r.artist_name, r.duration
    FROM full_r r LEFT JOIN twins t
      ON r.title = t.title AND r.artist_name = t.artist_name AND r.duration = t.duration
    ORDER BY coalesce(t.pri, 1), r.song_id
    LIMIT 1
)
SELECT DISTINCT r.song_id, r.artist_id
FROM song_records r JOIN pick p
  ON r.title = p.title AND r.artist_name = p.artist_name AND r.duration = p.duration
WHERE r.song_id IS NOT NULL
"""


CATALOGUE_ARTISTS = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM {song_records} WHERE artist_id IS NOT NULL
"""


def load_from_select(spark: SparkSession, data_dir: str, target: str = "stored_artists", select: str = CATALOGUE_ARTISTS) -> DataFrame:
    """Append what a SELECT gives to a stored table, column by column in order; returns the table as written.

    The text names tables of the data set in braces, as in ``FROM {song_records}``.
    """
    store = seeded_store(spark, data_dir, "load_from_select", {target: target})
    named = {name for _, name, _, _ in Formatter().parse(select) if name}
    insert_selected(store, target, select, **{name: table(spark, data_dir, name) for name in named})
    return store.read(target)


LOAD_FROM_SELECT_SQL = """
SELECT artist_id, name, location, latitude, longitude FROM stored_artists
UNION ALL
(SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
 FROM song_records WHERE artist_id IS NOT NULL)
"""
