"""Builders of the users, songs, artists and time dimensions.

Each star profile builds its dimensions its own way (distinct rows, first or
last row per key, rounded numbers); each way is one function here, so a
profile is a choice of builders, not its own code base.

Inputs are DataFrames in the shape of the activity log (the 18 log fields,
plus ``file_path`` and ``line_no`` where arrival order matters) and of the
song catalogue records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import round_to_whole
from encore.functions.time import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                                   timestamp_to_date, weekday_as)
from encore.operators.relational import (distinct_rows, drop_null_keys, filter_plays,
                                         first_per_key, first_record_per_file, last_per_key, tasks_for)

ARRIVAL = ["file_path", "line_no"]
# Play instants that one task tells apart.
INSTANTS = 200_000


def user_id_of(user_id_text, type_: str | None):
    """The log's userId as a number of ``type_`` ('' gives NULL), or unchanged text if ``type_`` is None."""
    c = F.col(user_id_text) if isinstance(user_id_text, str) else user_id_text
    return c if type_ is None else F.nullif(c, F.lit("")).cast(type_)


def user_rows(plays: DataFrame, id_type: str | None) -> DataFrame:
    return plays.select(user_id_of("userId", id_type).alias("user_id"),
                        F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level")


def users_latest(events: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per user from the user's last play in arrival order (file_path, line_no).

    Logged-out plays (userId '') are left out.  The last play's fields win,
    NULLs included; a late line counts by its arrival, not its ts.
    """
    plays = filter_plays(events).where(F.col("userId") != F.lit(""))
    rows = plays.select(user_id_of("userId", id_type).alias("user_id"),
                        F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level", *ARRIVAL)
    return last_per_key(rows, ["user_id"], ARRIVAL,
                        keep=["first_name", "last_name", "gender", "level"])


def users_distinct_keyed(events: DataFrame) -> DataFrame:
    """Distinct user rows of plays with a user id; two levels give two rows."""
    return distinct_rows(drop_null_keys(user_rows(filter_plays(events), "int"), ["user_id"]))


def users_distinct(events: DataFrame, id_type: str | None = None) -> DataFrame:
    """Distinct user rows of all plays, with no test on the id.

    ``id_type=None`` keeps the id as logged text; ``"int"`` reads it as a number.
    """
    return distinct_rows(user_rows(filter_plays(events), id_type))


def song_rows(records: DataFrame, rounded: bool = False) -> DataFrame:
    duration = round_to_whole("duration") if rounded else F.col("duration")
    return records.select("song_id", "title", "artist_id", "year", duration.alias("duration"))


def artist_rows(records: DataFrame, rounded: bool = False) -> DataFrame:
    lat = round_to_whole("artist_latitude") if rounded else F.col("artist_latitude")
    lon = round_to_whole("artist_longitude") if rounded else F.col("artist_longitude")
    return records.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          lat.alias("latitude"), lon.alias("longitude"))


def songs_first(records: DataFrame) -> DataFrame:
    """One row per song id from the first record of each file, the earliest file winning."""
    firsts = drop_null_keys(first_record_per_file(records), ["song_id"])
    return first_per_key(firsts, ["song_id"], ARRIVAL,
                         keep=["title", "artist_id", "year", "duration"])


def songs_distinct_keyed(records: DataFrame) -> DataFrame:
    """Distinct song rows of records that carry a song id."""
    return distinct_rows(song_rows(drop_null_keys(records, ["song_id"])))


def songs_distinct(records: DataFrame, rounded: bool = False) -> DataFrame:
    """Distinct song rows of all records, NULL ids included; optionally with whole durations."""
    return distinct_rows(song_rows(records, rounded))


def artists_first(records: DataFrame) -> DataFrame:
    """One row per artist id from the first record of each file, the earliest file winning.

    Latitude stays latitude and longitude stays longitude.
    """
    firsts = drop_null_keys(first_record_per_file(records), ["artist_id"])
    rows = firsts.select("artist_id", F.col("artist_name").alias("name"),
                         F.col("artist_location").alias("location"),
                         F.col("artist_latitude").alias("latitude"),
                         F.col("artist_longitude").alias("longitude"), *ARRIVAL)
    return first_per_key(rows, ["artist_id"], ARRIVAL,
                         keep=["name", "location", "latitude", "longitude"])


def artists_distinct_keyed(records: DataFrame) -> DataFrame:
    """Distinct artist rows of records that carry an artist id."""
    return distinct_rows(artist_rows(drop_null_keys(records, ["artist_id"])))


def artists_distinct(records: DataFrame, rounded: bool = False) -> DataFrame:
    """Distinct artist rows of all records, NULL ids included; optionally with whole coordinates."""
    return distinct_rows(artist_rows(records, rounded))


def time_first(events: DataFrame) -> DataFrame:
    """Date-grain time rows: one per date with a play.

    The hour comes from the date's first play in arrival order, which need not
    be its earliest; weekday is the full English day name.
    """
    plays = filter_plays(events).select(
        *ARRIVAL, epoch_ms_to_timestamp("ts").alias("_t"))
    plays = plays.select(*ARRIVAL, timestamp_to_date("_t").alias("start_time"),
                         F.hour("_t").alias("hour"))
    first = first_per_key(plays, ["start_time"], ARRIVAL, keep=["hour"])
    parts = calendar_parts("start_time")
    return first.select("start_time", "hour", parts["day"].alias("day"),
                        parts["week"].alias("week"), parts["month"].alias("month"),
                        parts["year"].alias("year"),
                        weekday_as("start_time", "name").alias("weekday"))


def time_rows(instants: DataFrame, weekday_style: str, as_text: bool = False) -> DataFrame:
    """Calendar parts of a ``start_time`` column, one output row per input row."""
    parts = calendar_parts("start_time")
    cols = [parts[k].alias(k) for k in ("hour", "day", "week", "month", "year")]
    cols.append(weekday_as("start_time", weekday_style).alias("weekday"))
    if as_text:
        cols = [c.cast("string") for c in cols]
        cols = [c.alias(k) for c, k in zip(cols, ["hour", "day", "week", "month", "year", "weekday"])]
    return instants.select("start_time", *cols)


def time_from_plays(events: DataFrame) -> DataFrame:
    """Distinct play instants (milliseconds kept), matched or not; Sunday is weekday 1."""
    instants = filter_plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    # Each task gets a stretch of time, so few tasks share a month and none holds more instants in a larger log.
    return time_rows(instants.repartitionByRange(tasks_for(instants, INSTANTS), "start_time").distinct(), "sunday1")


def time_from_fact(songplays: DataFrame, distinct: bool, weekday_style: str = "sunday0",
                   as_text: bool = False) -> DataFrame:
    """Time rows from the fact's ``start_time``: distinct instants, or one row per fact row."""
    instants = songplays.select("start_time")
    if distinct:
        instants = instants.distinct()
    return time_rows(instants, weekday_style, as_text)


def play_instants_seconds(plays: DataFrame) -> DataFrame:
    """Play start times truncated to whole seconds (ts integer-divided by 1000)."""
    return plays.select(epoch_ms_to_second("ts").alias("start_time"))
