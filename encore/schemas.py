"""Input schemas and star-table column specs.

The activity log and song catalogue are read with declared schemas, never
inferred, so that a large input is scanned once and types do not drift between
files.  Field order follows the files: the log keys in the order the service
writes them, the song records in the order of the catalogue files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 keys of one activity-log line, in the order the service writes them.
LOG_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# Types of the log fields as the JSON log carries them.  userId is text of
# digits, or '' on logged-out rows.
LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# Fields of one song-catalogue record, in file order.
SONG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# A record in a bundle of catalogue files also names the file it comes from and its place there.
SONG_BUNDLE_SCHEMA = T.StructType([*SONG_SCHEMA, T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())])

# The CSV export carries the log fields without userAgent, all read as text.
CSV_KEYS = [k for k in LOG_KEYS if k != "userAgent"]
CSV_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in CSV_KEYS])

# The 11 columns of the play-history extract cut from the CSV export.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]

# Staging table of the reload profile: numbers with a fraction are stored
# whole (decimal(18,0)); ts stays epoch milliseconds.
REFRESH_EVENTS_SPEC = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"),
    ("gender", "string"), ("itemInSession", "int"), ("lastName", "string"),
    ("length", "decimal(18,0)"), ("level", "string"), ("location", "string"),
    ("method", "string"), ("page", "string"), ("registration", "decimal(18,0)"),
    ("sessionId", "bigint"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("userAgent", "string"), ("userId", "int"),
]

# Staging table of the warehouse profile: doubles kept, ts read as a timestamp.
WAREHOUSE_EVENTS_SPEC = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"),
    ("gender", "string"), ("itemInSession", "int"), ("lastName", "string"),
    ("length", "double"), ("level", "string"), ("location", "string"),
    ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "bigint"), ("song", "string"), ("status", "int"),
    ("ts", "epoch_ms"), ("userAgent", "string"), ("userId", "int"),
]

REFRESH_SONGS_SPEC = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_name", "string"),
    ("artist_latitude", "decimal(18,0)"), ("artist_longitude", "decimal(18,0)"),
    ("artist_location", "string"), ("song_id", "string"), ("title", "string"),
    ("duration", "decimal(18,0)"), ("year", "int"),
]

WAREHOUSE_SONGS_SPEC = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "double"),
    ("artist_longitude", "double"), ("artist_location", "string"),
    ("artist_name", "string"), ("song_id", "string"), ("title", "string"),
    ("duration", "double"), ("year", "int"),
]

# Star-table columns, in the order the tables are declared.
SONGPLAYS_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# NOT NULL columns the warehouse declares for the stored dimensions.
DIMENSION_NOT_NULL = {
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year"],
    "artists": ["artist_id", "name"],
}

# Text columns of the log staging table bounded to 256 bytes.
LOG_TEXT_BOUNDS = {
    c: 256 for c in [
        "artist", "auth", "firstName", "gender", "lastName", "level",
        "location", "method", "page", "song", "userAgent",
    ]
}

# Declared NOT NULL columns, per load profile.
WAREHOUSE_NOT_NULL = {
    "songplays": ["start_time", "user_id", "song_id", "artist_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
REFRESH_NOT_NULL = {
    "songplays": ["songplay_id", "start_time", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
OLTP_NOT_NULL = {
    "users": ["first_name", "last_name", "gender"],
    "songs": ["title"],
    "artists": ["name"],
}
OLTP_KEYS = {
    "songplays": ["file_path", "line_no"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}

# 256-byte bounds of the reload profile's star and staging text columns.
STAR_TEXT_BOUNDS = {
    "songplays": {c: 256 for c in ["level", "song_id", "artist_id", "location", "user_agent"]},
    "users": {c: 256 for c in ["first_name", "last_name", "gender", "level"]},
    "songs": {c: 256 for c in ["song_id", "title", "artist_id"]},
    "artists": {c: 256 for c in ["artist_id", "name", "location"]},
}

# Empty-table DDL of the warehouse profile's staging and star tables.
WAREHOUSE_DDL = {
    "staging_events": ", ".join(
        f"{n} {'timestamp_ntz' if t == 'epoch_ms' else t}" for n, t in WAREHOUSE_EVENTS_SPEC),
    "staging_songs": ", ".join(f"{n} {t}" for n, t in WAREHOUSE_SONGS_SPEC),
    "songplays": ("songplay_id bigint, start_time timestamp_ntz, user_id int, level string, "
                  "song_id string, artist_id string, session_id bigint, location string, "
                  "user_agent string"),
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "time": ("start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
             "weekday string"),
}

# Log fields with the types the JSON log carries, as a staging spec.
LOG_SPEC = [(f.name, f.dataType.simpleString()) for f in LOG_SCHEMA.fields]
