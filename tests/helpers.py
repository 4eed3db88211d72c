"""Builders of small input rows for tests.

Every name, title and id below is made up for the tests.
"""

from __future__ import annotations

from encore.schemas import LOG_KEYS, LOG_SCHEMA, SONG_SCHEMA
from pyspark.sql import types as T

LOG_WITH_POSITION = T.StructType(LOG_SCHEMA.fields + [
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())])
RECORD_WITH_POSITION = T.StructType(SONG_SCHEMA.fields + [
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())])


def play(song="Tune A", artist="Band A", length=200.0, ts=1541106106796, user="10",
         session=139, level="free", first="Ann", last="Lee", page="NextSong",
         file_path="log_data/2018/11/2018-11-01-events.json", line_no=0, item=0, **extra):
    row = {
        "artist": artist if page == "NextSong" else None, "auth": "Logged In",
        "firstName": first, "gender": "F", "itemInSession": item, "lastName": last,
        "length": length if page == "NextSong" else None, "level": level,
        "location": "Town, ST", "method": "PUT", "page": page, "registration": 1.5e12,
        "sessionId": session, "song": song if page == "NextSong" else None, "status": 200,
        "ts": ts, "userAgent": '"Agent/1.0"', "userId": user,
        "file_path": file_path, "line_no": line_no,
    }
    row.update(extra)
    return row


def record(song_id="SOA", title="Tune A", artist_id="ARA", name="Band A", duration=200.0,
           year=2001, location="Town", lat=35.0, lon=-90.0, file_path="song_data/A/A/A/TRA.json",
           line_no=0):
    return {"num_songs": 1, "artist_id": artist_id, "artist_latitude": lat,
            "artist_longitude": lon, "artist_location": location, "artist_name": name,
            "song_id": song_id, "title": title, "duration": duration, "year": year,
            "file_path": file_path, "line_no": line_no}


def log_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LOG_WITH_POSITION.fields) for r in rows],
                                 LOG_WITH_POSITION)


def records_df(spark, rows):
    return spark.createDataFrame(
        [tuple(r[f.name] for f in RECORD_WITH_POSITION.fields) for r in rows], RECORD_WITH_POSITION)


__all__ = ["LOG_KEYS", "log_df", "play", "record", "records_df"]
