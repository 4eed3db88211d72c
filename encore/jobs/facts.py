"""Song-play facts over a data set's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.keys import surrogate_key
from encore.jobs.common import new_store, table
from encore.operators import dimensions as dims
from encore.operators.facts import LAKE_COLUMNS, lake_fact_rows
from encore.operators.relational import sort_composite, tasks_for

# Plays that one task sorts at a time.
SORTED_ROWS = 200_000


def songplays_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with a song of its title, ordered by user and session, to read one listener's history at a stretch.

    user_id is text and sorts as such, so "10" comes before "8"; NULL comes first.  songplay_id grows along.
    """
    store = new_store(spark, "songplays_sorted")
    songs = dims.songs_distinct(table(spark, data_dir, "song_records"))
    store.write("songplays", lake_fact_rows(table(spark, data_dir, "activity_log"), songs))
    rows = store.read("songplays")
    # The start time lets tasks share a very long session.
    ordered = sort_composite(rows, ["user_id", "session_id", "start_time"], tasks_for(rows, SORTED_ROWS))
    return surrogate_key(ordered).select(*LAKE_COLUMNS)


# Without songplay_id, whose values are free.
SONGPLAYS_SORTED_SQL = """
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
     plays AS (SELECT *, make_timestamp(ts * 1000) AS t FROM activity_log WHERE page = 'NextSong')
SELECT t AS start_time, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM plays JOIN songs ON title = song
ORDER BY user_id NULLS FIRST, session_id NULLS FIRST
"""
