"""Play-history extract, keyed lookup tables and the three lookups.

Each lookup has its own table, laid out for its access path: one row per key
(the row latest in arrival order wins, as a repeated insert overwrites a key),
folders by a hash of the partition key and rows sorted by the clustering key
within.  A lookup hashes its literals the same way, so it reads one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import to_whole_number
from encore.operators.relational import drop_blank, drop_null_keys, last_per_key
from encore.operators.sinks import TableStore, bucket_filter, stored_buckets, write_keyed_table
from encore.schemas import EXTRACT_COLUMNS

ARRIVAL = ["file_name", "line_no"]
DEFAULT_BUCKETS = 64

SESSION_ITEM = {
    "name": "session_item", "partition": ["sessionId"], "clustering": ["itemInSession"],
    "types": {"sessionId": "bigint", "itemInSession": "int"},
    "columns": ["sessionId", "itemInSession", "artist", "song_title", "song_length"],
}
USER_SESSION = {
    "name": "user_session", "partition": ["userId", "sessionId"], "clustering": ["itemInSession"],
    "types": {"userId": "int", "sessionId": "bigint", "itemInSession": "int"},
    "columns": ["userId", "sessionId", "itemInSession", "artist", "song", "firstName", "lastName"],
}
SONG_LISTENERS = {
    "name": "song_listeners", "partition": ["song"], "clustering": ["userId"],
    "types": {"song": "string", "userId": "int"},
    "columns": ["song", "userId", "firstName", "lastName"],
}


def play_history_extract(csv_events: DataFrame, keep_order: bool = True) -> DataFrame:
    """Rows with an artist (neither NULL nor ''), cut to the 11 extract columns.

    Values pass unchanged; page is not consulted and nothing is trimmed.
    With ``keep_order`` the arrival columns (file_name, line_no) are kept too.
    """
    rows = drop_blank(csv_events, "artist")
    return rows.select(*EXTRACT_COLUMNS, *(ARRIVAL if keep_order else []))


def session_item_rows(extract: DataFrame, with_arrival: bool = False) -> DataFrame:
    """One row per (sessionId, itemInSession): artist, song_title and song_length (32-bit float).

    With ``with_arrival`` the winning row's (file_name, line_no) is kept, for later merges.
    """
    rows = extract.select(
        to_whole_number("sessionId", "bigint").alias("sessionId"),
        to_whole_number("itemInSession", "int").alias("itemInSession"),
        "artist", F.col("song").alias("song_title"),
        F.nullif(F.trim("length"), F.lit("")).try_cast("float").alias("song_length"), *ARRIVAL)
    rows = drop_null_keys(rows, ["sessionId", "itemInSession"])
    return last_per_key(rows, ["sessionId", "itemInSession"], ARRIVAL,
                        keep=["artist", "song_title", "song_length"] + (ARRIVAL if with_arrival else []))


def user_session_rows(extract: DataFrame) -> DataFrame:
    """One row per (userId, sessionId, itemInSession): artist, song and the user's names."""
    rows = extract.select(
        to_whole_number("userId", "int").alias("userId"),
        to_whole_number("sessionId", "bigint").alias("sessionId"),
        to_whole_number("itemInSession", "int").alias("itemInSession"),
        "artist", "song", "firstName", "lastName", *ARRIVAL)
    rows = drop_null_keys(rows, ["userId", "sessionId", "itemInSession"])
    return last_per_key(rows, ["userId", "sessionId", "itemInSession"], ARRIVAL,
                        keep=["artist", "song", "firstName", "lastName"])


def song_listener_rows(extract: DataFrame) -> DataFrame:
    """One row per (song, userId): the user's first and last name."""
    rows = extract.select("song", to_whole_number("userId", "int").alias("userId"),
                          "firstName", "lastName", *ARRIVAL)
    rows = drop_null_keys(rows, ["song", "userId"])
    return last_per_key(rows, ["song", "userId"], ARRIVAL, keep=["firstName", "lastName"])


BUILDERS = {
    SESSION_ITEM["name"]: (SESSION_ITEM, session_item_rows),
    USER_SESSION["name"]: (USER_SESSION, user_session_rows),
    SONG_LISTENERS["name"]: (SONG_LISTENERS, song_listener_rows),
}


def write_lookup_table(store: TableStore, layout: dict, rows: DataFrame,
                       buckets: int = DEFAULT_BUCKETS) -> str:
    """Write one keyed table (a new version) laid out for its lookup."""
    return write_keyed_table(store, layout["name"], rows.select(*layout["columns"]),
                             layout["partition"], layout["clustering"], buckets)


def build_lookup_tables(store: TableStore, extract: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Build all three keyed tables from the extract (with arrival columns)."""
    for layout, build in BUILDERS.values():
        write_lookup_table(store, layout, build(extract), buckets)


def read_lookup_table(store: TableStore, layout: dict) -> DataFrame:
    """A keyed table as stored, without its bucket column."""
    return store.read(layout["name"]).select(
        *[F.col(c).cast(layout["types"].get(c, "string")) if c in layout["types"] else F.col(c)
          for c in layout["columns"]])


def _keyed(store: TableStore, layout: dict, values: dict) -> DataFrame:
    typed = {c: (v, layout["types"][c]) for c, v in values.items()}
    table = store.read(layout["name"])
    return table.where(bucket_filter(typed, stored_buckets(table, layout["partition"][0])))


def sample_lookups(extract: DataFrame) -> dict[str, tuple]:
    """Keys worth looking up, chosen from the extract by aggregation: the session item
    logged most often, the user session with the most items, and the song with the
    most listeners (ties go to the smallest key).  Keys that do not occur are left out.

    Each choice is a grouped count and a top-1, so one row per choice reaches the driver.
    """
    keys = extract.select(
        "song", to_whole_number("userId", "int").alias("userId"),
        to_whole_number("sessionId", "bigint").alias("sessionId"),
        to_whole_number("itemInSession", "int").alias("itemInSession"))
    picks = {}
    item = (drop_null_keys(keys, ["sessionId", "itemInSession"])
            .groupBy("sessionId", "itemInSession").count()
            .orderBy(F.desc("count"), "sessionId", "itemInSession").first())
    if item is not None:
        picks["song_at_session_item"] = (item["sessionId"], item["itemInSession"])
    session = (drop_null_keys(keys, ["userId", "sessionId", "itemInSession"])
               .groupBy("userId", "sessionId").agg(F.count_distinct("itemInSession").alias("n"))
               .orderBy(F.desc("n"), "userId", "sessionId").first())
    if session is not None:
        picks["session_playlist"] = (session["userId"], session["sessionId"])
    song = (drop_null_keys(keys, ["song", "userId"])
            .groupBy("song").agg(F.count_distinct("userId").alias("n"))
            .orderBy(F.desc("n"), "song").first())
    if song is not None:
        picks["song_listeners"] = (song["song"],)
    return picks


def song_at_session_item(store: TableStore, session_id: int, item: int) -> DataFrame:
    """Artist, title and length of the play at one session and item: zero or one row."""
    hit = _keyed(store, SESSION_ITEM, {"sessionId": session_id})
    return (hit.where(F.col("itemInSession") == F.lit(item).cast("int"))
            .select("artist", "song_title", "song_length"))


def session_playlist(store: TableStore, user_id: int, session_id: int) -> DataFrame:
    """Items one user played in one session, in ascending item order."""
    hit = _keyed(store, USER_SESSION, {"userId": user_id, "sessionId": session_id})
    return (hit.select("itemInSession", "artist", "song", "firstName", "lastName")
            .orderBy("itemInSession"))


def song_listeners(store: TableStore, song: str) -> DataFrame:
    """First and last names of the users who played ``song``, once per user id, in user id order."""
    hit = _keyed(store, SONG_LISTENERS, {"song": song})
    return hit.orderBy("userId").select("firstName", "lastName")
