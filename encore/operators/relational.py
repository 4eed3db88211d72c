"""Filters, projections, joins, distinct, first/last per key and sorts.

Joins are plain equi-joins: no trimming or case folding, and NULL never
matches.  No join here forces a broadcast: Spark broadcasts a side only when
its size estimate is below ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-plans from the real shuffle sizes, splitting skewed partitions of the
large side (a hot title or user) across tasks.

First/last row per key is a grouped ``max``/``min`` of a struct that leads
with the order columns.  That aggregation combines map-side, so a key holding
a third of all rows is reduced inside every map task before the shuffle,
instead of being sorted in one task as a window would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays: rows whose page is exactly 'NextSong'."""
    return events.where(F.col("page") == F.lit("NextSong"))


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column of ``cols`` is set."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor exactly ''; nothing is trimmed."""
    return df.where(F.col(col) != F.lit(""))


def project_rename(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Pick, order and rename: ``{new_name: source column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def filter_by_key(df: DataFrame, **values) -> DataFrame:
    """Rows equal to every given value (a conjunction of equality tests)."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()])
    return df.where(cond)


def first_record_per_file(df: DataFrame, ordinal: str = "line_no") -> DataFrame:
    """Only the first record of each file."""
    return df.where(F.col(ordinal) == 0)


def join_on_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title alone: every song with the played title matches."""
    return plays.join(songs, plays["song"] == songs["title"], "inner")


def join_on_title_artist(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title and artist name."""
    return plays.join(songs, (plays["song"] == songs["title"])
                      & (plays["artist"] == songs["artist_name"]), "inner")


def left_join_on_track(plays: DataFrame, songs: DataFrame, play_length: str = "length",
                       song_duration: str = "duration") -> DataFrame:
    """Left join on title, artist name and length = duration; unmatched plays keep NULL song fields."""
    return plays.join(songs, (plays["song"] == songs["title"])
                      & (plays["artist"] == songs["artist_name"])
                      & (plays[play_length] == songs[song_duration]), "left")


def track_index(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per track (title, artist name, duration) with its lowest song id.

    The songs and artists dimensions are joined on artist_id; where several
    songs share title, artist name and duration, the lowest song_id wins.
    """
    pairs = (songs.select("song_id", "title", "artist_id", "duration")
             .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id"))
    return (pairs.groupBy("title", "artist_name", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
            .select("title", "artist_name", "duration",
                    F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id")))


def find_song(songs: DataFrame, artists: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Song and artist ids of the songs with this title, artist name and duration."""
    return (songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
            .where((F.col("title") == F.lit(title)) & (F.col("artist_name") == F.lit(name))
                   & (F.col("duration") == F.lit(duration)))
            .select("song_id", "artist_id"))


def lookup_first_match(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each play with the ids of its exact track, or NULLs; the row count never changes.

    The catalogue is first reduced to one row per track, so the left join can
    match at most one row per play.
    """
    return lookup_track(plays, track_index(songs, artists))


def lookup_track(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """:func:`lookup_first_match` with the rows of :func:`track_index` at hand."""
    tracks = tracks.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                           F.col("duration").alias("_d"), "song_id", "artist_id")
    return (plays.join(tracks, (plays["song"] == tracks["_t"]) & (plays["artist"] == tracks["_a"])
                       & (plays["length"] == tracks["_d"]), "left")
            .drop("_t", "_a", "_d"))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT over ``cols`` (all columns by default); NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count", F.lit(i).alias("_i"))
             for i, (name, df) in enumerate(tables.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("_i").drop("_i")


def _pick(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None, latest: bool) -> DataFrame:
    keep = keep if keep is not None else [c for c in df.columns if c not in key and c not in order]
    payload = [c for c in keep if c not in order]
    agg = F.max if latest else F.min
    picked = df.groupBy(*key).agg(agg(F.struct(*order, *payload)).alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick.{c}").alias(c) for c in order + payload if c in keep])


def first_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """The earliest row of each key in ``order`` (which should be unique per key).

    Columns of ``keep`` (all others by default) come from that row, NULLs included.
    """
    return _pick(df, key, order, keep, latest=False)


def last_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """The latest row of each key in ``order``; see :func:`first_per_key`."""
    return _pick(df, key, order, keep, latest=True)


def sort_rows(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Global sort by one column (a range shuffle); for results that must come ordered."""
    return df.orderBy(F.col(col).desc() if descending else F.col(col).asc())


def sort_composite(df: DataFrame, cols: list[str], tasks: int | None = None) -> DataFrame:
    """Global sort by several columns, each in its own type's order.

    With ``tasks``, so many tasks share the sort, whatever the session's shuffle partitions: see :func:`tasks_for`.
    """
    return df.repartitionByRange(tasks, *cols).sortWithinPartitions(*cols) if tasks else df.orderBy(*cols)


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks to deal ``df`` to, so that each gets about ``rows`` rows and its memory doesn't grow with the table."""
    return 1 + df.count() // rows


def preview(df: DataFrame, key: str | list[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order: repeatable, unlike a bare LIMIT.

    Planned as a top-k: each task keeps its own n best rows.
    """
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys).limit(n)


def union_batches(dfs: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
