"""Lookup profile: daily CSV activity files in, one quoted CSV extract and three keyed
query tables out, plus the answers to the three lookups.

The extract keeps rows with an artist and cuts them to 11 text columns,
values unchanged.  It is written as CSV (header, every field quoted, inner
quotes doubled, blanks kept) and its data-row count is reported.  The keyed
tables are built from the same rows with their arrival order (file, line), so
that where a key repeats the latest row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import keyed
from encore.operators.sinks import TableStore, write_csv_quoted
from encore.schemas import EXTRACT_COLUMNS
from encore.sources.files import CSV_READ_OPTIONS, read_csv_dir

EXTRACT_SCHEMA = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)


def build_lookup_tables(spark: SparkSession, csv_root: str, out_root: str,
                        lookups: dict | None = None, buckets: int = keyed.DEFAULT_BUCKETS) -> TableStore:
    """Write the extract and the three keyed tables under ``out_root``; returns the store.

    ``lookups`` may name parameters to answer, written as tables:
    ``{"song_at_session_item": (session_id, item), "session_playlist": (user_id,
    session_id), "song_listeners": (song,)}``.
    """
    store = TableStore(spark, out_root)
    extract = keyed.play_history_extract(read_csv_dir(spark, csv_root))
    write_csv_quoted(store, "extract", extract.select(*EXTRACT_COLUMNS))
    written = read_extract(store)
    store.write("extract_count", written.agg(F.count(F.lit(1)).alias("data_rows")))
    keyed.build_lookup_tables(store, extract, buckets)
    for name, params in (lookups or {}).items():
        answer = getattr(keyed, name)(store, *params)
        store.write(f"answer_{name}", answer)
    return store


def read_extract(store: TableStore) -> DataFrame:
    """The extract as written, read back from its CSV files; values may hold line breaks."""
    return store.read("extract", schema=EXTRACT_SCHEMA, fmt="csv", **CSV_READ_OPTIONS)
