"""Staging jobs: raw log lines and catalogue records into the typed staging tables of the
warehouse and reload profiles, and the quarantine of lines that cannot be staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import new_store, table
from encore.operators.sinks import reload_table
from encore.schemas import (REFRESH_EVENTS_SPEC, REFRESH_SONGS_SPEC, WAREHOUSE_EVENTS_SPEC,
                            WAREHOUSE_SONGS_SPEC)
from encore.sources.staging import parse_events, quarantine_lines, stage_json_by_name, staged_rows, unstaged_rows


def _stage_events(spark: SparkSession, data_dir: str, job: str, spec) -> DataFrame:
    lines = table(spark, data_dir, "log_lines")
    store = new_store(spark, job)
    reload_table(store, "parsed_log", parse_events(lines, spec, keep=["file_path", "line_no"]))
    parsed = store.read("parsed_log")
    reload_table(store, "quarantine", unstaged_rows(parsed).select("file_path", "line_no", "reason"))
    return staged_rows(parsed).drop("file_path", "line_no")


def refresh_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staging of the log: the n-th JSON path fills the n-th column; fractional numbers
    rounded whole, ts kept as epoch milliseconds.  Unstageable lines go to a quarantine table."""
    return _stage_events(spark, data_dir, "refresh_stage_events", REFRESH_EVENTS_SPEC)


def warehouse_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse staging of the log: doubles kept, ts read as a UTC timestamp with
    milliseconds.  Unstageable lines go to a quarantine table."""
    return _stage_events(spark, data_dir, "warehouse_stage_events", WAREHOUSE_EVENTS_SPEC)


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines that are empty or not exactly one JSON object, with the reason."""
    return quarantine_lines(table(spark, data_dir, "log_lines"))


def refresh_stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staging of the catalogue: all records, coordinates and duration rounded whole."""
    store = new_store(spark, "refresh_stage_songs")
    reload_table(store, "staging_songs",
                 stage_json_by_name(table(spark, data_dir, "song_records"), REFRESH_SONGS_SPEC))
    return store.read("staging_songs")


def warehouse_stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse staging of the catalogue: all records by field name, types kept."""
    return stage_json_by_name(table(spark, data_dir, "song_records"), WAREHOUSE_SONGS_SPEC)


_VALID_LINE = ("NOT regexp_matches(line, '^\\s*$') AND CASE WHEN coalesce(json_valid(line), false) "
               "THEN json_type(line) = 'OBJECT' ELSE false END")


def _stage_sql(spec) -> str:
    cols = []
    for name, kind in spec:
        text = f"json_extract_string(line, '$.{name}')"
        if kind == "string":
            cols.append(f"{text} AS {name}")
        elif kind.startswith("decimal"):
            cols.append(f"CAST(CAST(NULLIF({text}, '') AS DOUBLE) AS {kind.upper()}) AS {name}")
        elif kind == "epoch_ms":
            cols.append(f"make_timestamp(CAST(NULLIF({text}, '') AS BIGINT) * 1000) AS {name}")
        else:
            cols.append(f"CAST(NULLIF({text}, '') AS {kind.upper()}) AS {name}")
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM log_lines\nWHERE {_VALID_LINE}\n"


REFRESH_STAGE_EVENTS_SQL = _stage_sql(REFRESH_EVENTS_SPEC)

WAREHOUSE_STAGE_EVENTS_SQL = _stage_sql(WAREHOUSE_EVENTS_SPEC)

LOG_LINE_QUARANTINE_SQL = f"""
SELECT file_path, line_no,
       CASE WHEN regexp_matches(line, '^\\s*$') THEN 'empty' ELSE 'not_json' END AS reason
FROM log_lines
WHERE NOT ({_VALID_LINE})
"""

REFRESH_STAGE_SONGS_SQL = """
SELECT num_songs, artist_id, artist_name,
       CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, CAST(duration AS DECIMAL(18,0)) AS duration, year
FROM song_records
"""

WAREHOUSE_STAGE_SONGS_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM song_records
"""
