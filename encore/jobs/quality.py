"""Quality jobs over the stored inputs: non-empty tables, NULLs in NOT NULL columns,
repeated keys, dangling references and over-long text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import table
from encore.operators import quality
from encore.operators.dimensions import user_id_of
from encore.operators.relational import filter_plays
from encore.schemas import DIMENSION_NOT_NULL, LOG_TEXT_BOUNDS
from encore.sources.tables import INPUT_TABLES


def quality_gate(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row counts of the listed tables (all seven inputs by default); raises
    :class:`~encore.operators.quality.QualityError` naming the first empty one."""
    names = INPUT_TABLES if tables is None else tables
    return quality.check_not_empty({n: table(spark, data_dir, n) for n in names})


QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in INPUT_TABLES)

STORED_NOT_NULL = {
    "stored_users": DIMENSION_NOT_NULL["users"],
    "stored_songs": DIMENSION_NOT_NULL["songs"],
    "stored_artists": DIMENSION_NOT_NULL["artists"],
}


def check_not_null(spark: SparkSession, data_dir: str, fail_on_nulls: bool = False) -> DataFrame:
    """NULL counts of the declared NOT NULL columns of the stored dimensions, one row per
    column, zeros included.  With ``fail_on_nulls`` the job raises
    :class:`~encore.operators.quality.QualityError` when any count is above 0."""
    report = quality.check_not_null_tables(
        {t: (table(spark, data_dir, t), cols) for t, cols in STORED_NOT_NULL.items()})
    return gate_not_null(report) if fail_on_nulls else report


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {t}" for t, cols in STORED_NOT_NULL.items() for c in cols)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids carried by more than one catalogue record, with the record count."""
    return quality.check_unique(table(spark, data_dir, "song_records").select("song_id"), ["song_id"])


CHECK_UNIQUE_SQL = """
SELECT song_id, count(*) AS row_count FROM song_records
WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of plays missing from the stored users, with the number of play lines."""
    plays = filter_plays(table(spark, data_dir, "activity_log")).select(
        user_id_of("userId", "bigint").alias("user_id"))
    return quality.check_references(plays, table(spark, data_dir, "stored_users"), "user_id")


CHECK_REFERENCES_SQL = """
SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, count(*) AS play_count
FROM activity_log
WHERE page = 'NextSong' AND NULLIF(userId, '') IS NOT NULL
  AND CAST(NULLIF(userId, '') AS BIGINT) NOT IN (SELECT user_id FROM stored_users WHERE user_id IS NOT NULL)
GROUP BY 1
"""


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bounded log column, the rows whose UTF-8 text exceeds 256 bytes."""
    return quality.check_max_length(table(spark, data_dir, "activity_log"), LOG_TEXT_BOUNDS)


CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE strlen({c}) > {n}) AS over_count "
    f"FROM activity_log" for c, n in LOG_TEXT_BOUNDS.items())


def gate_not_null(report: DataFrame) -> DataFrame:
    """Fail when the NOT NULL report counts any NULL."""
    return quality.gate(report, "null_count", "NULL in NOT NULL columns")

