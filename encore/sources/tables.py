"""Reading the stored input tables of a data set by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs and earlier star loads, as kept in a data-set folder.
INPUT_TABLES = [
    "activity_log", "activity_csv", "log_lines", "song_records",
    "stored_users", "stored_songs", "stored_artists",
]


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data set under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, root, n) for n in names}
