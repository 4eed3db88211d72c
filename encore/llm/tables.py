"""Intermediate tables of the corpus jobs, and joins with sides of a checked size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.session import fresh_work_dir

# A side of a join is broadcast up to this many rows; these are rows of a few numbers, so about 50 MB.
BROADCAST_ROWS = 1_000_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint root and read back.

    The plan behind it runs once, and a lost executor costs no more than the tasks it was running.  The
    shuffle files of that plan are dropped as soon as the table is written.
    """
    spark, path = df.sparkSession, fresh_work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    # Arrow keeps the memory of tables that were collected and dropped, such as training rows, until told.
    pa.default_memory_pool().release_unused()
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a staged table of narrow rows, marked for broadcast if it has no more than ``rows`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df
