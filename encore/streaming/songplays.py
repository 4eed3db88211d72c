"""Keep the lake song-play fact current as daily log files land.

Each micro-batch's plays are matched to the songs table on title and appended
to the fact, in a folder per batch that is partitioned by (year, month).  Progress
is kept in the stream's checkpoint.  After a stop, Spark re-runs an unfinished
batch with the same files.  Only batches written to the end count, each once, so
a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import fs
from encore.operators.facts import LAKE_COLUMNS, lake_fact_rows
from encore.streaming.sources import log_stream

# An id holds the batch (23 bits), the task that wrote the row (12 bits) and the row's number there (28 bits).
BATCH_ID_SHIFT, TASK_ID_SHIFT = 40, 28

FACT_SCHEMA = ("songplay_id bigint, start_time timestamp_ntz, user_id string, level string, "
               "song_id string, artist_id string, session_id bigint, location string, "
               "user_agent string, year int, month int")


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """The folders of a batch's attempts that were written to the end."""
    attempts = [f"{folder}/{name}" for name in fs.child_dirs(spark, folder)]
    return [path for path in attempts if fs.exists(spark, f"{path}/_SUCCESS")]


def with_ids(rows: DataFrame, base: int) -> DataFrame:
    """``rows`` with a unique songplay_id from ``base`` up, given by the tasks that write them, so no row is moved for it."""
    seen = F.monotonically_increasing_id()
    task, number = F.shiftright(seen, 33), seen.bitwiseAND(F.lit((1 << 33) - 1))
    fits = number < (1 << TASK_ID_SHIFT)
    return rows.coalesce(1 << (BATCH_ID_SHIFT - TASK_ID_SHIFT)).withColumn("songplay_id", F.when(
        fits, F.lit(base) + F.shiftleft(task, TASK_ID_SHIFT) + number).otherwise(F.raise_error("a task has too many plays to number").cast("long")))


def batch_writer(spark: SparkSession, songs: DataFrame, table_path: str):
    """The foreachBatch function that appends one batch of fact rows.

    Every attempt at a batch writes its own folder.  Readers take the complete ones, so what a
    stopped attempt left behind is ignored, and a batch that is already complete is not written again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder, lo = f"{table_path}/batch={batch_id}", batch_id << BATCH_ID_SHIFT
        if complete_attempts(spark, folder):
            return
        numbered = with_ids(lake_fact_rows(batch, songs), lo)
        (numbered.select(*LAKE_COLUMNS).write.partitionBy("year", "month")
         .parquet(f"{folder}/attempt={uuid.uuid4().hex}"))

    return write


def stored_songs(spark: SparkSession, songs: DataFrame, path: str) -> DataFrame:
    """Write the songs once to a new folder under ``path`` and return them as stored, so that
    micro-batches join a Parquet table instead of recomputing the songs every batch."""
    target = f"{path}/{uuid.uuid4().hex}"
    songs.select("title", "song_id", "artist_id").write.parquet(target)
    return spark.read.parquet(target)


def start_songplays_stream(spark: SparkSession, log_root: str, songs: DataFrame, table_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed, then stops.

    ``songs`` is written once per start, beside the checkpoint, and every batch of that
    run joins the copy; a restart picks up a changed catalogue.
    """
    songs = stored_songs(spark, songs, f"{checkpoint.rstrip('/')}_songs")
    stream = log_stream(spark, log_root, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(batch_writer(spark, songs, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all complete batches."""
    batches = [complete_attempts(spark, f"{table_path}/{name}") for name in fs.child_dirs(spark, table_path)]
    paths = [attempts[0] for attempts in batches if attempts]
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA).select(*LAKE_COLUMNS)
    return spark.read.schema(FACT_SCHEMA).option("basePath", table_path).parquet(*paths).select(*LAKE_COLUMNS)
