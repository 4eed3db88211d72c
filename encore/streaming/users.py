"""Keep the users dimension current as daily log files land.

A user with plays takes the names, gender and level of its play latest in
arrival order (file_path, line_no), NULLs included; late lines count by
arrival, not by ts.  Users without plays keep their stored row.  Logged-out
plays (userId '') carry no user.  The table is kept merge-on-read (see
:class:`~encore.streaming.keyed_state.KeyedLog`), seeded from the stored users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.relational import filter_plays, last_per_key
from encore.operators.sinks import TableStore
from encore.streaming import keyed_state
from encore.streaming.sources import log_stream, with_line_numbers

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
ARRIVAL = ["file_path", "line_no"]
TABLE = "users"


def batch_users(batch: DataFrame) -> DataFrame:
    """One row per user of a batch's plays, from its latest play, with that play's arrival."""
    plays = filter_plays(with_line_numbers(batch, "file_path")).where(F.col("userId") != F.lit(""))
    rows = plays.select(F.col("userId").cast("bigint").alias("user_id"),
                        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                        "gender", "level", *ARRIVAL)
    return last_per_key(rows, ["user_id"], ARRIVAL, keep=USER_COLUMNS[1:] + ARRIVAL)


def user_log(store: TableStore) -> keyed_state.KeyedLog:
    return keyed_state.KeyedLog(store, TABLE, ["user_id"], ARRIVAL)


def start_users_stream(spark: SparkSession, log_root: str, store: TableStore, stored_users: DataFrame,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Seed the table from the stored users (first start only), then append every batch,
    compacting every ``compact_every`` batches."""
    log = user_log(store)
    log.seed(stored_users.select(*USER_COLUMNS), ["string", "int"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_users(batch))
        if (batch_id + 1) % compact_every == 0:
            log.compact()

    writer = (log_stream(spark, log_root, max_files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_users(store: TableStore) -> DataFrame:
    """The current users table: the latest row per user over base and changes."""
    return user_log(store).read().select(*USER_COLUMNS)
