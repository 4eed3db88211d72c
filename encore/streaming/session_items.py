"""Keep the session-item lookup table current as daily CSV files land.

Rows with an artist are keyed by (sessionId, itemInSession); the row latest in
arrival order (file_name, line_no) wins.  The table is kept merge-on-read (see
:class:`~encore.streaming.keyed_state.KeyedLog`): each batch appends its rows,
so a batch costs what it carries, and every ``compact_every`` batches the
merged table is written as a new base.  Base and changes keep the lookup
layout, folders by a hash of sessionId, so a lookup reads one folder of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators import keyed
from encore.operators.sinks import TableStore, bucket_filter, key_bucket, stored_buckets, with_bucket_count
from encore.streaming import keyed_state
from encore.streaming.sources import csv_stream, with_line_numbers

ARRIVAL = ["file_name", "line_no"]
KEY = ["sessionId", "itemInSession"]
TABLE = keyed.SESSION_ITEM["name"]
EMPTY = ("sessionId bigint, itemInSession int, artist string, song_title string, "
         "song_length float, bucket bigint")


def batch_items(batch: DataFrame, buckets: int) -> DataFrame:
    """One row per key of a batch, from its latest row, with that row's arrival."""
    extract = keyed.play_history_extract(with_line_numbers(batch, "file_name"))
    rows = keyed.session_item_rows(extract, with_arrival=True)
    return rows.withColumn("bucket", key_bucket(["sessionId"], buckets))


def item_log(store: TableStore) -> keyed_state.KeyedLog:
    # The bucket follows from sessionId; keying on it too lets bucket filters reach the scans.
    return keyed_state.KeyedLog(store, TABLE, ["bucket", *KEY], ARRIVAL, partition_by=["bucket"])


def start_session_item_stream(spark: SparkSession, csv_root: str, store: TableStore, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              buckets: int = keyed.DEFAULT_BUCKETS,
                              available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Create the table empty (first start only), then append every batch, compacting
    every ``compact_every`` batches.  The first start fixes the number of buckets."""
    log = item_log(store)
    log.seed(with_bucket_count(spark.createDataFrame([], EMPTY), "sessionId", buckets), ["string", "int"])
    buckets = stored_buckets(store.read(TABLE), "sessionId") or buckets

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_items(batch, buckets))
        if (batch_id + 1) % compact_every == 0:
            log.compact()

    writer = (csv_stream(spark, csv_root, max_files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_items(store: TableStore) -> DataFrame:
    """The current session-item table in lookup columns."""
    return item_log(store).read().select(*keyed.SESSION_ITEM["columns"])


def song_at_session_item(store: TableStore, session_id: int, item: int) -> DataFrame:
    """Point lookup on the kept table; the hash filter prunes base and changes to one folder."""
    typed = {"sessionId": (session_id, "bigint")}
    hit = item_log(store).read().where(bucket_filter(typed, stored_buckets(store.read(TABLE), "sessionId"))
                                       & (F.col("itemInSession") == F.lit(item).cast("int")))
    return hit.select("artist", "song_title", "song_length")
