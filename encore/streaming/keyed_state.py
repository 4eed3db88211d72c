"""Keyed tables kept current by a stream: each micro-batch upserts its rows by key.

The table keeps, beside each row, the arrival position (file, line) of the
input row it came from.  A batch's rows and the stored rows are merged by key
and the row latest in arrival order wins, so the result does not depend on
how the input was cut into batches or in which order the batches ran.  Rows
seeded from an earlier load have no arrival position and lose to any input
row.

Each batch appends its rows to a change folder; readers merge base and
changes, and a compaction now and then writes the merged table as a new base
(see :class:`KeyedLog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import fs
from encore.operators.relational import last_per_key
from encore.operators.sinks import TableStore

SEED_VERSION = 1


class KeyedLog:
    """A keyed table kept by merge-on-read: a stream appends, readers merge.

    The table is a base version (in a :class:`TableStore`) plus a change folder
    for that base, holding the rows of later batches with their arrival
    position.  A batch appends its rows (the latest per key within the batch),
    so its cost follows the batch, not the table.  :meth:`read` takes the row
    latest in arrival order per key over base and changes; with folders by a key
    hash on both sides, a point lookup filtered on the hash reads one folder of
    each (put the hash column in ``key`` so the filter passes the merge).  :meth:`compact` writes the merged table as the next base version and
    starts an empty change folder for it; nothing is deleted.

    Appending a batch twice (a replay after a restart) changes no result: the
    same rows with the same arrival position win the same keys.
    """

    def __init__(self, store: TableStore, name: str, key: list[str], arrival: list[str],
                 partition_by: list[str] | None = None):
        self.store, self.name, self.key, self.arrival = store, name, key, arrival
        self.partition_by = partition_by or []

    def _changes_dir(self, base: int) -> str:
        return f"{self.store.root}/{self.name}_changes/base={base:06d}"

    def seed(self, rows: DataFrame, arrival_types: list[str]) -> None:
        """Create the base from earlier rows (no arrival position) unless it exists."""
        if self.store.exists(self.name):
            return
        seeded = rows.select("*", *[F.lit(None).cast(t).alias(c)
                                    for c, t in zip(self.arrival, arrival_types)])
        # Unpartitioned, so that even an empty seed leaves a file holding the schema.
        self.store.write_version(self.name, seeded, SEED_VERSION)

    def append(self, rows: DataFrame) -> None:
        """Append one batch's rows (with arrival columns)."""
        columns = self.store.read(self.name).columns
        latest = last_per_key(rows.select(*columns), self.key, self.arrival,
                              keep=[c for c in columns if c not in self.key])
        writer = latest.select(*columns).write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._changes_dir(self.store.latest(self.name)))

    def read(self) -> DataFrame:
        """The current table: latest row per key over the base and its changes."""
        # Looked up once: a compaction in between must not pair one base with another's changes.
        number = self.store.latest(self.name)
        base = self.store.spark.read.parquet(self.store.version_path(self.name, number))
        changes = self._changes_dir(number)
        if not fs.exists(self.store.spark, changes):
            return base
        delta = self.store.spark.read.schema(base.schema).parquet(changes)
        merged = base.unionByName(delta.select(*base.columns))
        return last_per_key(merged, self.key, self.arrival,
                            keep=[c for c in base.columns if c not in self.key]).select(*base.columns)

    def compact(self) -> None:
        """Write the merged table as the next base version; later batches start a new change folder."""
        number = self.store.latest(self.name) + 1
        merged = self.read()
        for field in self.store.read(self.name).schema:
            if field.metadata:
                merged = merged.withMetadata(field.name, field.metadata)
        self.store.write_version(self.name, merged, number, partition_by=self.partition_by,
                                 sort_within=self.partition_by + self.key)
