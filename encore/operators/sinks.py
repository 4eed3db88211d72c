"""Table loads: overwrite, append, reload, merge, keyed and distributed layouts, JDBC.

Tables live under one root folder in a :class:`TableStore`.  Every overwrite
(reload, truncate-and-insert, merge result) writes a *new version folder*
and readers always take the newest complete one (the folder holding Spark's
``_SUCCESS`` marker).  This keeps two promises at once:

* a table being read is never overwritten in place, so a merge that reads
  the current version and writes the next cannot lose data half-way;
* nothing is deleted: superseded versions stay until an operator removes them.

Appends add files to the current version, as an ``INSERT INTO`` would.  One
writer per table is assumed; there is no transaction across tables.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import fs
from encore.functions.keys import surrogate_key
from encore.operators.relational import first_per_key, last_per_key

_VERSION = re.compile(r"^v(\d{6})$")

# Key of the column metadata in which the files of a bucketed table name its buckets.
_BUCKETED = "bucketed"

# What text starts with in a folder name if it could not stand there as it is.
_MARK = "\x01"

INSERT_MODES = ("append", "truncate_insert")


def _as_frame(spark: SparkSession, df_or_sql) -> DataFrame:
    """A DataFrame, or SQL text run with ``spark.sql`` (a load may be given either)."""
    return spark.sql(df_or_sql) if isinstance(df_or_sql, str) else df_or_sql


class TableStore:
    """Versioned Parquet (or CSV) tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbers(self, name: str) -> list[int]:
        return sorted(int(_VERSION.match(v).group(1))
                      for v in fs.child_dirs(self.spark, self._table_dir(name)) if _VERSION.match(v))

    def version_path(self, name: str, number: int) -> str:
        return f"{self._table_dir(name)}/v{number:06d}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        return [f"v{n:06d}" for n in self._numbers(name)
                if fs.exists(self.spark, f"{self.version_path(name, n)}/_SUCCESS")]

    def latest(self, name: str) -> int | None:
        """Number of the newest complete version, found from the newest down."""
        for n in reversed(self._numbers(name)):
            if fs.exists(self.spark, f"{self.version_path(name, n)}/_SUCCESS"):
                return n
        return None

    def _next_version_path(self, name: str) -> str:
        taken = self._numbers(name)
        return self.version_path(name, (taken[-1] + 1) if taken else 1)

    def path(self, name: str) -> str | None:
        """Folder of the current version, or None if the table has none."""
        n = self.latest(name)
        return None if n is None else self.version_path(name, n)

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
        """The current version; ``schema`` fixes column types, partition columns included."""
        p = self.path(name)
        if p is None:
            raise FileNotFoundError(f"table {name} has no version under {self.root}")
        reader = self.spark.read.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        df = _from_folders(reader.format(fmt).load(p), self._folder_columns(p))
        buckets = _bucketing(df)
        return self.spark.table(self._catalogued(p, df.schema, buckets)) if buckets else df

    def _folder_columns(self, path: str) -> list[str]:
        """The columns whose values are folder names, outermost first."""
        found = []
        while (folder := next((d for d in fs.child_dirs(self.spark, path) if "=" in d), None)):
            found.append(folder.split("=")[0])
            path = f"{path}/{folder}"
        return found

    def _catalog_name(self, path: str) -> str:
        """The name of a bucketed table; it follows from the path, so every session uses the same one."""
        return "encore_" + hashlib.sha256(fs.qualify(self.spark, path).encode()).hexdigest()[:32]

    def _catalogued(self, path: str, schema: T.StructType, buckets: dict) -> str:
        """The name of the bucketed table in ``path``, after making sure that the catalog has it.

        A session whose catalog lacks it registers the files again, with the buckets that they name.
        """
        table = self._catalog_name(path)
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
            return table
        quoted = lambda names: ", ".join(f"`{c}`" for c in names)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        ordered = f"SORTED BY ({quoted(buckets['sort_by'])})" if buckets["sort_by"] else ""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({quoted(buckets['by'])}) {ordered} "
                       f"INTO {buckets['number']} BUCKETS LOCATION '{location}'")
        return table

    def write(self, name: str, df_or_sql, mode: str = "overwrite", partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, fmt: str = "parquet", spread: str = "size",
              ids: str | None = None, by_position: bool | None = None, schema=None, **options) -> str:
        """Write a table and return the folder written.

        ``overwrite`` writes a new version; ``append`` adds files to the current
        version (or starts the first) and raises ``ValueError``, before it writes, if
        the columns or their types differ from the table's.  Rows given as SQL text, or any with
        ``by_position``, go into a table that exists as ``INSERT INTO`` puts them there: see
        :func:`in_columns_of`.  ``partition_by`` gives a Hive-style
        folder per value.  How rows reach the writing tasks first:

        * ``spread="size"`` (default): rebalanced on the partition columns; AQE
          cuts the data into well-sized tasks and splits a skewed value (a busy
          month) across several, so each folder gets a few large files.
        * ``spread="values"``: hash-partitioned on the partition columns into
          ``spark.sql.shuffle.partitions`` tasks, for small tables with very many
          folders (songs by artist), where creating the files is the cost and
          size-based coalescing would leave one task creating them all.
        * ``spread="none"``: not moved, for rows that are dealt to tasks by folder already.

        ``ids`` names a column of unique row numbers to add.  They are given in the
        tasks that write, after the last shuffle, so a task that runs again cannot
        give its ids to other rows.  ``schema`` tells the columns of a table that has folders but
        perhaps no rows yet, whose files cannot tell them.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        df = _plain(_as_frame(self.spark, df_or_sql))
        if by_position or by_position is None and isinstance(df_or_sql, str):
            df = in_columns_of(self.read(name).schema, df) if self.exists(name) and fmt == "parquet" else df
        target = self.path(name) if mode == "append" else None
        if target is None:
            target = self._next_version_path(name)
            writer_mode = "errorifexists"
        else:
            writer_mode = "append"
            if fmt == "parquet":
                buckets = _bucketing(self.read(name, schema))
                if buckets:
                    return self.write_bucketed(name, df, buckets["number"], buckets["by"], ids=ids, mode="append")
                df = self._fitting(name, df, partition_by or [], schema=schema)
        df = _for_folders(df, partition_by or [])
        if partition_by and spread == "values":
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(tasks, *partition_by)
        elif partition_by and spread != "none":
            df = df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        if ids:
            df = surrogate_key(df, ids)
        writer = df.write.mode(writer_mode).format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def _fitting(self, name: str, df: DataFrame, partition_by: list[str] = (), ids: str | None = None, schema=None) -> DataFrame:
        """``df`` in the table's column order; raises unless it has the table's columns and types.

        Folder names do not tell a partition column's type, so those are compared by name only.  The
        column ``ids`` is left out, as it is added later.
        """
        stored, new = ({f.name: "" if f.name in partition_by else f.dataType.simpleString() for f in d.schema if f.name != ids}
                       for d in (self.read(name, schema), df))
        if stored != new:
            differ = sorted({c for c, _ in stored.items() ^ new.items()})
            raise ValueError(f"rows do not fit table {name}: " + ", ".join(
                f"{c} is {stored.get(c, 'absent')} there and {new.get(c, 'absent')} here" for c in differ))
        return df.select(*stored)

    def write_version(self, name: str, df: DataFrame, version: int,
                      partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> bool:
        """Write ``df`` as version ``version`` unless that version, or a later one, is complete.

        For jobs that replay a step after a failure (a stream re-running a
        batch): the step writes the same version again, and a version already
        complete is not written twice.  Returns whether anything was written.
        If a failed attempt left that folder behind, or a later one, the next free
        version is written instead, so no folder ever mixes two attempts.
        """
        done = self.latest(name)
        if done is not None and done >= version:
            return False
        target = self.version_path(name, max([version, *[n + 1 for n in self._numbers(name)]]))
        df = _for_folders(df, partition_by or [])
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return True

    def write_bucketed(self, name: str, df: DataFrame, buckets: int, by: list[str],
                       sort_by: list[str] | None = None, ids: str | None = None, mode: str = "overwrite") -> str:
        """Write a table bucketed by ``by`` and sorted by ``sort_by`` within each bucket.

        :meth:`read` returns it through the catalog, so aggregations on ``by``, and joins on it with a
        table of as many buckets, need no shuffle.  ``append`` adds rows in the buckets that the
        table has (``buckets``, ``by`` and ``sort_by`` then count for a first load only) and raises
        ``ValueError``, before it writes, if columns or types differ.  ``ids`` is as for :meth:`write`.
        """
        target = self.path(name) if mode == "append" else None
        if target is None:
            return self._create_bucketed(name, df, {"number": buckets, "by": by, "sort_by": sort_by or []}, ids)
        stored = self.spark.read.parquet(target)
        layout = _bucketing(stored)
        if not layout:
            raise ValueError(f"table {name} is not bucketed")
        df = self._fitting(name, df, ids=ids).repartition(layout["number"], *layout["by"])
        if ids:
            top = stored.agg(F.max(ids)).first()[0]
            df = surrogate_key(df, ids, 0 if top is None else top + 1)
        df.select(*stored.columns).write.insertInto(self._catalogued(target, stored.schema, layout))
        return target

    def _create_bucketed(self, name: str, df: DataFrame, layout: dict, ids: str | None) -> str:
        target = self._next_version_path(name)
        # Hash-partition on the bucket key first, the same way bucketing hashes,
        # so each task writes one file per bucket instead of one per bucket per task.
        df = _plain(df).repartition(layout["number"], *layout["by"])
        if ids:
            df = surrogate_key(df, ids)
        writer = (df.withMetadata(layout["by"][0], {_BUCKETED: layout}).write.format("parquet")
                  .bucketBy(layout["number"], *layout["by"]).option("path", target))
        if layout["sort_by"]:
            writer = writer.sortBy(*layout["sort_by"])
        writer.saveAsTable(self._catalog_name(target))
        return target


def _for_folders(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text in ``columns`` as it can stand in folder names, where '' and NULL would share one.

    '' becomes a mark, and text that starts with the mark gets another one.
    """
    for c in columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.when((F.col(c) == "") | F.col(c).startswith(_MARK), F.concat(F.lit(_MARK), c)).otherwise(F.col(c)))
    return df


def _from_folders(df: DataFrame, columns: list[str]) -> DataFrame:
    """Undoes :func:`_for_folders`; a filter on such a column still skips folders."""
    for c in columns:
        if c in df.columns and isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.when(F.col(c).startswith(_MARK), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)))
    return df


def in_columns_of(table: T.StructType, df: DataFrame) -> DataFrame:
    """``df`` with its n-th column as the table's n-th, in that column's name and type.

    Raises ``ValueError`` if there are more or fewer columns.  A value that its column cannot hold (text that is no
    number, a number out of range) fails the job that writes the rows; Spark then commits none of them.
    """
    if len(df.columns) != len(table):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(table)}: {', '.join(table.names)}")
    numbered = df.toDF(*[f"c{i}" for i in range(len(table))])
    columns = []
    for source, target in zip(numbered.schema, table):
        value = F.col(source.name)
        if source.dataType != target.dataType:
            converted, shown = value.try_cast(target.dataType), F.coalesce(value.cast("string"), F.lit(""))
            lost = value.isNotNull() & converted.isNull()
            if isinstance(target.dataType, T.FloatType):
                lost = lost | (F.abs(converted) == float("inf")) & (F.abs(value.try_cast("double")) != float("inf"))
            error = F.raise_error(F.concat(F.lit(f"column {target.name} of type {target.dataType.simpleString()} cannot hold "), shown))
            value = F.when(lost, error.cast(target.dataType)).otherwise(converted)
        columns.append(value.alias(target.name))
    return numbered.select(*columns)


def _bucketing(df: DataFrame) -> dict | None:
    """The buckets that a table's files name: their ``number``, what they are ``by`` and sorted by."""
    return next((f.metadata[_BUCKETED] for f in df.schema if _BUCKETED in f.metadata), None)


def _plain(df: DataFrame) -> DataFrame:
    """``df`` without what its columns say of the buckets of the table that they come from."""
    for f in df.schema:
        if _BUCKETED in f.metadata:
            df = df.withMetadata(f.name, {k: v for k, v in f.metadata.items() if k != _BUCKETED})
    return df


def write_parquet(store: TableStore, name: str, df: DataFrame) -> str:
    """Overwrite an unpartitioned table."""
    return store.write(name, df, "overwrite")


def write_partitioned(store: TableStore, name: str, df: DataFrame, cols: list[str],
                      spread: str = "size", ids: str | None = None) -> str:
    """Overwrite a table partitioned by ``cols``; see :meth:`TableStore.write` for ``spread`` and ``ids``."""
    return store.write(name, df, "overwrite", partition_by=cols, spread=spread, ids=ids)


CSV_WRITE_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_quoted(store: TableStore, name: str, df: DataFrame) -> str:
    """Write CSV with a header, every field quoted and inner quotes doubled; blanks are kept."""
    return store.write(name, df, "overwrite", fmt="csv", **CSV_WRITE_OPTIONS)


def insert_append(store: TableStore, name: str, df_or_sql) -> str:
    """INSERT INTO: add the rows; existing rows stay."""
    return store.write(name, df_or_sql, "append")


def load_from_select(store: TableStore, name: str, select: str, **tables: DataFrame) -> str:
    """Append the result of a SELECT to a table by column position.

    ``tables`` gives the DataFrames that the text names in braces: ``SELECT id FROM {songs}``.  See
    :func:`in_columns_of` for what is refused; the table then stays as it was.
    """
    return store.write(name, store.spark.sql(select, **tables), "append", by_position=True)


def reload_table(store: TableStore, name: str, df_or_sql, partition_by: list[str] | None = None) -> str:
    """Empty the table, then load it (a new version)."""
    return store.write(name, df_or_sql, "overwrite", partition_by=partition_by)


def load_dimension(store: TableStore, name: str, df_or_sql, insert_mode: str = "append") -> str:
    """Load a dimension in ``append`` (rows added) or ``truncate_insert`` (rows replaced) mode.

    Any other mode raises before anything is written.
    """
    if insert_mode not in INSERT_MODES:
        raise ValueError(f"insert_mode must be one of {INSERT_MODES}, not {insert_mode!r}")
    mode = "append" if insert_mode == "append" else "overwrite"
    return store.write(name, df_or_sql, mode)


def insert_ignore(target: DataFrame, rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """ON CONFLICT DO NOTHING: stored rows win, then the first new row of each key in ``order``.

    Returns the merged table; ``rows`` must carry ``order`` columns, which are
    dropped from the result.
    """
    keep = [c for c in target.columns if c not in key]
    fresh = first_per_key(rows.join(target.select(*key), key, "left_anti"), key, order, keep=keep)
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """ON CONFLICT DO UPDATE: the last new row of each key replaces all non-key columns, NULLs included."""
    keep = [c for c in target.columns if c not in key]
    latest = last_per_key(rows, key, order, keep=keep).select(*target.columns)
    return target.join(latest.select(*key), key, "left_anti").unionByName(latest)


def key_bucket(cols: list[Column | str], buckets: int) -> Column:
    """Bucket number of a key: ``pmod(xxhash64(key...), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols]), F.lit(buckets))


def write_keyed_table(store: TableStore, name: str, df: DataFrame, partition_key: list[str],
                      clustering_key: list[str], buckets: int) -> str:
    """A table for one access path: folders by a hash of the partition key, rows sorted by
    (partition key, clustering key) within.

    The input must already hold one row per key.  A lookup that filters on the
    same hash of its literals reads one folder (see :func:`bucket_filter`).  The
    number of buckets is stored with the table (see :func:`stored_buckets`).
    """
    laid = with_bucket_count(df, partition_key[0], buckets).withColumn("bucket", key_bucket(partition_key, buckets))
    return store.write(name, laid, "overwrite", partition_by=["bucket"],
                       sort_within=["bucket", *partition_key, *clustering_key])


def with_bucket_count(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with the bucket count in the metadata of its key column, which Parquet files keep."""
    return df.withMetadata(key, {"buckets": buckets})


def stored_buckets(table: DataFrame, key: str) -> int | None:
    """The bucket count a table was written with, or None if its files do not name one."""
    return table.schema[key].metadata.get("buckets")


def bucket_filter(values: dict[str, tuple[object, str]], buckets: int | None) -> Column:
    """Partition filter for :func:`write_keyed_table`: ``values`` maps key column to
    (value, exact type); the hash folds to a constant that prunes folders.  Without a
    bucket count, all folders are searched."""
    lits = [F.lit(v).cast(t) for v, t in values.values()]
    cond = F.col("bucket") == key_bucket(lits, buckets) if buckets else F.lit(True)
    for c, (v, t) in values.items():
        cond = cond & (F.col(c) == F.lit(v).cast(t))
    return cond


def write_distributed(store: TableStore, name: str, df: DataFrame, dist_key: str | None, sort_key: str | None,
                      buckets: int | None = None, ids: str | None = None, mode: str = "overwrite") -> str:
    """Place rows by a distribution key and order them by a sort key.

    With a distribution key the table is bucketed on it (co-located joins and
    aggregations), in ``buckets`` buckets, by default as many as the session's
    shuffle partitions so that bucket size follows the cluster's sizing.  With
    only a sort key it is range-partitioned and sorted, so min/max statistics
    let scans skip files.  Rows that are appended are placed in the same way.
    ``ids`` is as for :meth:`TableStore.write`.
    """
    if dist_key:
        buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        return store.write_bucketed(name, df, buckets, [dist_key], [sort_key] if sort_key else None, ids, mode)
    if sort_key:
        df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    return store.write(name, df, mode, ids=ids)


def reset_tables(store: TableStore, specs: dict[str, str]) -> None:
    """Drop and recreate: each table gets a new, empty version of its declared schema."""
    for name, ddl in specs.items():
        store.write(name, store.spark.createDataFrame([], ddl), "overwrite")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Deliver a table to a relational database over JDBC.

    Connection options are passed through and never logged.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table back from a relational database over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})
