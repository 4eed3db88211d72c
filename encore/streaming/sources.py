"""Streams of daily files landing under a folder.

Each micro-batch takes whole files.  Rows carry the file they came from
(relative to the landing root) and, once inside a batch, their 0-based line
number, so "latest row wins" rules can use arrival order across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import file_row_ordinal
from encore.schemas import CSV_SCHEMA, LOG_SCHEMA
from encore.sources.files import CSV_READ_OPTIONS, relative_path


def landing_stream(spark: SparkSession, root: str, fmt: str, schema, file_col: str,
                   pattern: str, max_files_per_trigger: int | None = None,
                   options: dict | None = None) -> DataFrame:
    """Files matching ``pattern`` at any depth under ``root`` as a stream, with the path
    relative to ``root`` in ``file_col`` and the split start in ``_block``."""
    reader = (spark.readStream.format(fmt).schema(schema).options(**(options or {}))
              .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select("*", relative_path(spark, root).alias(file_col),
                                    F.col("_metadata.file_block_start").alias("_block"))


def log_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The JSON activity log as daily files land, with ``file_path``."""
    return landing_stream(spark, root, "json", LOG_SCHEMA, "file_path", "*.json",
                          max_files_per_trigger)


def csv_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The CSV activity export as daily files land, every field text, with ``file_name``."""
    return landing_stream(spark, root, "csv", CSV_SCHEMA, "file_name", "*.csv",
                          max_files_per_trigger, options=CSV_READ_OPTIONS)


def with_line_numbers(batch: DataFrame, file_col: str) -> DataFrame:
    """Add ``line_no`` to a micro-batch: files are whole within a batch, so the position
    within the batch's rows of a file is the line number."""
    tagged = batch.withColumn("_seq", F.monotonically_increasing_id())
    return file_row_ordinal(tagged, file_col, "_block", "_seq").drop("_block", "_seq")
