"""Shared helpers of the data-set jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.sinks import TableStore
from encore.session import fresh_work_dir
from encore.sources.tables import load_table


def new_store(spark: SparkSession, name: str) -> TableStore:
    """A table store in a fresh folder under the shared checkpoint root."""
    return TableStore(spark, fresh_work_dir(spark, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def seeded_store(spark: SparkSession, data_dir: str, job: str, seeds: dict[str, str]) -> TableStore:
    """A fresh store whose tables start as copies of stored tables: ``{table: stored_name}``."""
    store = new_store(spark, job)
    for name, stored in seeds.items():
        store.write(name, load_table(spark, data_dir, stored))
    return store
