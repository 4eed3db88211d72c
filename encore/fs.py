"""Small file-system helpers over the Hadoop FileSystem API.

Used to find table versions and to qualify paths; they work the same on a local
disk, HDFS or an object store.  Nothing here deletes anything.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
