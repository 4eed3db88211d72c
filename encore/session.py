"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``: a shared, fault-tolerant location that every
executor can reach.  Each job run takes a fresh sub-folder, so nothing a run
writes collides with an earlier run and nothing needs deleting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from runtime
# sizes (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app: str = "encore",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests.

    In local mode, files on the local disk are written without Hadoop's
    side-car checksum files, which halves the file-creation work of
    many-folder tables.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    if master.startswith("local"):
        builder = builder.config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Read from the session; ``spark.checkpoint.dir`` is applied when the
    context has no checkpoint folder yet.  Only a local-mode session (one
    machine, so nothing to share) that names none gets a new temporary folder;
    on a cluster a machine-local folder would lose data with an executor, so an
    unset setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that all executors can reach")
        configured = tempfile.mkdtemp(prefix="encore-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/encore/{name}-{uuid.uuid4().hex[:12]}"
