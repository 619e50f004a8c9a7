"""Spark session and shared-folder helpers.

Jobs that must survive the loss of an executor cut their lineage with a
reliable ``checkpoint()`` or by writing a table into the shared folder named
by ``spark.checkpoint.dir``.  The helpers here read that setting from the
running session; only a local session without it (tests, a laptop run) gets
a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lendspark", extra: dict | None = None,
                  partition_bytes: str = "128m") -> SparkSession:
    """A session tuned for the loan-book jobs.

    Adaptive execution is on so joins can be re-planned at run time, small
    shuffle partitions coalesced and skewed ones split.  ``partition_bytes``
    sizes both file splits and the partitions adaptive execution aims for, so
    tasks stay well inside executor memory; on a cluster ``shuffle_partitions``
    should be about the data's shuffle size over that figure.  The UI is off
    because batch jobs need no server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Let Spark remove the checkpoint files of datasets that are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  When it is unset on a local session a
    new private folder is created and registered; on a cluster an unset value is
    an error, because a machine-local folder would vanish with its executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs on a cluster need a shared folder for checkpoints")
    root = tempfile.mkdtemp(prefix="lendspark-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root for one run's outputs."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a result must not change if recomputed (for example double sums
    whose rounding depends on the order rows arrive in) and where a lost
    executor must not force a rerun of the whole upstream plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
