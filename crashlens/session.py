"""Spark session and shared-storage helpers.

Every job in this package is a lazy DataFrame plan; the only state it keeps
outside Spark is written tables and streaming checkpoints.  Those go under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local temporary folder, so a lost executor or a restarted job finds
them again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crashlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so that joins against small dimension tables turn into
    broadcasts at run time and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or a directory already
    given to ``setCheckpointDir``).  Only a local-mode session without one
    gets a fresh folder of its own, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared "
            "folder for its checkpoints and written tables")
    local = tempfile.mkdtemp(prefix="crashlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one written table."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate that several branches of one plan read.

    Without it each branch recomputes the intermediate, and column pruning
    makes the branches' copies differ so Spark cannot share them.  The
    checkpoint goes to the shared folder, so it survives executor loss and
    cuts the lineage of everything downstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
