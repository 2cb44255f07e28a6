"""Session settings and the shared working folder.

Jobs need a folder that every executor can reach for checkpoints, staged
tables and streaming state. It is taken from the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh folder of its own (as in tests); a cluster session must set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All day boundaries in the jobs are UTC (or an explicit zone)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible working folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tagtrail-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A path below the shared folder that no earlier run used."""
    return work_path(spark, "runs", f"{prefix}-{uuid.uuid4().hex[:12]}")


def table_root(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``{name}.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")
