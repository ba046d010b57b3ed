"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC session time and AQE.

    Period labels are computed from UTC times, so the session zone must be UTC
    whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Written tables, stream checkpoints and ``checkpoint()`` data all go below
    it. On a local session without the setting (tests, laptops) a fresh
    scratch folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    scratch = tempfile.mkdtemp(prefix="repopulse-")
    spark.conf.set(CHECKPOINT_CONF, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_dir(spark: SparkSession, name: str, fresh: bool = False, source: str | None = None) -> str:
    """A folder for one job's output below the shared folder.

    With ``source``, the path of the job's input, each input has a folder of
    its own, the same in every run. With ``fresh`` the folder name is unique,
    so a run never reuses (or has to delete) an earlier run's files.
    """
    base = shared_dir(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    if source:
        leaf = f"{leaf}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{base}/repopulse/{leaf}"
