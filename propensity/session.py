"""Session helpers: the shared work folder and a session builder for the CLI."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stores and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a path
    every executor can reach, e.g. HDFS or an object store). Only when the
    session does not name one and the master is local is a folder under the
    local temporary directory used and set as the context's checkpoint
    folder, so later calls agree; on a cluster an unset folder is an error. Job outputs under
    it are keyed by content or by a fresh run id, so runs never overwrite
    each other.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "a machine-local folder is only used in local mode")
        path = os.path.join(tempfile.gettempdir(), "propensity-work")
        os.makedirs(path, exist_ok=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A sub-folder of the work folder for one job; ``fresh`` makes it unique per call."""
    base = f"{work_dir(spark)}/{name}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def build_session(app: str = "propensity", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b.getOrCreate()
