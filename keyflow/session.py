"""Session construction and the shared work folder.

Jobs that persist intermediate tables or streaming checkpoints place them
under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  The folder is read from the
session; a caller that has not set it must pass explicit paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every keyflow job assumes: UTC wall clock for text rendering of
#: times, adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with keyflow's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Raises if neither is set, because a machine-local fallback would break
    on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that persist state")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
