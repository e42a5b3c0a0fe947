"""Session-level helpers: the shared checkpoint folder and fresh output paths."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the directory already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting (and registers it). When neither is set, a
    session that runs in one process gets a new temporary folder; on a cluster this
    raises, as a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="citeweave-")
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (a folder on shared storage) before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the checkpoint root for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{kind}-{uuid.uuid4().hex}"
