"""Session-level helpers: where jobs may put intermediate files.

Jobs that cut lineage or stage results write them below the folder the cluster
names in ``spark.checkpoint.dir``. On a local session without that setting a
private temporary folder is created and registered, which is only sensible
because every task of a local session runs on this machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class ScratchError(RuntimeError):
    """Raised when a cluster session names no shared checkpoint folder."""


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate results of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not be visible to
    executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise ScratchError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="starwright-")
    spark.conf.set(CHECKPOINT_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_path(spark: SparkSession, purpose: str) -> str:
    """A path below the scratch root that no other call has used."""
    path = f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
