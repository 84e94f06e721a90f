"""Where jobs keep durable intermediate state: the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every executor can
reach; jobs put stores, stream checkpoints and lineage cuts below it.  Only a local
session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pedalgrid-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pedalgrid/{label}-{uuid.uuid4().hex[:12]}"
