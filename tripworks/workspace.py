"""Where jobs put tables they write for themselves.

Jobs that must materialise a table (to cut lineage, or because the table is what the job
produces) write below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that is a shared, fault-tolerant file system, so a
lost executor never takes a written table with it. Only when the setting is missing (a bare
local session, as in tests) do we create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh private folder only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tripworks-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tripworks/{label}-{uuid.uuid4().hex[:12]}"
