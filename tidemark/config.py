"""Session-level settings the jobs rely on: shared work folders and size limits."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest dimension, in rows, that a join ships to every task instead of shuffling.
# A content row is three narrow columns (about 40 bytes), so the bound is ~100 MB.
DEFAULT_BROADCAST_MAX_ROWS = 2_500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a distributed file system path that every executor can
    reach; all state tables, stream checkpoints and lineage cuts live below it.
    When the session has no such setting (a local session, as in tests) a local
    folder is created and registered, so local runs work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
