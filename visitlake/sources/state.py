"""Where jobs keep state that must survive a lost executor or a restart.

Streaming checkpoints, resumable backfills and lineage cuts all live under the
shared folder the cluster names in ``spark.checkpoint.dir``. A session that
names none is only accepted in local mode, where a fresh folder under the
system temporary directory is set as the checkpoint folder for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="visitlake-state-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def shared_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root. ``fresh`` adds a unique leaf so
    that independent runs never see each other's files."""
    path = os.path.join(checkpoint_root(spark), "visitlake", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
