"""Session helpers: where a job may keep its files.

Jobs that write (raw copies, tables, streaming checkpoints) keep them under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent, as in a local
session, a private folder is created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="eventstrata-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventstrata/{label}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """A short unique tag, used to keep the table namespaces of separate runs apart."""
    return uuid.uuid4().hex[:10]
