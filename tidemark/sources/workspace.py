"""Folders for checkpoints, sinks and saved models.

Jobs that keep state or write outputs place them under the shared folder the
cluster names in ``spark.checkpoint.dir``, so a lost executor or a restarted
driver finds them again. Each run takes a fresh sub-folder; nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    If the session names none and runs in local mode (tests, laptops), a new
    folder is made under the local temporary directory and recorded as the
    session's checkpoint folder. On a cluster an unset folder is an error,
    because executors cannot share a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) expose only the setting
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", local)
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:  # sessions without a SparkContext (Spark Connect) keep only the setting
        pass
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
