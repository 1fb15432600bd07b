"""Where jobs keep their outputs and state.

Jobs write to a caller-given folder. Table-level queries that must write (the end-to-end
jobs, the upsert and the streams) put their files under the session's checkpoint folder,
which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fraudscope/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as hdfs:// intact."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
