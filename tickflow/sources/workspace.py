"""Shared working folders under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage that every
executor and the driver can reach; jobs that need somewhere to write (a
scratch copy before an overwrite, a streaming checkpoint) take a fresh
folder below it. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, as set by ``spark.checkpoint.dir`` or ``setCheckpointDir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (needed for checkpoints and scratch output)")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<checkpoint root>/tickflow/<name>-<uuid>``."""
    return f"{shared_root(spark)}/tickflow/{name}-{uuid.uuid4().hex}"
