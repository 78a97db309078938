"""Locations derived from the session: shared storage for checkpoints and job output.

On a cluster these resolve to the shared folders the cluster is configured
with (`spark.checkpoint.dir`, `spark.sql.warehouse.dir`), never to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, where managed tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, set on the context if only configured.

    Reads `spark.checkpoint.dir`; when the session has none, a folder under the
    shared warehouse location is used, so checkpoints survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
