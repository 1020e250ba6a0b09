"""Session helpers: shared storage for intermediate tables and models."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    Jobs that must write (models, ledgers, stream checkpoints, staged
    tables) write here, never to a machine-local temporary folder, so the
    output survives the loss of any executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
