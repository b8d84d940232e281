"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder
    is made under the system temp directory and registered as the checkpoint
    folder; on a cluster the setting is required.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            base = None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="simwatch-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run inside the shared working folder."""
    return f"{shared_dir(spark)}/simwatch/{name}-{uuid.uuid4().hex[:12]}"
