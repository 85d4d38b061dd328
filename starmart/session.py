"""Session settings the library relies on.

Lineage is cut with reliable ``checkpoint()`` calls and warehouse tables are
written under a shared folder. Both come from the session: the folder named by
``spark.checkpoint.dir`` when the cluster sets it, otherwise Spark SQL's
warehouse directory, which a cluster also places on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and warehouse tables of this library."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/_starmart"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{work_root(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root, unique to one run."""
    return f"{work_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set adaptive execution and the other settings the jobs are planned for."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
