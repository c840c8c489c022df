"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or stream state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  When that setting is
unset (a laptop or a test) the Spark SQL warehouse folder is used instead and
registered as the checkpoint folder, so that ``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Remove checkpoint files once nothing refers to them; a stream would fill the shared folder otherwise.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "candela", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/candela-work"
    base = base.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; runs never share or reuse one."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
