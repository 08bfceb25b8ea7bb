"""Session helpers: settings the jobs rely on and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the ingestion jobs are written for.  They are safe for any session:
# adaptive execution re-plans joins and partition counts from runtime sizes,
# and times are read and printed in UTC.  One concurrent output writer lets a
# task whose rows share one partition value (a landed micro-batch and its
# single batch_ms) write without first sorting its rows; tasks seeing more
# values fall back to the usual sort.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.maxConcurrentOutputFileWriters": "1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Fill in :data:`RECOMMENDED_CONF` where the session has no value.

    Settings with a value (Spark's own defaults included) are kept, except
    that the concurrent output writers are raised from their default of 0.
    The jobs do not depend on the session time zone.
    """
    for key, value in RECOMMENDED_CONF.items():
        current = spark.conf.get(key, None)
        if current is None or (key == "spark.sql.maxConcurrentOutputFileWriters" and current == "0"):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, ``spark.checkpoint.dir``.

    Intermediate tables and landed outputs of the bundled jobs go there, so
    every executor can read them.  Only a session without that setting (a
    local test session) gets a fresh local folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if not setting:
        setting = tempfile.mkdtemp(prefix="sluice-")
    spark.sparkContext.setCheckpointDir(setting)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
