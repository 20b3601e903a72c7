"""Session settings the jobs rely on, and the shared work folder.

Times in both feeds are UTC instants; day and month buckets are taken in the
session time zone, so every job pins it (UTC unless told otherwise).  Sensor
lines may repeat a key; the JSON parser keeps the last value only when
duplicate keys are allowed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_TIME_ZONE = "UTC"


def prepare_session(spark: SparkSession, time_zone: str = DEFAULT_TIME_ZONE) -> SparkSession:
    """Pin the settings every job depends on; safe to call repeatedly."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", time_zone)
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Documents can be long: Python workers get few at a time, so that memory stays bounded.
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    # A local session runs on one machine, so a folder of this machine is shared.
    root = tempfile.mkdtemp(prefix="aerowx-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, so that ``DataFrame.checkpoint()`` can be used."""
    return _checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, under the session's checkpoint folder.

    The folder lives on the storage the cluster names in ``spark.checkpoint.dir``
    so that written tables and stream checkpoints survive executor loss.
    """
    return f"{_checkpoint_root(spark)}/aerowx/{name}/{uuid.uuid4().hex}"
