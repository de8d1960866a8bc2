"""Session settings and shared storage locations.

Jobs that persist intermediate results write under the folder the session names in
``spark.checkpoint.dir``; on a cluster this is shared storage that survives the loss
of an executor.  Only when that setting is absent (a local test session) do we pick a
fresh local folder ourselves; a cluster session without one is refused.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "moldcost",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic partition overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


LOCAL_FALLBACK_KEY = "moldcost.local.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only when none is set."""
    context = spark.sparkContext
    current = (context.getConf().get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
               or spark.conf.get(LOCAL_FALLBACK_KEY, None))
    if not current:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="moldcost-ckpt-")
        spark.conf.set(LOCAL_FALLBACK_KEY, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
