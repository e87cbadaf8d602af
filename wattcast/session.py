"""Session settings and storage locations.

Jobs never hard-code a folder. Stored tables go under the *store root*: the
``wattcast.store.dir`` setting when present, otherwise a ``wattcast`` folder in
the session's SQL warehouse. Lineage is cut in the folder named by
``spark.checkpoint.dir`` (or the context's checkpoint directory); only when
neither is set does a job fall back to a folder under the store root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "wattcast.store.dir"

# Settings every wattcast session wants: UTC session clock, adaptive execution
# (runtime broadcast of small sides, partition coalescing, skew-join splits),
# microsecond Parquet timestamps so file statistics can skip row groups.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "wattcast",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with wattcast's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def store_root(spark: SparkSession) -> str:
    """Root folder for wattcast's stored tables."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "wattcast")


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return _join(store_root(spark), "runs", f"{name}-{stamp}-{uuid.uuid4().hex[:10]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(store_root(spark), "checkpoints", uuid.uuid4().hex)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
