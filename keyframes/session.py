"""Session settings and shared locations.

Every job writes its tables, exports and streaming checkpoints below two roots
that the cluster already names:

* ``spark.sql.warehouse.dir`` for tables and exported files, and
* ``spark.checkpoint.dir`` for lineage checkpoints and stream checkpoints.

Both are read from the running session; a checkpoint folder is only set when
the session has none, and then inside the warehouse, which is shared storage on
a cluster.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_DATABASE = "movielens"

# Settings for a session that runs these jobs: adaptive execution re-plans joins
# and partition counts from runtime sizes, splits skewed join partitions and turns
# a join into a broadcast only when the measured side is small. Stream state (the
# line numbers seen by deduplication, open daily windows) lives in RocksDB on the
# executors' local disks rather than on the JVM heap, and is checkpointed with
# each batch, so it can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "keyframes", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def run_id() -> str:
    """A fresh identifier for one run of a job; later runs sort after earlier ones."""
    return f"{time.time_ns() // 1_000_000:013d}_{uuid.uuid4().hex[:8]}"


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set inside the warehouse if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    if not sc.master.startswith("local") and not configured and target.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database
