"""Session settings and the shared work folder.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so it
survives the loss of any one of them.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, ANSI arithmetic and casts
# (overflow is an error, never a silent NULL), and adaptive execution so
# that shuffle partitions are coalesced and skewed join partitions split;
# stream state on disk, since distinct lines may outgrow executor memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "retailhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, snapshots and stream checkpoints.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it
    (a test or a laptop run) gets a fresh private folder, which is also set
    as its checkpoint folder; a cluster session without it is an error,
    because a machine-local folder would not be seen by other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="retailhouse-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_location(spark: SparkSession, kind: str = "warehouse") -> str:
    """A fresh, unused folder below the work root for one run."""
    return f"{work_root(spark)}/retailhouse/{kind}-{uuid.uuid4().hex[:12]}"
