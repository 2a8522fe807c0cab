"""Session settings and shared storage locations.

Every time-of-day computation in the library is done on UTC epoch values, so
results do not depend on ``spark.sql.session.timeZone``. Stored tables,
streaming progress and lineage cuts live under one *storage root*: the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORAGE_ROOT_CONF = "revload.storageRoot"


def build_session(app_name: str = "revload", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library is tuned for.

    AQE stays on so shuffle partitions coalesce, skewed joins split and small
    join sides switch to broadcast from measured, not guessed, sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streaming state (one entry per company and month) lives in
               # RocksDB rather than on the JVM heap, with incremental
               # changelog checkpoints.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return (master or "").startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Folder under which tables, quarantine sets and stream progress are kept.

    Order: the ``revload.storageRoot`` setting, then a ``revload`` folder in
    the cluster's shared ``spark.checkpoint.dir``. Only a single-machine (``local[...]``) session
    with neither set gets a fresh private folder; a cluster without a shared
    folder is a configuration error, never a silent machine-local path.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = _checkpoint_dir(spark)
    if shared:
        # Keep the library's tables apart from Spark's own checkpoint folders.
        return shared.rstrip("/") + "/revload"
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir (or revload.storageRoot) to a folder shared "
            "by all executors before running jobs that store tables.")
    root = tempfile.mkdtemp(prefix="revload-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(STORAGE_ROOT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set below the storage root when unset."""
    current = _checkpoint_dir(spark)
    if current:
        return current
    folder = storage_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
