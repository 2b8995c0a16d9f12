"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package: adaptive execution picks join
# strategies from runtime sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every distinct cleaned row; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fundlake",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stored tables and exports.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, which is then also
    registered as the checkpoint directory so ``checkpoint()`` works.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server owns checkpointing; only the setting is readable.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        # The configured folder itself (not the per-application subfolder that
        # Spark creates under it), so stable job folders survive a new session.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local_dir = tempfile.mkdtemp(prefix="fundlake-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def job_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder under the shared work root in which a job keeps what it stores about one source.

    It stays the same from run to run, so a rerun replaces or continues what the last one left.
    """
    return os.path.join(work_root(spark), f"{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
