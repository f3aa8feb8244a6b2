"""Session helpers: UTC time zone and the shared folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting that names a writable shared folder for job outputs; when unset the
# folder falls back to a subfolder of the session's checkpoint directory.
STORE_DIR_CONF = "pumpsentry.store.dir"


def build_session(app_name: str = "pumpsentry", master: str | None = None, **conf) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming de-duplication keeps every key it has seen; RocksDB holds that state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All candle times are UTC; formatting and hour truncation assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext).  Only a
    local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir() or d
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="pumpsentry-ckpt-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables under the shared store root.

    The root is ``pumpsentry.store.dir`` when set, else ``<checkpoint dir>/store``.
    """
    root = spark.conf.get(STORE_DIR_CONF, None)
    if not root:
        root = os.path.join(_strip_scheme(checkpoint_dir(spark)), "store")
    return os.path.join(root, *parts)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the store root for one run's intermediate output."""
    return store_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")
