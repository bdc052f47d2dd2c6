"""Session construction and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts are avoided with try_* functions, times are
# wall-clock (NTZ) or converted explicitly, so UTC keeps DATE/TIMESTAMP rendering stable.
# GB2312 needs the legacy charset list, and malformed bytes decode to U+FFFD instead of
# failing the task.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every key it has seen; RocksDB keeps that state on local
    # disk with only a cache in memory, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "tickweb",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions afterwards).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings the charset decoding needs, safe to set on an existing session.

    Only decoding settings are touched; the session time zone and write modes of a shared
    session are left as they are (the jobs do not depend on them).
    """
    for key in ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction"):
        try:
            spark.conf.set(key, DEFAULT_CONF[key])
        except Exception:  # static or locked settings on shared sessions are left alone
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables: ``spark.checkpoint.dir``.

    It is read from the session. Only when it is unset in local mode (local runs and tests)
    does this create a private folder and register it as the checkpoint folder; on a
    cluster an unset folder is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach; "
                           "the jobs write checkpoints and intermediate tables there")
    local = tempfile.mkdtemp(prefix="tickweb-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_stamp() -> str:
    """A run identifier for quarantine folders and snapshots: UTC time plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{run_stamp()}"
