"""Spark session settings the operators rely on.

All timestamps are UTC instants, so the session zone is pinned to UTC.  AQE
stays on so joins against dimensions whose size is only known at run time are
turned into broadcast joins when (and only when) their measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and skewed shuffle partitions are
split.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job needs regardless of cluster size.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

#: The folder of each local application that has no ``spark.checkpoint.dir``.
_LOCAL_DIRS: dict[str, str | None] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings of :data:`REQUIRED_CONF` to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("demandcast")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written state.

    Reads ``spark.checkpoint.dir`` from the session.  On a cluster it must be
    set: a folder on one machine cannot be read by the others, so its absence
    is an error.  A local session (one machine) without the setting gets one
    fresh folder for its lifetime.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster can reach")
        configured = _LOCAL_DIRS.setdefault(spark.sparkContext.applicationId, None) or tempfile.mkdtemp(prefix="demandcast-")
        _LOCAL_DIRS[spark.sparkContext.applicationId] = configured
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one job run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
