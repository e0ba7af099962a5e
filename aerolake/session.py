"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "aerolake",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    Instants are handled in UTC, adaptive execution re-plans joins and
    splits skewed partitions at run time, and the web UI stays off.
    ``driver_memory`` only takes effect when this call starts the JVM (local
    mode); on a cluster it is set by the launcher.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or stage output write here. The directory comes
    from ``spark.checkpoint.dir``; it must be set on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = local_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_checkpoint_dir(spark: SparkSession) -> str:
    """A checkpoint folder for a session in local mode that names none.

    In local mode the driver's disk is the only disk, so a fresh temporary
    folder is shared by every task. On a cluster ``spark.checkpoint.dir``
    must name a shared folder; nothing is guessed there.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="aerolake-checkpoints-"))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set (tests)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = fallback
        if "://" not in base:
            os.makedirs(base, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def checkpoints_ready(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the session's shared checkpoint
    folder (``spark.checkpoint.dir``), or in local mode to a fresh folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        local_checkpoint_dir(spark)
