"""Spark session settings the engine relies on, and its shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Timestamps are instants and calendar fields are
# UTC, so the session zone is pinned; AQE re-plans joins and coalesces or
# splits skewed shuffle partitions at run time.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the engine needs to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "berthwatch", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the engine's settings, for command-line runs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**ENGINE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Jobs write their tables and lineage cuts below it, so every executor can
    read them back after a failure.  Without that setting they go below the
    warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        # The warehouse is shared as well; checkpoints go there, too.
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables below the shared folder."""
    return f"{shared_dir(spark)}/berthwatch/{label}-{uuid.uuid4().hex[:12]}"
