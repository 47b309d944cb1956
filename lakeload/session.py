"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and UTC makes day and hour
# boundaries independent of where the driver runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs build their plans from many small DataFrame calls; capturing the
    # Python call site on each one costs several gateway round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "lakeload",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    The cluster and the number of shuffle partitions stay as ``spark-submit`` or
    the cluster's defaults set them, unless given here. ``checkpoint_dir`` is
    only applied when the deployment has not already named one in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        settings["spark.master"] = master
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in (settings | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir_setting(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_setting(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this library writes, which all executors share.

    Executors may be lost at any time, so intermediate and published tables
    live in the shared folder the cluster names in ``spark.checkpoint.dir``,
    or else beside the warehouse's tables, never in a machine-local folder.
    """
    root = shared_dir_setting(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), "lakeload", *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
