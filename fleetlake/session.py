"""Spark session settings the library relies on."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC session clock (date and hour boundaries are
# computed zone-independently anyway, this keeps displayed values in UTC),
# adaptive execution for skewed shuffles and run-time join selection.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlake", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one ``spark.checkpoint.dir`` names; where that is unset, a folder in
    the warehouse, which executors share as well.  Never a machine-local folder
    of its own, so a lost executor does not lose checkpointed data.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    return path or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Lets go of the shuffle files of finished jobs.

    Spark deletes them once the driver's JVM has collected the plans that wrote
    them.  A driver with memory to spare may do that long after a job of several
    steps has filled the executors' disks, so such jobs ask for it between steps.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
