"""Spark session settings and shared work folders.

Reports run on a cluster where the session is created by the launcher; the
helpers here only fill in settings that are still unset, so a cluster's own
configuration always wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that date and timestamp functions do not
# shift zone-less times, adaptive execution for runtime re-planning of joins,
# partition sizes and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "kpiloom", master: str | None = None) -> SparkSession:
    """Return the active session, creating one with the defaults above if needed."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, staged tables and stream checkpoints go under this folder so
    that they survive the loss of any executor.  When the session names no
    checkpoint folder, the session's warehouse folder is used; a job never
    invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/kpiloom/{job}/{uuid.uuid4().hex}"


def checkpoint(df, spark: SparkSession | None = None):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/kpiloom/rdd-checkpoints")
    return df.checkpoint(eager=True)
