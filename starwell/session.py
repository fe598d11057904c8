"""Spark session settings and the shared folder where runs keep their intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the loads are tuned for. Adaptive execution re-plans joins at run time, splits skewed
# join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.showConsoleProgress": "false",
}


def builder(app_name: str = "starwell", master: str | None = None, **conf: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; extra ``conf`` entries override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Staged tables, run logs and scratch exports live below it, so that a lost executor or a
    restarted driver finds them again. There is deliberately no fallback to a local temp folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the driver and all executors"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name below the shared folder, for one run's own tables."""
    return f"{shared_folder(spark)}/starwell/{label}-{uuid.uuid4().hex[:12]}"
