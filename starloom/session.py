"""Session settings and shared storage locations.

Jobs read their shared working folder from the session (``spark.checkpoint.dir``)
so that intermediate tables and outputs land on storage every executor can
reach. Nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "starloom.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Dirty payloads can repeat a key inside one JSON object; keep the last value instead of failing.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared output location.

    ``starloom.output.dir`` wins when set; otherwise the checkpoint folder is used.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark) + "/starloom-output"
    return f"{base.rstrip('/')}/{job}/{run_id or uuid.uuid4().hex}"
