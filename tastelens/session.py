"""Spark session settings and shared storage locations.

Every job reads its inputs with ``spark.read`` and writes stage tables under one
shared root, so a lost executor only costs a recomputation from stored data.
The root is, in order of preference: the ``spark.tastelens.output.dir`` setting or the
cluster's ``spark.checkpoint.dir``. Only a session on a single machine may do without
both; it writes to the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tastelens.output.dir"

# Settings every job relies on: adaptive execution re-plans joins once input
# sizes are known (broadcast only when measured small, split skewed keys), and a
# fixed time zone makes dates reproducible.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tastelens", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at the cluster's shared ``spark.checkpoint.dir``.

    Where that is unset, checkpoints go to a folder under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or output_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which stage tables, exports and models are written."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all "
                         "executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``.

    Writing each run to its own folder means no job ever overwrites or deletes
    data it did not create in the same run.
    """
    return f"{output_root(spark)}/tastelens/{job}/run-{uuid.uuid4().hex}"


def stable_output_path(spark: SparkSession, job: str, key: str) -> str:
    """A folder that stays the same across runs with the same ``key``.

    Used for restartable work (stream checkpoints, page stores) where a rerun must
    find what the stopped run left behind.
    """
    return f"{output_root(spark)}/tastelens/{job}/{key}"
