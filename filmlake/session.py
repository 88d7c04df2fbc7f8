"""Session settings and per-run work folders.

Jobs keep their scratch data (stream checkpoints, staged tables, result
tables of streaming runs) under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver can reach
it. Each run takes a fresh, uniquely named sub-folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for; callers building their own session may apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when set, or the context's checkpoint folder. Only a
    local session, whose executors share the driver's disk, may do without and
    uses a ``_checkpoints`` folder under its warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder (for ``DataFrame.checkpoint``) when it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job (created by the first write into it)."""
    return f"{checkpoint_root(spark)}/filmlake/{label}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "filmlake", master: str | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
