"""Session helpers for command-line runs and tests.

Library operators never create or configure a session; callers pass one in.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "vidcat", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UTC time zone.

    `master` is left to spark-submit unless given.  Adaptive execution
    coalesces small shuffle partitions and splits skewed join partitions at
    run time, which matters for the catalogue's hot video id.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in `spark.checkpoint.dir`; only when that is unset
    (a local run or a test) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    local = tempfile.mkdtemp(prefix="vidcat-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local
