"""Session conventions shared by every job: UTC time and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ensure_utc(spark: SparkSession) -> None:
    """All times in the feed are UTC; calendar parts and labels must be too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, since a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="meetpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/meetpulse/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no other run uses."""
    return f"{work_root(spark)}/meetpulse/{job}/{uuid.uuid4().hex}"


def ts_literal(value: str | datetime) -> Column:
    """A UTC timestamp literal from ``'YYYY-MM-DD HH:MM:SS'`` or a naive UTC datetime."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))
