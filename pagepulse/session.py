"""Session settings and the shared work folder.

All times in this library are UTC instants. Expressions such as ``date_trunc``,
``to_date`` and ``date_format`` follow the session time zone, so every job pins
it to UTC before it builds a plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "pagepulse", master: str | None = None, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    sort-merge joins into broadcast joins when a side measures small at run
    time, and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables or stream state need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pagepulse/{name}-{uuid.uuid4().hex}"
