"""Session settings and shared working folders.

Jobs that write (the series store, ledgers, export sinks, streaming checkpoints) need a folder
every executor can reach.  The cluster names one in ``spark.checkpoint.dir``; jobs place their
own uniquely named sub-folders under it and never touch anything else there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All period arithmetic and ISO text is defined in UTC.  JSON objects with a repeated key
    keep the last value (as JSON readers commonly do) instead of failing the job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/hexcast/{name}-{uuid.uuid4().hex[:12]}"
