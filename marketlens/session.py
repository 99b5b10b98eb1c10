"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    On a cluster pass ``master=None`` and let the launcher decide; ``conf``
    entries override the defaults (shuffle partitions, checkpoint dir, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts below it, so
    every executor sees them.  On a cluster the setting must be present.  A
    local-mode session (one machine, so any folder is shared) without the
    setting gets a new temporary folder of its own, recorded in the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable location for a named job output below the shared folder."""
    return "/".join([shared_dir(spark), "marketlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique location below the shared folder (one per call)."""
    return job_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
