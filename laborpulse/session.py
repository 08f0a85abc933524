"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the survey workload on any cluster size: adaptive
# execution re-plans shuffles at run time (coalescing small partitions and
# splitting skewed ones) and all times are handled in UTC.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "laborpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings.

    ``master`` is only needed outside ``spark-submit`` (for example
    ``local[8]`` on a workstation).  Extra ``conf`` entries win over defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, stream progress and curated tables written by the jobs live
    under it, so every executor and a restarted driver can reach them.  When
    the setting is missing and Spark runs in local mode, a fresh folder is
    made and registered; on a cluster the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # Local mode only: one machine, so a local folder is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="laborpulse-"))
        root = sc.getCheckpointDir()
    # Keep the scheme (file:, hdfs:, s3a: ...) so every reader resolves the
    # same shared folder.
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "laborpulse", f"{purpose}-{uuid.uuid4().hex}")
