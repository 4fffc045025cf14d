"""Session construction and the shared folder for written state.

Jobs that write tables, checkpoints or stream progress keep them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor.  Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starledger") -> SparkSession:
    """A session configured for the analyses: adaptive execution, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh folder is
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="starledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return os.path.join(shared_root(spark), "starledger", name, uuid.uuid4().hex)
