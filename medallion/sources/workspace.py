"""Where jobs that write keep their output when no root is given.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session with no such setting (a test
or a laptop run) gets a fresh temporary folder, which is then also set as the
session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="medallion-")
    sc.setCheckpointDir(base)
    return base


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's layers."""
    return f"{checkpoint_base(spark)}/medallion/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"
