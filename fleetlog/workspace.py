"""Where jobs write intermediate and output tables.

Jobs write under the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster names shared
storage that survives executor loss. Only a local-mode session without one
gets a fresh temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set for local runs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared directory for this cluster")
        root = tempfile.mkdtemp(prefix="fleetlog-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory; returns it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new directory for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "fleetlog", job, uuid.uuid4().hex)
