"""Where streaming jobs keep checkpoints and landed tables.

Jobs use the shared folder named by ``spark.checkpoint.dir``, so state and
landed data survive the loss of any executor.  Only a local-mode session
without that setting gets a private folder, created for it on first use.
Each run takes a new sub-folder and never deletes anything it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one gets a private folder."""
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidepool-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_KEY, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
