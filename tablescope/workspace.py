"""Shared working folders for jobs that write tables.

Jobs that save results or keep streaming state need a folder every executor can
reach. The cluster names one in ``spark.checkpoint.dir``; jobs create a fresh
sub-folder there for each run. A local session without that setting gets a
private temporary folder, which is only sound when driver and executors share
one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set from the session config."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tablescope-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    if "://" not in root:
        os.makedirs(os.path.join(root, "tablescope"), exist_ok=True)
    return f"{root}/tablescope/{name}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, by a checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()
