"""Where jobs keep what they write: a shared folder named by the session.

Jobs that write tables, models or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh temporary folder;
a cluster session without it is refused, since machine-local folders vanish with an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running demandcast jobs")
    root = tempfile.mkdtemp(prefix="demandcast-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root, unique to one job run; writers create it on first use."""
    return os.path.join(shared_root(spark), "demandcast", f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder so later stages start from it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
