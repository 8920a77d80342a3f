"""Where jobs keep intermediate tables and streaming state.

Jobs that cut lineage or keep streaming checkpoints write under the session's checkpoint
folder (``spark.checkpoint.dir``), which every machine of a cluster must share. A local session
without one gets a private folder; on a cluster its absence is an error, because each executor
would otherwise write to its own disk.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new private one only for a local session that has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            folder = tempfile.mkdtemp(prefix="farelens-ckpt-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), f"farelens-{label}-{uuid.uuid4().hex[:12]}")


def save(table: DataFrame, label: str) -> DataFrame:
    """The table written once to the shared checkpoint folder and read back, so that later steps do not redo it."""
    spark = table.sparkSession
    path = new_work_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
