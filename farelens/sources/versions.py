"""Tables that are replaced as a whole: every version in a folder of its own, read once it is complete."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, store_dir: str) -> list[str]:
    """Paths of the finished versions under ``store_dir``, oldest first."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/version-*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def write_version(table: DataFrame, store_dir: str, number: int, attempt: str) -> None:
    """Write version ``number``; ``attempt`` keeps the folders of an interrupted and a repeated try apart."""
    table.write.parquet(f"{store_dir}/version-{number:012d}-{attempt}")


def latest_version(spark: SparkSession, store_dir: str) -> tuple[int, DataFrame] | None:
    """Number and content of the newest complete version, or None."""
    versions = complete_versions(spark, store_dir)
    if not versions:
        return None
    return int(re.search(r"version-(\d+)[^/]*$", versions[-1])[1]), spark.read.parquet(versions[-1])
