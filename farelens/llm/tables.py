"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelens.session import new_work_dir


def save(table: DataFrame, label: str) -> DataFrame:
    """The table written once to the shared checkpoint folder and read back, so that later steps do not redo it."""
    spark = table.sparkSession
    path = new_work_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
