"""The three tables of a data folder: ``itineraries``, ``posts`` and ``profiles`` (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelens.schemas import POSTS, PROFILES, RAW, conform_schema


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw itineraries, conformed to the declared 27-column schema."""
    return conform_schema(spark.read.parquet(table_path(data_dir, "itineraries")), RAW)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, conformed to the declared 10-column schema."""
    return conform_schema(spark.read.parquet(table_path(data_dir, "posts")), POSTS)


def load_hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of which one profile owns a large share, in the schema of posts."""
    return conform_schema(spark.read.parquet(table_path(data_dir, "hot_posts")), POSTS)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records, conformed to the declared 11-column schema."""
    return conform_schema(spark.read.parquet(table_path(data_dir, "profiles")), PROFILES)
