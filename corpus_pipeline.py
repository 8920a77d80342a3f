"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack its documents.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns the documents
that go on, with the columns of the ``documents`` table; the last returns where each document lies
in the packed sequences. ``run`` applies them to a folder's ``documents`` table and writes what each
stage keeps before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import decontaminate, language_id, lines, nearcopies, packing
from farelens.llm.tables import save


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model of the labelled ones among them."""
    return language_id.keep_recognised(docs, language_id.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those of which nothing is left go."""
    rows = lines.remove_repeated_lines(docs).where("n_removed = 0 or trim(translate(kept_text, '\n\r\t', '   ')) <> ''")
    changed = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))}
    return rows.select(*(changed.get(c, F.col("row").getField(c)).cast(t).alias(c) for c, t in docs.dtypes))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return nearcopies.remove_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", recognise_language),
    ("lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
