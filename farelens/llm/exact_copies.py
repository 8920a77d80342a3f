"""Group documents of equal text by looking at no more of each than is needed.

Texts count as equal if they match once white space is deleted. Most can be told from all others
by their length and a hash of their first letters, so one read of the table counts how often each
such pair occurs. Only what still agrees with another text is then hashed in full and grouped.

The pairs that occur more than once reach the second read as a bitmap of fixed size, whatever the number
of documents. Two pairs that share a bit only cause a full hash too many. No text is shuffled.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from farelens.llm.exchange import text_batches
from farelens.llm.tables import save
from farelens.llm.wordhash import mix
from farelens.operators.joins import salted_join

WHITE_SPACE = b" \t\n\x0b\f\r"
FIRST_BYTES = 64
BITMAPS = 1024
BITMAP_BITS = 32768  # of one bitmap of Spark's bitmap functions


def _squeezed(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text without white space."""
    return [text.translate(None, WHITE_SPACE) for text in pc.fill_null(column, "").cast(pa.binary()).to_pylist()]


def _places(texts: list[bytes]) -> np.ndarray:
    """Which bit of all bitmaps stands for a text's length and first letters."""
    lengths = np.fromiter(map(len, texts), np.uint64, len(texts))
    heads = np.fromiter((zlib.crc32(text[:FIRST_BYTES]) for text in texts), np.uint64, len(texts))
    return (mix(mix(lengths) ^ heads) % np.uint64(BITMAPS * BITMAP_BITS)).astype(np.int64)


def _repeated_places(texts: DataFrame) -> np.ndarray:
    """Bits of the places that two or more texts have: 4 MB."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(_places(_squeezed(batch.column(0))))], ["place"])

    places = texts.mapInArrow(place, "place bigint").groupBy("place").count().where("count > 1")
    bitmaps = places.groupBy(F.expr(f"place div {BITMAP_BITS}").cast("int").alias("number")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits"))
    bits = np.zeros((BITMAPS, BITMAP_BITS // 8), np.uint8)
    for bitmap in bitmaps.collect():  # BITMAPS rows at most
        bits[bitmap.number] = np.frombuffer(bitmap.bits, np.uint8)
    return bits.ravel()


def group_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", hash_all: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; a NULL text is an empty one. Of
    equal texts the one with the most characters stays (white space counted), then the one with the
    smallest id; ``keep_id`` is its id. A row without an id stays only if all of its group have
    none. Rows that repeat an id are counted each and share a verdict. An empty table gives no rows.

    ``text_sha256`` is the hash of the text without white space. It is computed where other texts may
    be equal and is otherwise NULL, unless ``hash_all`` asks for it everywhere.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"), F.col(doc_id).alias("doc_id"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_places(texts.select("text")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in text_batches(batches, 0):
            squeezed = _squeezed(batch.column(0))
            place = _places(squeezed)
            shared = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            hashes = [hashlib.sha256(body).hexdigest() if hash_all or seen else None for body, seen in zip(squeezed, shared.tolist())]
            n_chars = pc.fill_null(pc.utf8_length(batch.column(0)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(1), n_chars, pa.array(shared), pa.array(hashes, pa.string())],
                                             ["doc_id", "n_chars", "shared", "text_sha256"])

    schema = StructType([texts.schema["doc_id"]]).add("n_chars", LongType()).add("shared", BooleanType()).add("text_sha256", StringType())
    rows = save(texts.mapInArrow(digest, schema), "text-hashes")
    shared = rows.where("shared")
    best = F.min(F.struct(F.col("doc_id").isNull(), -F.col("n_chars"), "doc_id")).alias("best")
    groups = shared.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best)
    found = salted_join(shared, groups, "text_sha256", ["doc_id"]).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "text_sha256")
    alone = rows.where("not shared").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.union(alone).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: which of the equal texts stays, with the hash of each text."""
    return group_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), hash_all=True)
