"""Pack documents into token sequences of fixed capacity by the sum of squares.

Documents longer than a sequence are cut into full pieces and a shorter first one. The rest is
placed one by one, longest first: among the open bins with room, each piece goes where the sum of
the squared numbers of open bins per residual gap becomes smallest, so that gaps of every size
stay available. Pieces are dealt to groups by a hash; groups pack side by side, and what they
leave open at the end is under a thousandth of all sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.tokens import text_encoder

CAPACITY = 1024
END_ID = 2
GROUP_DOCS = 8000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; lengths are from 1 to ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = np.flatnonzero(count[length:]) + length
        if len(room):
            left = room - length
            change = np.where(left > 0, 2 * count[left] + 1, 0) - 2 * count[room] + 1
            gap = int(room[change.argmin()])
            place = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, place = capacity, made
            made += 1
        bins[piece], offsets[piece] = place, capacity - gap
        if gap > length:
            open_bins[gap - length].append(place)
            count[gap - length] += 1
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                  capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``spread``.

    Each document is its token ids and ``end_id``. All pieces but the first are full. ``spread`` is
    a hash that deals pieces out evenly, also those of a repeated document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_batches(batches, 1, 1 << 20):
            rows: list[tuple] = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                total, a, piece = len(ids) // 4, 0, 0
                while a < total:
                    b = a + ((total - a - 1) % capacity + 1 if a == 0 else capacity)
                    crc = zlib.crc32(ids[4 * a:4 * b])
                    rows.append((key, piece, a, b - a, crc, zlib.crc32(f"{key} {piece} {len(rows)}".encode())))
                    a, piece = b, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "spread"])

    rows = docs.select(F.col(doc_id).cast("bigint"), F.coalesce(F.col(text).cast("string"), F.lit("")))
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, spread bigint")


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                   capacity: int = CAPACITY, end_id: int = END_ID, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where each piece of each document lies: its sequence and its offset there, gapless from 0.

    Columns: ``doc_id``, ``piece``, ``start`` (in the document's ids), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. NULL and empty texts are a single end id. Repeated rows are packed
    each. ``group_docs``: about how many documents are packed together.
    """
    groups = max(1, docs.count() // group_docs)

    def place(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
        table = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        table = table.append_column("sequence_id", pa.array(bins * groups + key[0].as_py()))
        return table.append_column("offset", pa.array(offsets))

    pieces = cut_documents(docs, tokenizer, text, doc_id, capacity, end_id)
    return pieces.withColumn("group", F.col("spread") % groups).groupBy("group").applyInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All texts of the ``documents`` table in sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
