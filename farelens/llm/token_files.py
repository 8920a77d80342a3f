"""Store documents as compressed token ids that can be read one by one.

Documents are sorted by id into files. Each is compressed on its own with a zstandard dictionary
that was trained on id arrays, so a short document costs little and is read without its
neighbours. A file holds the compressed documents one after another, then the index:

    frames | ids of documents, offsets, token counts (int64 each) | dictionary hash (32 bytes)
    | number of documents (int64) | "TOKENS01"

Beside the files lie ``dictionary`` and ``manifest.json``, which names the files in order with
their documents and tokens, the dictionary's hash and the bytes of one id.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.tokens import text_encoder
from farelens.session import new_work_dir

MAGIC = b"TOKENS01"
END_ID = 1
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS = 2000  # documents that the dictionary is trained on, at most
SAMPLE_BYTES = 16 << 10  # of each of them, at most
NO_ID = -(1 << 63)


def _store(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url)


def _publish(url: str, name: str, parts: list[bytes]) -> None:
    """Write a file under a passing name and move it into place, so that readers see it whole."""
    store, folder = _store(url)
    passing = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        for part in parts:
            out.write(part)
    store.move(passing, f"{folder}/{name}")


def _train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, width: str) -> bytes:
    """A dictionary from a bounded sample of documents; empty where there are too few to train one."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0, 1 << 20):
            ids = [np.frombuffer(x, "<u4").astype(width).tobytes()[:SAMPLE_BYTES]
                   for x in text_encoder(tokenizer).encode(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    total = max(1, docs.count())
    texts = docs.select("text").where(F.length("text") > 20).sample(min(1.0, 1.5 * SAMPLE_DOCS / total), 7).limit(SAMPLE_DOCS)
    samples = [bytes(row.ids) for row in texts.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(docs: DataFrame, url: str, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
                 end_id: int = END_ID, vocabulary: int = 1 << 16) -> dict:
    """Write all documents in ascending id order into the folder ``url``, and return the manifest.

    Each document is its ids and ``end_id``; NULL and empty texts are only that. A NULL id comes
    first; rows that share an id are kept, in the order of their texts. ``vocabulary`` bounds the
    ids: up to 65,536 they take two bytes, else four.
    """
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    docs = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    store, folder = _store(url)
    store.create_dir(folder, recursive=True)
    content = _train_dictionary(docs, tokenizer, end_id, width)
    digest = hashlib.sha256(content).digest()
    _publish(url, "dictionary", [content])
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared.value), write_content_size=True)
        end = np.array([end_id], "<u4").tobytes()
        keys, sizes, counts = [], [], []
        name = f"part-{TaskContext.get().partitionId():06d}"
        passing = f"{folder}/.{name}-{uuid.uuid4().hex}"
        target = _store(url)[0]
        with target.open_output_stream(passing) as out:
            for batch in text_batches(batches, 1, 1 << 20):
                keys += batch.column(0).to_pylist()
                for ids in text_encoder(tokenizer).encode(batch.column(1).to_pylist()):
                    ids = np.frombuffer(ids + end, "<u4")
                    frame = packer.compress(ids.astype(width).tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(ids))
            offsets = np.cumsum([0, *sizes])[:-1]
            for column in (keys, offsets, counts):
                out.write(np.asarray(column, "<i8").tobytes())
            out.write(digest + np.array([len(keys)], "<i8").tobytes() + MAGIC)
        if keys:
            target.move(passing, f"{folder}/{name}")
            yield pa.record_batch({"name": [name], "documents": [len(keys)], "tokens": [sum(counts)]})
        else:
            target.delete_file(passing)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "name string, documents bigint, tokens bigint").collect()
    manifest = {"files": sorted((r.asDict() for r in files), key=lambda r: r["name"]), "dictionary": digest.hex(), "width": width}
    _publish(url, "manifest.json", [json.dumps(manifest).encode()])
    return manifest


class TokenFile:
    """One file of documents, opened for reading single ones."""

    def __init__(self, url: str, name: str, dictionary: bytes, width: str):
        store, folder = _store(url)
        self.file = store.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        digest, count, magic = (lambda t: (t[:32], int(np.frombuffer(t[32:40], "<i8")[0]), t[40:]))(self.file.read_at(48, size - 48))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is not a token file of this dictionary")
        index = np.frombuffer(self.file.read_at(24 * count, size - 48 - 24 * count), "<i8").reshape(3, count)
        self.doc_ids, self.counts = index[0], index[2]
        self.offsets = np.r_[index[1], size - 48 - 24 * count]
        self.width = width
        self.unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def read(self, i: int) -> np.ndarray:
        """Ids of the i-th document; only its own bytes are read."""
        frame = self.file.read_at(int(self.offsets[i + 1] - self.offsets[i]), int(self.offsets[i]))
        return np.frombuffer(self.unpacker.decompress(frame), self.width)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Ids of the first document with this id."""
        i = int(np.searchsorted(self.doc_ids, doc_id))
        return self.read(i) if i < len(self.doc_ids) and self.doc_ids[i] == doc_id else None


def _read_whole(url: str, name: str) -> bytes:
    store, folder = _store(url)
    with store.open_input_file(f"{folder}/{name}") as file:
        return file.read()


def read_tokens(spark: SparkSession, url: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids`` (unsigned 32-bit, little-endian)."""
    manifest = json.loads(_read_whole(url, "manifest.json"))
    files = manifest["files"]
    starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
    dictionary = spark.sparkContext.broadcast(_read_whole(url, "dictionary"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                file = TokenFile(url, files[number]["name"], dictionary.value, manifest["width"])
                before = starts[number] + np.cumsum(np.r_[0, file.counts])
                a, n = 0, len(file.counts)
                while a < n:
                    b = max(a + 1, int(np.searchsorted(before, before[a] + (1 << 20), side="right")) - 1)
                    ids = [file.read(i).astype("<u4").tobytes() for i in range(a, b)]
                    keys = [None if k == NO_ID else k for k in file.doc_ids[a:b].tolist()]
                    yield pa.record_batch({"doc_id": pa.array(keys, pa.int64()), "start": before[a:b], "n_tokens": file.counts[a:b],
                                           "ids": pa.array(ids, pa.binary())})
                    a = b

    numbers = spark.range(0, len(files), 1, max(1, len(files)))
    return numbers.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files, read them back, and give each document's place and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    url = new_work_dir(spark, "tokens")
    write_tokens(docs, url, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, url).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
