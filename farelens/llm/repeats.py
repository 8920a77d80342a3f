"""Remove passages that an earlier document (or an earlier place of the same one) already holds.

All documents, in the order of their ids, are each other's reference. A text is parsed greedily
against everything before it: a factor is a run of words that can be copied from the reference,
and factors of at least ``span`` words are duplicate spans. Factors may continue in another
source, so every place where one could begin, those across the end of the last factor included,
is looked up.

The reference is indexed in two steps, so that text which occurs once costs next to nothing:

1. Of each ``span`` words, the shingle with the smallest hash is the anchor. Equal passages have
   equal anchors. Anchors that occur more than once are kept as sorted arrays in files that all
   workers map into memory.
2. Only places whose anchor is among them are indexed by the hash of their ``span`` words; each
   task sends a hash once, with its first place, and one part of the hash range finds the first
   place of all. Every other place of that hash is a duplicate.

The first places return to their documents in one join by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import (SortedStore, by_part, new_store, pack, packed_schema, part_bounds, part_count,
                                   text_batches, unpack, write_array)
from farelens.llm.wordhash import WordHasher, inside, mix, runs

SPAN = 20
ANCHOR = 8


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


class _Places:
    """The places of a batch where ``span`` words fit, with the anchor of each."""

    def __init__(self, hasher: WordHasher, column: pa.Array, span: int):
        self.span, self.anchor = span, min(ANCHOR, span)
        self.hashes, self.firsts = hasher.column(column)
        self.known = {1: self.hashes}
        self.grams = runs(self.hashes, self.anchor, self.known)
        self.fits = inside(self.firsts, span)[:max(0, len(self.hashes) - span + 1)]
        self.least = _sliding(self.grams, span - self.anchor + 1, np.minimum)

    def anchors(self) -> np.ndarray:
        """The shingles that are the anchor of some place, once for each time they occur."""
        wide = self.span - self.anchor
        least = np.where(self.fits, self.least, np.uint64(0))
        none = np.zeros(wide, np.uint64)
        reach = _sliding(np.concatenate([none, least, none]), wide + 1, np.maximum)
        return self.grams[(reach == self.grams) & (reach > 0)]

    def repeated(self, store: SortedStore) -> np.ndarray:
        """Places whose anchor occurs elsewhere too."""
        if not len(self.least):
            return np.zeros(0, np.int64)
        changes = np.r_[0, np.flatnonzero(self.least[1:] != self.least[:-1]) + 1]
        keys, back = np.unique(self.least[changes], return_inverse=True)
        found = store.find(keys)[0][back]
        return np.flatnonzero(np.repeat(found, np.diff(np.r_[changes, len(self.least)])) & self.fits)


def _index_anchors(docs: DataFrame, folder: str, bounds: np.ndarray, span: int) -> None:
    """Write the anchors that occur more than once."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in text_batches(batches, 0):
            keys, times = np.unique(_Places(hasher, batch.column(0), span).anchors(), return_counts=True)
            yield pack([keys, np.minimum(times, 2).astype(np.uint8)], bounds)

    def merge(part: int, table: pa.Table) -> pa.Table:
        keys, times = unpack(table["c0"], np.uint64), unpack(table["c1"], np.uint8)
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        again = np.r_[False, keys[1:] == keys[:-1]]
        kept = np.unique(keys[again | (times > 1)])
        write_array(folder, f"keys-{part}", kept)
        return pa.table({"n": pa.array([len(kept)], pa.int64())})

    packed = docs.select("text").mapInArrow(send, packed_schema(2))
    by_part(packed, merge, "n bigint").agg(F.sum("n")).collect()


def _first_places(docs: DataFrame, store: SortedStore, bounds: np.ndarray, span: int) -> DataFrame:
    """Per document (id, tag): the places, as packed word numbers, that are the first of their words anywhere."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in text_batches(batches, 2):
            places = _Places(hasher, batch.column(2), span)
            at = places.repeated(store)
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            doc = np.searchsorted(places.firsts, at, side="right") - 1
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((tags, ids))] = np.arange(len(ids))
            keys = runs(places.hashes, span, places.known)[at]
            word = at - places.firsts[doc]
            order = np.lexsort((word, rank[doc], keys))
            order = order[np.r_[True, keys[order][1:] != keys[order][:-1]][:len(order)]]
            doc = doc[order]
            yield pack([keys[order], ids[doc], tags[doc], word[order].astype(np.uint32)], bounds)

    def first(part: int, table: pa.Table) -> pa.Table:
        keys, ids, tags, word = (unpack(table[f"c{i}"], k) for i, k in enumerate((np.uint64, np.int64, np.int32, np.uint32)))
        order = np.lexsort((word, tags, ids, keys))
        order = order[np.r_[True, keys[order][1:] != keys[order][:-1]][:len(order)]]
        ids, tags, word = ids[order], tags[order], word[order]
        owner = mix(ids.view(np.uint64))
        order = np.argsort(owner)
        return pa.Table.from_batches([pack([owner[order], ids[order], tags[order], word[order]], bounds)])

    def gather(part: int, table: pa.Table) -> pa.Table:
        ids, tags, word = (unpack(table[f"c{i}"], k) for i, k in ((1, np.int64), (2, np.int32), (3, np.uint32)))
        order = np.lexsort((word, tags, ids))
        ids, tags, word = ids[order], tags[order], word[order]
        starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])][:len(ids)])
        blobs = [x.tobytes() for x in np.split(word, starts[1:])] if len(ids) else []
        return pa.table({"id": ids[starts], "tag": tags[starts], "firsts": pa.array(blobs, pa.binary())})

    packed = by_part(docs.select("id", "tag", "text").mapInArrow(send, packed_schema(4)), first, packed_schema(4))
    return by_part(packed, gather, "id bigint, tag int, firsts binary")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", span: int = SPAN) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, ``spans`` and ``kept_text``.

    A word is removed if it lies in ``span`` consecutive words that also start earlier: in a
    document with a smaller id, or further up in the same one. ``spans`` lists the removed runs
    (first word, number of words); ``kept_text`` is the other words, joined by single spaces.
    Words are separated by ASCII white space and compared as they are. Every passage is judged on
    the input, so what is removed from one document never saves another.

    A NULL or empty text has no words and an empty ``kept_text``; texts under ``span`` words stay
    whole. A NULL id comes before all others. Rows that repeat both id and text are one document
    and get equal results. Other columns of ``docs`` are not needed and not returned.
    """
    spark = docs.sparkSession
    bounds = part_bounds(part_count(spark))
    folder = new_store(spark, "anchors")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.hash("text").alias("tag"), "text")
    _index_anchors(docs, folder, bounds, span)
    store = SortedStore(folder, bounds)
    joined = docs.join(_first_places(docs, store, bounds, span), ["id", "tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in text_batches(batches, 1):
            places = _Places(hasher, batch.column(1), span)
            firsts, n = places.firsts, len(places.hashes)
            copied = np.zeros(n, bool)
            copied[places.repeated(store)] = True
            for doc, blob in enumerate(batch.column(2)):
                if blob.is_valid:
                    copied[firsts[doc] + np.frombuffer(blob.as_buffer(), np.uint32).astype(np.int64)] = False
            at = np.flatnonzero(copied)
            depth = np.bincount(at, minlength=n + 1) - np.bincount(at + span, minlength=n + 1)[:n + 1]
            gone = np.cumsum(depth)[:n] > 0
            spans, kept, removed = [], [], np.add.reduceat(np.r_[gone, False], firsts[:-1]) if n else np.zeros(batch.num_rows, int)
            removed = np.where(np.diff(firsts) > 0, removed, 0)
            for doc, body in enumerate(batch.column(1)):
                words = body.as_buffer().to_pybytes().split() if body.is_valid else []
                runs_here = []
                if removed[doc]:
                    edges = np.flatnonzero(np.diff(np.r_[False, gone[firsts[doc]:firsts[doc + 1]], False])).reshape(-1, 2)
                    runs_here = [{"start": int(a), "length": int(b - a)} for a, b in edges]
                    for a, b in edges[::-1]:
                        del words[a:b]
                spans.append(runs_here)
                kept.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_words": pa.array(np.diff(firsts), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return joined.select("doc_id", "text", "firsts").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,length:bigint>>, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: words removed as copies of earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
