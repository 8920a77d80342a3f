"""Find passages of benchmark items in documents by a prefix-filtered join of shingle sets.

A benchmark item is cut into windows of consecutive words. A window is a set of short shingles,
and a document holds the window only if it holds all of them. So for each window it is enough to
join on one shingle, the window's rarest in the corpus (the prefix that a containment of 1 asks
for). Where the shingle occurs, its place in the window fixes where the window would begin and
end; a window that would not fit the document is dropped, any other is compared word for word.

Shingle frequencies are counted over all documents. The benchmark is taken in blocks of bounded
size: documents pass each block in turn, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from farelens.llm.exchange import text_batches
from farelens.llm.wordhash import NOT_ALPHANUMERIC, WordHasher, inside, runs

WINDOW = 13
SHINGLE = 3
BLOCK_WORDS = 500_000
HITS = "array<struct<item:string,start:bigint,length:bigint>>"
FOUND = "farelens: hits"
TABLE_BITS = 20


class Windows:
    """The windows of one block of items: words, owner, and for each its rarest shingle."""

    def __init__(self, items: list[tuple[str, str]], window: int, shingle: int):
        column = pa.array([text for _, text in items], pa.large_string())
        self.names = np.array([name for name, _ in items], object)
        hashes, firsts = WordHasher(NOT_ALPHANUMERIC).column(column)
        counts = np.diff(firsts)
        self.length, self.owner, self.words, self.shingles, self.size = [], [], [], [], []
        for size in np.unique(np.minimum(counts, window)):
            if size == 0:
                continue
            fits = inside(firsts, size)
            if size < window:
                fits &= np.repeat(counts == size, counts)
            at, n = np.flatnonzero(fits), min(shingle, size)
            owner, whole = np.repeat(np.arange(len(items)), counts)[at], runs(hashes, size)[at]
            order = np.lexsort((whole, owner))  # an item keeps equal windows once
            at = np.sort(at[order[np.r_[True, (np.diff(whole[order]) != 0) | (np.diff(owner[order]) != 0)]]])
            grams = runs(hashes, n)
            self.size.append(int(n))
            self.length.append(int(size))
            self.owner.append(np.repeat(np.arange(len(items)), counts)[at])
            self.words.append(hashes[at[:, None] + np.arange(size)])
            self.shingles.append(grams[at[:, None] + np.arange(size - n + 1)])

    def keys(self) -> dict[int, np.ndarray]:
        """Distinct shingles by their number of words."""
        return {n: np.unique(np.concatenate([g.ravel() for g, m in zip(self.shingles, self.size) if m == n]))
                for n in sorted(set(self.size))}

    def rank(self, frequency: dict[int, int]) -> None:
        """Keep each window's rarest shingle (the first of equally rare ones) and where it stands."""
        self.groups = []
        for length, n, owner, words, grams in zip(self.length, self.size, self.owner, self.words, self.shingles):
            seen, back = np.unique(grams, return_inverse=True)
            rarity = np.array([frequency.get(int(k), 0) for k in seen.view(np.int64)], np.int64)[back.reshape(grams.shape)]
            place = rarity.argmin(axis=1)
            key = grams[np.arange(len(grams)), place]
            order = np.argsort(key, kind="stable")
            self.groups.append((length, n, owner[order], words[order], key[order], place[order]))
        del self.shingles


def _lookup(keys: np.ndarray) -> np.ndarray:
    """A small table over the keys' low bits that rules most other hashes out."""
    table = np.zeros(1 << TABLE_BITS, bool)
    table[(keys & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)] = True
    return table


def _among(hashes: np.ndarray, keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the hashes that are among the sorted keys."""
    at = np.flatnonzero(table[(hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)])
    found = np.searchsorted(keys, hashes[at])
    return at[keys[np.minimum(found, len(keys) - 1)] == hashes[at]]


def _frequencies(docs: DataFrame, text: str, keys: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each of the given shingles occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        tables = {n: _lookup(k) for n, k in keys.items()}
        totals = {n: np.zeros(len(k), np.int64) for n, k in keys.items()}
        for batch in text_batches(batches, 0):
            hashes, firsts = hasher.column(batch.column(0))
            for n, known in keys.items():
                grams = runs(hashes, n)
                at = _among(grams, known, tables[n])
                at = at[inside(firsts, n)[at]]
                totals[n] += np.bincount(np.searchsorted(known, grams[at]), minlength=len(known))
        for n, known in keys.items():
            some = totals[n] > 0
            yield pa.record_batch({"key": known[some].view(np.int64), "n": totals[n][some]})

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "key bigint, n bigint")
    return {r.key: r.n for r in counted.groupBy("key").agg(F.sum("n").alias("n")).toLocalIterator()}


def _find(windows: Windows, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Occurrences of the windows: text, word where it starts in the text, length, item."""
    found = [np.zeros((4, 0), np.int64)]
    known: dict[int, np.ndarray] = {1: hashes}
    for (length, n, owner, words, key, place), table in zip(windows.groups, windows.tables):
        at = _among(runs(hashes, n, known), key, table)
        if not len(at):
            continue
        low, high = (np.searchsorted(key, known[n][at], side) for side in ("left", "right"))
        times = high - low
        which = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        start = np.repeat(at, times) - place[which]
        doc = np.searchsorted(firsts, np.repeat(at, times), side="right") - 1
        fits = (start >= firsts[doc]) & (start + length <= firsts[doc + 1])
        start, doc, which = start[fits], doc[fits], which[fits]
        for a in range(0, len(start), 1 << 16):
            s, w = start[a:a + (1 << 16)], which[a:a + (1 << 16)]
            same = (hashes[s[:, None] + np.arange(length)] == words[w]).all(axis=1)
            d = doc[a:a + (1 << 16)][same]
            found.append(np.stack([d, s[same] - firsts[d], np.full(len(d), length), owner[w[same]]]))
    return tuple(np.concatenate(found, axis=1))


def _joined(doc: np.ndarray, start: np.ndarray, length: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same words by fewer occurrences: those of one item that overlap or touch in a text become one."""
    if not len(doc):
        return doc, start, length, item
    order = np.lexsort((start, item, doc))
    doc, start, length, item = (x[order] for x in (doc, start, length, item))
    # All windows of an item are equally long, so an occurrence ends after those that start before it.
    opens = np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0) | (start[1:] > (start + length)[:-1])]
    first = np.flatnonzero(opens)
    last = np.r_[first[1:], len(doc)] - 1
    return doc[first], start[first], start[last] + length[last] - start[first], item[first]


def _item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """All items with text, in blocks of about ``block_words`` words, one partition at a time."""
    block, size = [], 0
    rows = items.where(F.col(text).isNotNull() & F.col(item_id).isNotNull())
    for name, body in rows.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        block.append((name, body))
        size += len(body) // 5 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE,
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with three more columns that say which benchmark passages each text holds.

    ``n_words`` and ``n_hit`` count the text's words and those inside any occurrence of a window
    (``window`` consecutive words of an item, or a whole shorter item); ``hit_items`` lists, in
    order, the distinct ids (as strings) of items with an occurring window. Words are runs of
    letters A-Z in either case, digits and characters beyond ASCII.

    A NULL or empty text has no words and no hits. Items without text, words or id match nothing.
    Repeated rows are judged one by one. Columns of ``docs`` with the new names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "hit_items")
    kept = docs.columns
    blocks = []
    out = docs.withColumn(FOUND, F.array().cast(HITS))
    for block in _item_blocks(items, item_id, item_text, block_words):
        windows = Windows(block, window, shingle)
        if windows.size:
            windows.rank(_frequencies(docs, text, windows.keys()))
            windows.tables = [_lookup(key) for _, _, _, _, key, _ in windows.groups]
            blocks.append(spark.sparkContext.broadcast(windows))
    for block in blocks[:-1]:
        out = _mark(out, text, block, None)
    return _mark(out, text, blocks[-1] if blocks else None, kept)


def _mark(docs: DataFrame, text: str, block, kept: list[str] | None) -> DataFrame:
    """Add one block's occurrences to the list of hits; with ``kept``, sum them up instead."""
    names = docs.columns
    source = docs.withColumn("farelens: text", F.col(text).cast("string"))
    fields = [f for f in docs.schema.fields if f.name != FOUND]
    if kept is None:
        schema = StructType(docs.schema.fields)
    else:
        schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_hit", LongType()),
                             StructField("hit_items", ArrayType(StringType()))])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in text_batches(batches, len(names)):
            hashes, firsts = hasher.column(batch.column(len(names)))
            old = batch.column(names.index(FOUND)).to_pylist()
            if block is not None:
                found = _find(block.value, hashes, firsts)
                for doc, start, length, item in zip(*(x.tolist() for x in _joined(*found))):
                    old[doc].append({"item": block.value.names[item], "start": start, "length": length})
            columns = [batch.column(i) for i, name in enumerate(names) if name != FOUND]
            if kept is None:
                at = names.index(FOUND)
                columns.insert(at, pa.array(old, batch.column(at).type))
                yield pa.RecordBatch.from_arrays(columns, names)
                continue
            counts = np.diff(firsts)
            hit = [len({w for h in hits for w in range(h["start"], h["start"] + h["length"])}) for hits in old]
            columns += [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()),
                        pa.array([sorted({h["item"] for h in hits}) for hits in old], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])

    return source.mapInArrow(mark, schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, hit_share: int = 20, **options) -> DataFrame:
    """Documents without those of which at least one word in ``hit_share`` lies in a benchmark passage."""
    rows = docs.select(F.col(options.get("text", "text")).alias("text"), F.struct(*docs.columns).alias("row"))
    found = find_benchmark_passages(rows, items, **options | {"text": "text"})
    clean = (F.col("n_hit") == 0) | (F.col("n_hit") * hit_share < F.col("n_words"))
    return found.where(clean).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: the share of its words that benchmark items hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))
