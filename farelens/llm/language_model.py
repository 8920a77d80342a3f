"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Training makes two passes. The first counts words: each task sends every distinct word hash of a
batch once, and each part of the hash range becomes a sorted array in a file. A word's rank in
these arrays is its number. The second counts pairs of such numbers in the same way and sums up,
per word, what smoothing needs: how many different words follow it how often, and how many
different words come before it. Workers map the files into memory and look up the sorted hashes
of a batch, so the model may be larger than their memory.

Nothing is pruned: the model holds every word and pair of the training texts. It has room for
2**32 different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import (SortedStore, by_part, new_store, pack, packed_schema, part_bounds, part_count,
                                   text_batches, unpack, write_array)
from farelens.llm.wordhash import WordHasher, mix, unmix

START, END = np.uint64(1), np.uint64(2)  # stand for the places before the first and after the last word
STATS = ("ones", "twos", "threes", "fours", "followers", "leaders", "total")


@dataclass
class Model:
    """Files and totals of a trained model. ``tokens`` and ``types``: all and distinct training tokens."""

    words: SortedStore
    pairs: SortedStore
    tokens: int
    types: int
    pair_types: int
    discounts: np.ndarray
    lower_discounts: np.ndarray
    lower_weight: float


def _tokens(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token (words, and an end for each text), of the one before it, and the texts' first tokens."""
    hashes, firsts = hasher.column(column)
    tokens = np.insert(hashes, firsts[1:], END)
    firsts = firsts[:-1] + np.arange(len(column))
    before = np.roll(tokens, 1)
    before[firsts] = START
    return tokens, before, firsts


def _add_up(order: np.ndarray, keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sums of their counts."""
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], *(np.add.reduceat(c[order], starts) if len(keys) else c for c in counts)


def _count_words(texts: DataFrame, folder: str, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Write words and their counts; return the number of words in each part and of all tokens."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_batches(batches, 0):
            words, counts = np.unique(_tokens(hasher, batch.column(0))[0], return_counts=True)
            yield pack([np.r_[START, words], np.r_[0, counts]], bounds)

    def merge(part: int, table: pa.Table) -> pa.Table:
        words, counts = unpack(table["c0"], np.uint64), unpack(table["c1"], np.int64)
        words, counts = _add_up(np.argsort(words), words, counts)
        write_array(folder, f"words-{part}", words)
        write_array(folder, f"counts-{part}", counts)
        return pa.table({"part": [part], "n": [len(words)], "tokens": [int(counts.sum())]})

    rows = by_part(texts.mapInArrow(send, packed_schema(2)), merge, "part bigint, n bigint, tokens bigint").collect()
    sizes = np.zeros(len(bounds), np.int64)
    for row in rows:
        sizes[row.part] = row.n
    return sizes, sum(row.tokens for row in rows)


def _numbers(words: SortedStore, *tokens: np.ndarray) -> list[np.ndarray]:
    """Ranks of tokens that all are in the store."""
    known, back = np.unique(np.concatenate(tokens), return_inverse=True)
    return np.split(words.find(known)[1].astype(np.uint64)[back], len(tokens))


def _count_pairs(texts: DataFrame, folder: str, bounds: np.ndarray, words: SortedStore, sizes: np.ndarray) -> dict[str, int]:
    """Write pairs and their counts and each word's statistics; return the totals of those."""
    ranks = words.ahead.astype(np.uint64)
    used = np.flatnonzero(sizes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_batches(batches, 0):
            token, before = _numbers(words, *_tokens(hasher, batch.column(0))[:2])
            pairs, counts = np.unique(mix(before << np.uint64(32) | token), return_counts=True)
            yield pack([pairs, counts.astype(np.uint32)], bounds)

    def merge(part: int, table: pa.Table) -> pa.Table:
        pairs, counts = unpack(table["c0"], np.uint64), unpack(table["c1"], np.uint32).astype(np.int64)
        pairs, counts = _add_up(np.argsort(pairs), pairs, counts)
        write_array(folder, f"pairs-{part}", pairs)
        write_array(folder, f"times-{part}", counts.astype(np.uint32) if counts.max() < 1 << 32 else counts)
        plain = unmix(pairs)
        first, last = plain >> np.uint64(32), plain & np.uint64(0xFFFFFFFF)
        one, none = np.ones(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        of_first = _add_up(np.argsort(first), first, *((counts == k).astype(np.int64) for k in (1, 2, 3, 4)), one, none, counts)
        of_last = _add_up(np.argsort(last), last, none, none, none, none, none, one, none)
        both = [np.concatenate(x) for x in zip(of_first, of_last)]
        number, *stats = _add_up(np.argsort(both[0]), *both)
        return pa.Table.from_batches([pack([number, *stats], ranks[used])])

    def total(part: int, table: pa.Table) -> pa.Table:
        part = int(used[part])
        number = (unpack(table["c0"], np.uint64) - ranks[part]).astype(np.int64)
        sums = {}
        for i, name in enumerate(STATS):
            values = np.bincount(number, unpack(table[f"c{i + 1}"], np.int64), sizes[part]).astype(np.int64)
            write_array(folder, f"{name}-{part}", values)
            sums[name] = int(values.sum())
            if name == "leaders":
                sums |= {f"led{k}": int((values == k).sum()) for k in (1, 2, 3, 4)}
                sums["led"] = int((values > 0).sum())
        return pa.table({k: [v] for k, v in sums.items()})

    names = [*STATS[:6], "led1", "led2", "led3", "led4", "led", "total"]
    packed = by_part(texts.mapInArrow(send, packed_schema(2)), merge, packed_schema(len(STATS) + 1))
    sums = by_part(packed, total, ", ".join(f"{n} bigint" for n in names)).agg(*(F.sum(n).alias(n) for n in names)).first()
    return {n: sums[n] or 0 for n in names}


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more; half a count where too few texts tell."""
    if not (n1 and n2 and n3):
        return np.array([0, .5, .5, .5])
    y = n1 / (n1 + 2 * n2)
    raw = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(raw, [0, .05, .05, .05], [0, .95, 1.95, 2.95])


def train(docs: DataFrame, text: str = "text") -> Model:
    """A model of all texts of ``docs``, kept in the session's checkpoint folder.

    Tokens are words between ASCII white space, A-Z in lower case, and one end for each text; a
    NULL or empty text is only an end. Without any row, every token is equally unlikely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).cast("string"))
    folder, bounds = new_store(spark, "language-model"), part_bounds(part_count(spark))
    sizes, tokens = _count_words(texts, folder, bounds)
    if sizes.sum() >= 1 << 32:
        raise ValueError("more than 2**32 different words")
    sums = _count_pairs(texts, folder, bounds, SortedStore(folder, bounds, "words", sizes=sizes), sizes)
    words = SortedStore(folder, bounds, "words", ("counts", "leaders", "ones", "twos", "followers", "total"), sizes)
    lower = _discounts(*(sums[f"led{k}"] for k in (1, 2, 3, 4)))
    often = sums["led"] - sums["led1"] - sums["led2"]
    taken = float(lower[1:] @ [sums["led1"], sums["led2"], often])
    return Model(words, SortedStore(folder, bounds, "pairs", ("times",)), tokens, max(0, int(sizes.sum()) - 1),
                 sums["leaders"], _discounts(sums["ones"], sums["twos"], sums["threes"], sums["fours"]), lower,
                 taken / sums["leaders"] if sums["leaders"] else 1.0)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text, ``base_score`` that of its tokens one by one
    with half a count added to each word. Perplexity is ``10 ** (-score / n_tokens)``. A word that
    training did not see shares the weight left for one more word. Columns of these names are
    replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    names = docs.columns
    schema = f"n_tokens bigint, n_known bigint, base_score double, score double"
    out = docs.select(F.struct(*names).alias("row"), F.col(text).cast("string").alias("text"))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_batches(batches, 1):
            token, before, firsts = _tokens(hasher, batch.column(1))
            words, back = np.unique(np.concatenate([token, before]), return_inverse=True)
            known, rank, counts, leaders, ones, twos, followers, total = model.words.find(words)
            token, before = np.split(back, 2)
            base = np.log10((counts + .5) / (model.tokens + .5 * (model.types + 1)))
            lower = np.maximum(leaders - model.lower_discounts[np.minimum(leaders, 3)], 0) / max(1, model.pair_types)
            lower += model.lower_weight / (model.types + 1)
            seen = np.maximum(total, 1)
            left = np.where(total > 0, (model.discounts[1:] @ [ones, twos, followers - ones - twos]) / seen, 1)
            number = rank.astype(np.uint64)
            pairs, pair = np.unique(mix(number[before] << np.uint64(32) | number[token]), return_inverse=True)
            times = np.where(known[before] & known[token], model.pairs.find(pairs)[2][pair], 0)
            upper = (times - model.discounts[np.minimum(times, 3)]) / seen[before]
            chance = np.log10(upper + left[before] * lower[token])
            sums = [np.add.reduceat(x, firsts) for x in ((counts[token] > 0).astype(np.int64), base[token], chance)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(np.r_[firsts, len(token)])), *map(pa.array, sums)],
                ["row", "n_tokens", "n_known", "base_score", "score"])

    return out.mapInArrow(evaluate, f"row {out.schema['row'].dataType.simpleString()}, {schema}").select("row.*", "n_tokens", "n_known", "base_score", "score")


def crc32_bucket(value: Column, buckets: int) -> Column:
    """crc32 of a value's text modulo ``buckets``, which splits documents the same way everywhere."""
    return F.coalesce(F.crc32(value.cast("string")) % buckets, F.lit(0))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the ``documents`` table by a model of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = crc32_bucket(F.col("doc_id"), 5) == 1
    model = train(docs.where(~held_out))
    scored = score(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
