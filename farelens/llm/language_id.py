"""Recognise the language of texts by a sparse logistic regression on character n-grams.

Texts are read as lower-case letters with everything else as a gap. Their 1- to 3-grams are hashed
to a fixed number of features and weighted by frequency in the text times rarity over all training
documents. A multinomial logistic regression is fitted by follow-the-regularised-leader with an
elastic-net penalty, which leaves most weights at zero, and its scores are calibrated by one
temperature on labelled documents that the fit did not see.

Document frequencies cover all training documents; the regression itself takes a bounded sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.language_model import crc32_bucket
from farelens.llm.wordhash import text_buffer

ORDERS = 3
BITS = 16
FEATURES = 1 << BITS
SAMPLE_DOCS = 1500  # labelled documents per language that the regression is fitted on, about
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    if not _letters:
        table = np.zeros(sys.maxunicode + 1, np.uint32)
        for code in range(sys.maxunicode + 1):
            char = chr(code)
            if char.isalpha():
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _letters.append(table)
    return _letters[0]


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams (a row per order, a column per character), texts' first characters, letters per text.

    Where an n-gram would leave its text the number is FEATURES.
    """
    data, offsets = text_buffer(column)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    codes = letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    lengths = np.diff(starts)
    left = np.repeat(starts[1:], lengths) - np.arange(len(codes))
    out = np.full((ORDERS, len(codes)), FEATURES, np.int32)
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, ORDERS + 1):
        size = max(0, len(codes) - n + 1)
        value = value[:size] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        spread = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
        out[n - 1, :size] = np.where(left[:size] >= n, spread >> np.uint32(32 - BITS), FEATURES)
    known = np.r_[0, np.cumsum(codes > 0)]
    return out, starts, known[starts[1:]] - known[starts[:-1]]


@dataclass
class LanguageModel:
    """Languages, weights (features by languages, rarity included), offsets and temperature."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES + 1, np.int64), 0
        seen = np.zeros(FEATURES + 1, bool)
        for batch in text_batches(batches, 0, 1 << 19):
            numbers, starts, _ = features(batch.column(0))
            texts += batch.num_rows
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                seen[:] = False
                seen[numbers[:, a:b].ravel()] = True
                total += seen
        total[FEATURES] = texts
        some = np.flatnonzero(total)
        yield pa.record_batch({"feature": some.astype(np.int32), "n": total[some]})

    rows = docs.select("text").mapInArrow(count, "feature int, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FEATURES + 1, np.int64)
    out[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return out[:FEATURES], int(out[FEATURES])


def _sample(docs: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and their shares of a bounded, evenly spread sample."""
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = docs.where(place < share[F.col("lang")]).limit(2 * per_language * len(counts))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 19):
            numbers, starts, _ = features(batch.column(1))
            rows = [np.unique(numbers[:, a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
            rows = [(f[f < FEATURES], n[f < FEATURES]) for f, n in rows]
            yield pa.record_batch({"lang": batch.column(0), "features": pa.array([f.astype("<u2").tobytes() for f, _ in rows], pa.binary()),
                                   "shares": pa.array([(n / max(1, n.sum())).astype("<f4").tobytes() for _, n in rows], pa.binary())})

    rows = chosen.select("lang", "text").mapInArrow(extract, "lang string, features binary, shares binary").toArrow()
    return [(lang.as_py(), np.frombuffer(at.as_buffer(), "<u2"), np.frombuffer(share.as_buffer(), "<f4")) for lang, at, share in zip(*rows.columns)]


def _weighted(sample: list[tuple[str, np.ndarray, np.ndarray]], rarity: np.ndarray, languages: list[str]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Each text's language, features and values, the offset last: slices of two arrays, whose memory is free again after the fit."""
    ends = np.cumsum([len(at) + 1 for _, at, _ in sample])
    features, values, rows = np.full(ends[-1], FEATURES, np.int32), np.ones(ends[-1]), []
    for end, (lang, at, share) in zip(ends.tolist(), sample):
        start = end - len(at) - 1
        features[start:end - 1], values[start:end - 1] = at, share * rarity[at] * 10
        rows.append((languages.index(lang), features[start:end], values[start:end]))
    return rows


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, rate: float = 1.0, smooth: float = 1.0,
                      l1: float = 0.02, l2: float = 0.01, passes: int = 3) -> np.ndarray:
    """Weights (features and a last row of offsets) of a multinomial regression on sparse rows."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -kept / ((smooth + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, at, values = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    return weights(slice(None))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", per_language: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    About ``per_language`` documents of each language are used for the fit and the temperature, all
    for the rarity of features. Without any labelled row the model knows no language.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    frequency, total = _document_frequencies(docs)
    if not total:
        return LanguageModel([], np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0), 1.0)
    rarity = np.log((1 + total) / (1 + frequency)) + 1
    sample = _sample(docs, per_language)
    languages = sorted({x for x, _, _ in sample})
    rows = _weighted(sample, rarity, languages)
    fitted, kept = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    weights = follow_the_leader(fitted or kept, len(languages))
    scores = np.array([values @ weights[at] for _, at, values in kept])
    truth = np.array([label for label, _, _ in kept])
    choices = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    table = np.zeros((FEATURES + 1, len(languages)), np.float32)
    table[:FEATURES] = weights[:FEATURES] * (rarity * 10)[:, None]
    return LanguageModel(languages, table, weights[FEATURES], float(choices[int(np.argmin(losses))]))


def _recognise(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    numbers, starts, known = features(column)
    lengths = np.diff(starts)
    sums = np.zeros((len(column), len(model.languages)))
    full = np.flatnonzero(lengths)
    for row in numbers if len(full) else []:
        sums[full] += np.add.reduceat(model.weights[row], starts[full], axis=0)
    grams = sum(np.maximum(lengths - n, 0) for n in range(ORDERS))
    if not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    chances = _softmax((sums / np.maximum(grams, 1)[:, None] + model.offsets) / model.temperature)
    best = chances.argmax(axis=1)
    return ([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            np.where(known > 0, chances[np.arange(len(best)), best], 0.0))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    Texts that are NULL or hold no letter get ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score").withColumn(text, F.col(text).cast("string"))
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, at, 1 << 19):
            languages, scores = _recognise(shared.value, batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], schema.names)

    return docs.mapInArrow(recognise, schema)


def keep_recognised(docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with at least ``least_score``.

    A model that was trained without any labelled document knows no language and rejects nothing:
    all documents stay.
    """
    if not model.languages:
        return docs
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, at, 1 << 19):
            languages, scores = _recognise(shared.value, batch.column(at))
            yield batch.filter(pa.array([x != UNKNOWN and s >= least_score for x, s in zip(languages, scores)], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table, by a model of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc32_bucket(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out))
    found = predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
