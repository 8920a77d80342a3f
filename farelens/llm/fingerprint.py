"""Fingerprints of texts from prefix polynomial hashes.

The prefix arrays of a text hold the hashes of each of its beginnings, modulo two primes. The difference
of two entries, brought to a common power, is the hash of the span between them, so any two spans
are compared in constant time and the longest common extension of two places is found by binary
search. A fingerprint is the smallest hashes among all spans of a fixed length: equal texts have
equal fingerprints, and the share of smallest hashes that two texts have in common tells how much
text they share, wherever it stands. These short spans are hashed modulo 2**64, which is faster and
fails only for spans of hundreds of characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.llm.exchange import text_batches
from farelens.llm.wordhash import BASE, BASE_INVERSE, U64, mix

SPAN = 24
SIZE = 64
BLOCK = 1 << 16

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_566_083_941)
_MODULI = np.array(PRIMES)[:, None]
_POWER = np.cumprod(np.r_[U64(1), np.full(2 * BLOCK, BASE, U64)], dtype=U64)
_INVERSE = np.cumprod(np.r_[U64(1), np.full(2 * BLOCK, BASE_INVERSE, U64)], dtype=U64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _powers(n: int, powers: np.ndarray) -> np.ndarray:
    """The first ``n`` powers of each base modulo its prime, from as many as are known."""
    while powers.shape[1] < n:
        step = np.array([[pow(base, powers.shape[1], prime)] for base, prime in zip(BASES, PRIMES)])
        powers = np.concatenate([powers, powers * step % _MODULI], axis=1)
    return powers[:, :n]


_PRIME_POWERS = _powers(BLOCK, np.ones((2, 1), np.int64))


class PrefixHashes:
    """Prefix arrays of one text for comparing any of its spans with those of another."""

    def __init__(self, text: str):
        codes = _codes(text).astype(np.int64) + 1
        self.length = len(codes)
        self.sums = np.zeros((2, self.length + 1), np.int64)
        np.cumsum(codes * _powers(self.length, _PRIME_POWERS) % _MODULI, axis=1, out=self.sums[:, 1:])

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hashes of the text from ``start`` to ``end``."""
        return tuple((int(sums[end]) - int(sums[start])) * pow(base, -start, prime) % prime for sums, base, prime in zip(self.sums, BASES, PRIMES))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def smallest_spans(text: str, span: int = SPAN, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes of spans, sorted; a shorter text is one span.

    Long texts are taken in overlapping blocks, so memory stays bounded.
    """
    codes = _codes(text)
    span = min(span, len(codes))
    least = np.zeros(0, np.uint64)
    for a in range(0, len(codes) - span + 1 if span else 0, BLOCK):
        block = mix(codes[a:a + BLOCK + span - 1].astype(U64) + U64(1))
        sums = np.zeros(len(block) + 1, U64)
        np.cumsum(block * _POWER[:len(block)], out=sums[1:])
        n = len(block) - span + 1
        hashes = mix((sums[span:] - sums[:n]) * _INVERSE[:n])
        limit = 4 * size / n
        while limit < 1:
            few = np.unique(hashes[hashes < U64(int(limit * 2.0**63) * 2)])
            if len(few) >= size:
                hashes = few
                break
            limit *= 8
        least = np.unique(np.concatenate([least, hashes]))[:size]
    return least


def fingerprint(text: str) -> str:
    """The fingerprint as hexadecimal text, eight digits for each hash; empty for an empty text."""
    return (smallest_spans(text) >> U64(32)).astype(">u4").tobytes().hex()


def likeness(one: str, other: str, size: int = SIZE) -> float:
    """Share of text in common, 0 to 1, as two fingerprints tell: twice the common part over both lengths."""
    if one == other:
        return 1.0
    a, b = ({f[i:i + 8] for i in range(0, len(f), 8)} for f in (one, other))
    union = sorted(a | b)[:size]
    common = sum(h in a and h in b for h in union) / len(union)
    return 2 * common / (1 + common)


def fingerprint_documents(docs: DataFrame, text: str = "text", others: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The fingerprint of every row's text, and how it compares with the texts in the columns ``others``.

    Returns ``row`` (the columns ``keep`` as they came), ``fingerprint`` and ``compared``, which holds for
    each of ``others`` its ``fingerprint``, the ``likeness`` of both and ``common_prefix``, the number of
    characters that they share from the start. NULL texts are empty; repeated rows are returned each.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"text{i}") for i, c in enumerate([text, *others])]
    rows = docs.select(F.struct(*keep).alias("row"), *texts)
    compared = pa.list_(pa.struct({"fingerprint": pa.string(), "likeness": pa.float64(), "common_prefix": pa.int64()}))

    def compare(text: str, others: list[str]) -> tuple[str, list[dict]]:
        own, start = fingerprint(text), PrefixHashes(text) if others else None
        prints = [own if other == text else fingerprint(other) for other in others]
        return own, [{"fingerprint": p, "likeness": likeness(own, p), "common_prefix": start.common_extension(0, PrefixHashes(other), 0)}
                     for other, p in zip(others, prints)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 21):
            prints, found = zip(*(compare(own, others) for own, *others in zip(*(c.to_pylist() for c in batch.columns[1:]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), pa.array(found, compared)], ["row", "fingerprint", "compared"])

    added = StructType.fromDDL("fingerprint string, compared array<struct<fingerprint: string, likeness: double, common_prefix: bigint>>")
    return rows.mapInArrow(scan, StructType([rows.schema["row"], *added]))
