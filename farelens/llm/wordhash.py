"""Hash the words of whole Arrow text columns without a Python loop over words.

A text column is one byte buffer with offsets. Words are runs of word bytes that do not cross a
text's end. Each gets a 64-bit hash: the difference of two prefix sums of a polynomial over its
bytes, brought to a common power and mixed. Work goes through the buffer in blocks that fit the
processor's cache, cut between words, so memory does not depend on how long a text is.

Hashes are the same in every process and for every split of the data. Two different words share
a hash with probability 2**-64. Arithmetic modulo 2**64 gives some long words of two letters the same
polynomial whatever its base, so words of more than ``LONG`` bytes are hashed by BLAKE2 instead.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK = 1 << 18
LONG = 128
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one on 64-bit values."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` made."""
    back = U64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> U64(32))) * back
    x = (x ^ (x >> U64(32))) * back
    return x ^ (x >> U64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring sequences from the hashes of each; order matters."""
    return mix(left * U64(0xA0761D6478BD642F) + right * U64(0xE7037ED1A0B428DB) + U64(1))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the n + 1 offsets of its texts; a NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class WordHasher:
    """Words of texts as arrays. ``separators``: the bytes between words. ``lower``: fold A-Z."""

    def __init__(self, separators: bytes = SPACE, lower: bool = True):
        folded = np.arange(256, dtype=np.uint8)
        if lower:
            folded[65:91] += 32
        self.is_word = ~np.isin(folded, np.frombuffer(separators, np.uint8))
        self.folded = folded
        self.codes = mix(folded.astype(U64) + U64(0x1234567))
        self.power = self.inverse = np.ones(1, U64)

    def _grow(self, n: int) -> None:
        if len(self.power) <= n:
            size = max(n + 1, BLOCK + 1)
            self.power = np.cumprod(np.r_[U64(1), np.full(size, BASE, U64)], dtype=U64)
            self.inverse = np.cumprod(np.r_[U64(1), np.full(size, BASE_INVERSE, U64)], dtype=U64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and per text the index of its first word (n + 1 entries)."""
        hashes, firsts = [], []
        a, n = 0, len(data)
        while a < n:
            b = self._cut(data, offsets, a)
            word = self.is_word[data[a:b]]
            opens = word.copy()
            opens[1:] &= ~word[:-1]
            inside = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
            opens[inside] = word[inside]
            closes = word.copy()
            closes[:-1] &= ~word[1:] | opens[1:]
            start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            self._grow(b - a)
            sums = np.zeros(b - a + 1, U64)
            np.cumsum(self.codes[data[a:b]] * self.power[:b - a], out=sums[1:])
            found = mix((sums[end] - sums[start]) * self.inverse[start])
            for i in np.flatnonzero(end - start > LONG).tolist():
                found[i] = int.from_bytes(blake2b(self.folded[data[a + start[i]:a + end[i]]], digest_size=8).digest(), "little")
            hashes.append(found)
            firsts.append(start + a)
            a = b
        if not hashes:
            return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)

    def _cut(self, data: np.ndarray, offsets: np.ndarray, a: int) -> int:
        """End of the block from ``a``: a place between two words, past BLOCK bytes only for a longer word."""
        b, n = a + BLOCK, len(data)
        if b >= n:
            return n
        ended = int(offsets[np.searchsorted(offsets, b, side="right") - 1])
        gaps = np.flatnonzero(~self.is_word[data[a:b]])
        b = max(ended, a + int(gaps[-1]) + 1 if len(gaps) else 0)
        if b > a:
            return b
        b = a + BLOCK
        following = int(offsets[np.searchsorted(offsets, b)])
        while b < following:
            gaps = np.flatnonzero(~self.is_word[data[b:min(b + BLOCK, following)]])
            if len(gaps):
                return b + int(gaps[0])
            b += BLOCK
        return following

    def column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.words(*text_buffer(column))


def runs(hashes: np.ndarray, size: int, known: dict[int, np.ndarray] | None = None) -> np.ndarray:
    """Hash of the ``size`` words from each word on; one for each place where so many follow in the array."""
    known = {1: hashes} if known is None else known
    if size not in known:
        half = size // 2
        n = max(0, len(hashes) - size + 1)
        tail = runs(hashes, size - half, known)[half:half + n]
        known[size] = join_hashes(runs(hashes, half, known)[:n], tail)
    return known[size]


def inside(firsts: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from each word on belong to one text (for all words of the texts)."""
    counts = np.diff(firsts)
    return np.arange(firsts[-1]) + size <= np.repeat(firsts[1:], counts)


def crc32_of(values: list) -> np.ndarray:
    """crc32 of each value written as text, as for splitting documents by id; NULL counts as 0."""
    return np.array([0 if v is None else zlib.crc32(str(v).encode()) for v in values], np.int64)
