"""Find license texts in documents by patience alignment.

Text and template are aligned on the words that occur once in both: of these anchors the longest
run in common order is kept, and the gaps between them are aligned the same way. The share of the
template's words that find a partner is its coverage.

Only stretches of a text that hold enough of a template's words, no matter in what order, can
reach the coverage asked for; all others are passed over without aligning them.

Notices of one line differ in a word or two, so these words have to agree: a name, a version, a
condition. Where several templates fit one place, the one with most words there is reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.license_texts import LICENSES, TELLING
from farelens.llm.wordhash import NOT_ALPHANUMERIC, WordHasher

COVERAGE = 0.8
STRETCH = 1.25
NOTICE = 20  # words of a short notice at most


def _anchors(text: list, template: list, a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """Longest common run of the words that are unique in text[a:b] and in template[c:d]."""
    times, others = Counter(text[a:b]), Counter(template[c:d])
    place = {w: j for j, w in enumerate(template[c:d], c) if others[w] == 1}
    pairs = [(i, place[w]) for i, w in enumerate(text[a:b], a) if times[w] == 1 and w in place]
    tails: list[int] = []
    ends: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        back[k] = ends[at - 1] if at else -1
        tails[at:at + 1], ends[at:at + 1] = [j], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def patience_align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places in text and template that hold the same word, in order in both."""
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        run = _anchors(text, template, a, b, c, d) if a < b and c < d else []
        for i, j in run:
            open_gaps.append((a, i, c, j))
            a, c = i + 1, j + 1
        found += run
        if run:
            open_gaps.append((a, b, c, d))
    return sorted(found)


class _Template:
    def __init__(self, name: str, text: str, coverage: float):
        self.name = name
        self.words = WordHasher(NOT_ALPHANUMERIC).column(pa.array([text]))[0]
        self.list = self.words.tolist()
        self.least = int(np.ceil(coverage * len(self.words)))
        self.width = int(len(self.words) * STRETCH) + 2
        self.telling = set(WordHasher(NOT_ALPHANUMERIC).column(pa.array([TELLING]))[0].tolist()) if len(self.words) <= NOTICE else set()
        self.names = [w for w in self.list if w in self.telling]

    def find(self, own: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple]:
        """Occurrences as (text, first word, words, matched words). ``own``: places of the template's words."""
        if len(own) < self.least or not self.least:
            return
        last = own[self.least - 1:]
        dense = np.flatnonzero(last - own[:len(last)] < self.width)
        done = -1
        for k in dense.tolist():
            start = int(own[k])
            if start < done:
                continue
            doc = int(np.searchsorted(firsts, start, side="right")) - 1
            end = min(start + self.width, int(firsts[doc + 1]))
            pairs = self.align(hashes, start, end)
            if len(pairs) >= self.least:
                pairs = self.settle(pairs, hashes, int(firsts[doc]), int(firsts[doc + 1]), max(done, int(firsts[doc])))
                low, high = pairs[0][0], pairs[-1][0] + 1
                if self.telling and [w for w in hashes[low:high].tolist() if w in self.telling] != self.names:
                    continue
                yield doc, low - int(firsts[doc]), high - low, len(pairs)
                done = high

    def align(self, hashes: np.ndarray, start: int, end: int) -> list[tuple[int, int]]:
        return [(start + i, j) for i, j in patience_align(hashes[start:end].tolist(), self.list)]

    def settle(self, pairs: list[tuple[int, int]], hashes: np.ndarray, first: int, last: int, free: int) -> list[tuple[int, int]]:
        """The best alignment around one that was found: most words, then the shortest stretch.

        A stretch may begin with stray words before the license and end before it does. It is aligned
        anew from its first word and from where most of its words put the template's beginning.
        """
        def rank(found: list[tuple[int, int]]) -> tuple[int, int]:
            return len(found), found[0][0] - found[-1][0] if found else 0

        while True:
            offsets = sorted(i - j for i, j in pairs)
            starts = {pairs[0][0], max(free, first, offsets[len(offsets) // 2]), max(free, first, Counter(offsets).most_common(1)[0][0])}
            best = max((self.align(hashes, a, min(a + self.width, last)) for a in sorted(starts)), key=rank)
            if rank(best) <= rank(pairs):
                return pairs
            pairs = best


def _best(found: list[tuple]) -> list[tuple]:
    """Of occurrences (text, name, first word, words, matched words, coverage) that share most of a place, the one with most words."""
    kept: dict[int, list[tuple]] = {}
    for row in sorted(found, key=lambda r: (-r[4], -r[5], r[3])):
        doc, _, start, length = row[:4]
        others = kept.setdefault(doc, [])
        if all(2 * (min(start + length, a + n) - max(start, a)) <= min(length, n) for _, _, a, n, *_ in others):
            others.append(row)
    return [row for rows in kept.values() for row in rows]


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", templates: dict[str, str] = LICENSES,
                  coverage: float = COVERAGE) -> DataFrame:
    """One row per occurrence: ``doc_id``, ``license``, ``start`` and ``length`` in words, ``coverage``.

    A license occurs where a stretch of the text, at most a quarter longer than the template, aligns
    with at least ``coverage`` of its words; a short notice also needs the same name, version and
    conditions. Each place is reported for the best template only. Words are letters A-Z in either case, digits and
    characters beyond ASCII. NULL and empty texts hold no license, and templates without words
    never occur. Repeated rows are reported each.
    """
    known = [t for t in (_Template(name, body, coverage) for name, body in templates.items()) if len(t.words)]
    every = np.unique(np.concatenate([t.words for t in known])) if known else np.zeros(0, np.uint64)
    members = [np.isin(every, t.words) for t in known]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        table = np.zeros(1 << 16, bool)
        table[(every & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in text_batches(batches, 1) if known else ():
            hashes, firsts = hasher.column(batch.column(1))
            places = np.flatnonzero(table[hashes.astype(np.uint16)])
            at = np.minimum(np.searchsorted(every, hashes[places]), max(0, len(every) - 1))
            same = every[at] == hashes[places]
            places, at = places[same], at[same]
            rows = _best([(doc, t.name, start, length, matched, matched / len(t.words)) for t, has in zip(known, members)
                          for doc, start, length, matched in t.find(places[has[at]], hashes, firsts)])
            if rows:
                doc, name, start, length, _, share = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, (name, start, length, share))],
                                                 ["doc_id", "license", "start", "length", "coverage"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, license string, start bigint, length bigint, coverage double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
