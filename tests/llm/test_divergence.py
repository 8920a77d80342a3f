"""Differences between sources, compared with plain sums over all terms."""

import re
from collections import Counter

import numpy as np
import pytest

from farelens.llm import divergence
from farelens.llm.divergence import CountTrees, audit_sources, shares

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top_terms=50):
    rows = [(lang or "", source or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(t for at, _, terms in rows if at == lang for t in set(terms))
        kept = [t for t, n in docs.items() if n >= min_docs]

        def share(counts):
            whole = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1000000000 * (counts[t] + 5) // whole for t in kept}

        counts = {s: Counter(t for at, source, terms in rows if (at, source) == (lang, s) for t in terms) for s in {r[1] for r in rows if r[0] == lang}}
        usual = share(sum(counts.values(), Counter()))
        by_source = {s: share(c) for s, c in counts.items()}
        for source, mine in by_source.items():
            pairs = [(s, sum(abs(mine[t] - other[t]) for t in kept)) for s, other in by_source.items() if s != source]
            terms = [(t, mine[t] - usual[t]) for t in kept if counts[source][t] and mine[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked) if part == "pair" or i < top_terms]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 7, "mine") for r in rows], "lang string, source string, text string, n int, term string")
    return sorted(tuple(r) for r in audit_sources(docs, **options).collect())


def made_rows():
    """Made-up documents whose words depend on their source."""
    draw = np.random.default_rng(5)
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)] + ["Été", "世界", "x—y"]
    rows = []
    for i in range(400):
        lang, source = "ab"[i % 2], f"s{i % 7}"
        text = " ".join(draw.choice(words[(i % 7) * 9:], 40))
        rows.append((lang, source, text.upper() if i % 3 else text))
    return rows + [(None, None, None), ("a", "silent", None), ("a", "", "?!"), ("c", "only", "one one"), ("c", "other", None)]


@pytest.mark.parametrize("block_terms", [4096, 16])
def test_equals_plain_sums(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    assert found(spark, made_rows(), min_docs=5, top_terms=8) == expected(made_rows(), 5, 8)


def test_no_kept_terms(spark):
    assert found(spark, [("a", "x", "one"), ("a", "y", "two")]) == [("a", "x", "pair", "y", 0, 1), ("a", "y", "pair", "x", 0, 1)]
    assert found(spark, []) == []


def test_equal_stretches_share_nodes():
    counts = np.zeros((5, 1024), np.int64)
    counts[3, 10] = 7
    trees = CountTrees(counts)
    assert len(set(trees.roots.tolist())) == 2
    assert max(len(left) for left, _ in trees.levels) == 2
    assert trees.distances(0, np.array([1, 3]), np.full(5, 5 * 1024)).tolist() == [0, 1000000000 * 12 // 5120 - 1000000000 * 5 // 5120]


def test_shares_of_large_counts_are_exact():
    counts, whole = np.array([0, 10**14, 3 * 10**15]), np.array([10**15 + 7, 10**15 + 7, 4 * 10**15 + 1])
    assert shares(counts, whole).tolist() == [1 + 10**9 * (int(c) + 5) // int(w) for c, w in zip(counts, whole)]


def test_documents_table(spark, data_root):
    path = f"{data_root}/odd"
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in divergence.source_divergence(spark, path).collect()) == expected(rows, 30)
