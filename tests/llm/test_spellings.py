"""Neighbouring words and the common spelling behind them, compared with trying out every edit."""

import random
import re
from collections import Counter

import pytest

from farelens.llm.spellings import group_spellings

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word, letters):
    """All texts at one inserted, deleted or replaced letter."""
    found = {word[:i] + a + word[i + cut:] for i in range(len(word) + 1) for a in letters for cut in (0, 1)}
    return (found | {word[:i] + word[i + 1:] for i in range(len(word))}) - {word}


def expected(texts, min_letters=7, min_count=2, times_more=10):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "")) for w in [w.translate(FOLD)] if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    letters = sorted(set("".join(counts)))
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= times_more * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def found(spark, texts, **options):
    docs = spark.createDataFrame([(t, 1, "mine") for t in texts], "text string, n int, word string")
    return sorted(tuple(r) for r in group_spellings(docs, **options).collect())


def test_chain_of_forms(spark):
    texts = ["Mountain " * 250 + "mountan " * 20 + "montanñ montanñ mountn mountn", "mountaan mountaan moontaan moontaan", "mountain"]
    rows = found(spark, texts, min_letters=6)
    assert rows == expected(texts, 6)
    assert ("mountn", "mountan", "mountain", 2, 1, 20) in rows
    assert ("moontaan", None, "moontaan", 2, 1, None) in rows


@pytest.mark.parametrize("seed", range(3))
def test_random_words_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abé", k=draw.randint(3, 7))) for _ in range(250)]
    texts = [" ".join(draw.choices(words, range(1, 251), k=60)) for _ in range(150)]
    assert found(spark, texts, min_letters=4, times_more=3) == expected(texts, 4, 2, 3)


def test_odd_texts(spark):
    long = "ab" * 30_000
    texts = [None, "", "short", "12345678", "straßen-straßen", "ÀÀÀÀÀÀÀ ààààààà", "ā" * 9, long, long + "!" + long + "a", long + "a"]
    rows = {r[0]: r[1:] for r in found(spark, texts)}
    assert rows.pop(long) == (None, long, 2, 1, None)
    assert rows.pop(long + "a") == (None, long + "a", 2, 1, None)
    assert rows == {"straßen": (None, "straßen", 2, 0, None)}


def test_empty_table(spark):
    assert found(spark, []) == []
