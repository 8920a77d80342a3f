"""The language model against its definition, computed with dictionaries."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from farelens.llm.language_model import _discounts, document_scores, score, train


def tokens_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


def brute_scores(training, texts):
    counts, pairs = Counter(), Counter()
    for t in training:
        seq = tokens_of(t)
        counts.update(seq)
        pairs.update(zip(["<s>", *seq], seq))
    leaders, after = Counter(w for _, w in pairs), defaultdict(Counter)
    for (u, w), c in pairs.items():
        after[u][w] = c
    of_counts, of_leaders = Counter(pairs.values()), Counter(leaders.values())
    high, low = (_discounts(*(c[k] for k in (1, 2, 3, 4))) for c in (of_counts, of_leaders))
    n, v = sum(counts.values()), len(counts)
    spare = sum(low[min(c, 3)] for c in leaders.values()) / len(pairs)

    def chance(u, w):
        p = max(leaders[w] - low[min(leaders[w], 3)], 0) / len(pairs) + spare / (v + 1)
        if u in after:
            total = sum(after[u].values())
            c = after[u][w]
            p = (c - high[min(c, 3)]) / total + sum(high[min(x, 3)] for x in after[u].values()) / total * p
        return p

    for u in list(after)[:20]:
        assert sum(chance(u, w) for w in [*counts, "never seen"]) == pytest.approx(1)
    for t in texts:
        seq = tokens_of(t)
        yield (len(seq), sum(counts[w] > 0 for w in seq), sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in seq),
               sum(math.log10(chance(u, w)) for u, w in zip(["<s>", *seq], seq)))


def test_scores_match_the_definition(spark):
    rng = random.Random(5)  # texts made up for the test
    texts = [" ".join(rng.choice("abcdefgh") * rng.choice([1, 1, 2, 3]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "É unseen \n A", "a " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = train(docs.where("doc_id < 50"))
    rows = {r.doc_id: r for r in score(docs, model).collect()}
    for i, expected in enumerate(brute_scores(texts[:50], texts)):
        r = rows[i]
        assert (r.n_tokens, r.n_known) == expected[:2]
        assert (r.base_score, r.score) == (pytest.approx(expected[2]), pytest.approx(expected[3]))
    empty = score(docs, train(docs.limit(0))).collect()
    assert len(empty) == len(texts) and all(r.n_known == 0 and math.isfinite(r.score) for r in empty)


def test_model_beats_single_words_on_held_out_documents(spark, sf_dir):
    rows = document_scores(spark, sf_dir).collect()
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
