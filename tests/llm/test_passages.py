"""Benchmark passages and repeated passages against brute force, with untidy rows."""

import hashlib
import random
import re

from farelens.llm.decontaminate import contamination_report, find_benchmark_passages, remove_contaminated
from farelens.llm.repeats import remove_repeats, repeated_passages

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n, seed, letters="abc", longest=90):
    """Texts over few words, made up for the test, so that many passages repeat; the last rows are odd ones."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(letters) + rng.choice("xyzé") for _ in range(rng.randint(1, 30))) for _ in range(8)]
    texts = [rng.choice([" ", "\n", " . "]).join(
        rng.choice(passages) if rng.random() < .5 else " ".join(rng.choice(letters) * 2 for _ in range(rng.randint(0, 20)))
        for _ in range(rng.randint(0, longest // 15))) for _ in range(n)]
    return [*texts, None, "", " \t\n", texts[0], "a " * 4000, "word" * 30000]


def brute_passages(text, items, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII))
    hit, names = set(), set()
    for name, body in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").translate(ASCII))
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_benchmark_passages_match_brute_force(spark):
    texts = made_up_texts(60, 1)
    items = [(1, "Ax bx, ax?"), (10, " ".join(texts[3].split()[:20])), (9, texts[5]), (9, "aa bb"), (7, None), (6, ""), (5, "zz9"), (None, "aa")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    table = spark.createDataFrame(items, "item_id long, text string")
    known = [(n, t) for n, t in items if n is not None]
    for size, block in ((5, 500), (13, 10)):
        got = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in
               find_benchmark_passages(docs, table, window=size, block_words=block).collect()}
        assert got == {i: brute_passages(t, known, size) for i, t in enumerate(texts)}
    kept = remove_contaminated(docs, table)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    for i, t in enumerate(texts):
        n, hit, _ = brute_passages(t, known, 13)
        assert (i in left) == (hit == 0 or 20 * hit < n)
    assert find_benchmark_passages(docs.limit(0), table).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(docs, table.limit(0)).collect()} == {0}


def brute_repeats(rows, span):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - span + 1):
            window = tuple(words[i:i + span])
            if window in seen:
                gone |= set(range(i, i + span))
            seen.add(window)
        out[key] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_one_word_repeated_often_on_both_sides(spark):
    docs = spark.createDataFrame([(1, "same " * 100_000), (2, "other " + "same " * 12), (3, "same " * 13 + "end")], "doc_id long, text string")
    items = spark.createDataFrame([("long", "Same " * 100_000), ("short", "same")], "item_id string, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in find_benchmark_passages(docs, items).collect()}
    assert rows == {1: (100_000, 100_000, ["long", "short"]), 2: (13, 12, ["short"]), 3: (14, 13, ["long", "short"])}


def test_repeated_passages_match_brute_force(spark):
    texts = made_up_texts(80, 2, "abcdefgh", 200)
    rows = [(i * 7 % 97 if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for span in (20, 6):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, span=span).collect()}
        assert got == brute_repeats(rows, span)
    assert remove_repeats(docs.limit(0)).count() == 0
    twice = remove_repeats(docs.union(docs), span=20).collect()
    assert len(twice) == 2 * len(rows)


def test_reports_on_tables(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    expected = brute_repeats(docs, 20)
    rows = repeated_passages(spark, sf_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, gone, kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(kept.encode()).hexdigest())
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    report = {r.doc_id: r for r in contamination_report(spark, sf_dir).collect()}
    assert len(report) == len(docs) and any(r.contaminated for r in report.values())
    for i, text in docs[:150]:
        n, hit, names = brute_passages(text, items, 13)
        r = report[i]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
