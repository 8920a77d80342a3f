"""Fingerprints against plain string work, and language recognition on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa

from farelens.llm.fingerprint import SIZE, SPAN, PrefixHashes, fingerprint, fingerprint_documents, likeness, smallest_spans
from farelens.llm.language_id import FEATURES, _weighted, document_languages, keep_recognised, predict, train
from farelens.llm.wordhash import WordHasher


def test_fingerprints(spark):
    rows = [(None, "x", "x"), (3, None, "b"), (3, "b" * 70000, "b" * 69999 + "c"), (3, "a\U0001F600é", "a\U0001F600e"), (9, "", None), (1, "one two", ""), (1, "one two", "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, other string, fingerprint int")
    found = fingerprint_documents(docs, others=["other"], keep=["doc_id", "other", "fingerprint"]).collect()
    assert len(found) == len(rows)
    got = sorted((str(r.row), r.fingerprint, [tuple(c) for c in r.compared]) for r in found)
    expected = []
    for (key, text, other), row in zip(rows, docs.select("doc_id", "other", "fingerprint").collect()):
        text, other = text or "", other or ""
        same = next((k for k, (a, b) in enumerate(zip(text, other)) if a != b), min(len(text), len(other)))
        expected.append((str(row), fingerprint(text), [(fingerprint(other), likeness(fingerprint(text), fingerprint(other)), same)]))
    assert got == sorted(expected)
    assert [r.compared for r in fingerprint_documents(docs).collect()] == [[]] * len(rows)
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_fingerprints_tell_how_much_text_is_shared():
    rng = random.Random(3)
    text, other = ("".join(rng.choices("abcdefgh ", k=20000)) for _ in range(2))
    for share in (0, .25, .5, .75, 1):
        cut = int(share * len(text))
        assert abs(likeness(fingerprint(text), fingerprint(other[cut:] + text[:cut])) - share) < .15
    spans = {text[i:i + SPAN] for i in range(len(text) - SPAN + 1)}
    assert smallest_spans(text).tolist() == sorted(smallest_spans(s)[0] for s in spans)[:SIZE]


def test_long_texts_of_two_letters_stay_apart():
    """The two strings, equal but for swapped letters, share every polynomial hash modulo 2**64 with an odd base."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    assert PrefixHashes(one).span(0, 4096) != PrefixHashes(other).span(0, 4096)
    assert PrefixHashes("x" + one).common_extension(0, PrefixHashes("x" + other), 0) == 1
    words = WordHasher().column(pa.array([one, other, one.upper(), f"a {other} b"]))[0]
    assert words[0] != words[1] and words[0] == words[2] and words[1] == words[4]


def test_spans_compare_in_place():
    one, other = PrefixHashes("abcabcx"), PrefixHashes("zabcabcy")
    assert one.span(0, 3) == one.span(3, 6) == other.span(1, 4) != one.span(1, 4)
    assert one.common_extension(0, other, 1) == 6 and one.common_extension(0, other, 4) == 3
    assert likeness(fingerprint("a" * 100), fingerprint("b" * 100)) == 0


def test_languages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = document_languages(spark, sf_dir).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > .95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    model = train(docs, per_language=100)
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "12 !?", 1.0), (4, docs.first().text, 1.0)], "doc_id int, text string, score double")
    found = {r.doc_id: r.lang_pred for r in predict(odd, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: docs.first().lang}
    assert [r.doc_id for r in keep_recognised(odd, model).collect()] == [4]
    assert {r.lang_pred for r in predict(odd, train(docs.limit(0))).collect()} == {"und"}


def test_texts_to_learn_from_take_twelve_bytes_a_feature():
    rarity = np.linspace(1, 2, FEATURES)
    sample = [("en", np.array([3, 70], "<u2"), np.array([.25, .75], "<f4")), ("de", np.array([], "<u2"), np.array([], "<f4")), ("en", np.array([5], "<u2"), np.array([1], "<f4"))]
    rows = _weighted(sample, rarity, ["de", "en"])
    assert [(label, at.tolist()) for label, at, _ in rows] == [(1, [3, 70, FEATURES]), (0, [FEATURES]), (1, [5, FEATURES])]
    assert np.allclose(np.concatenate([values for *_, values in rows]), [2.5 * rarity[3], 7.5 * rarity[70], 1, 1, 10 * rarity[5], 1])
    features, values = ({id(row[k].base): row[k].base for row in rows} for k in (1, 2))
    assert len(features) == len(values) == 1
    assert sum(array.nbytes for array in (*features.values(), *values.values())) == 12 * 6
