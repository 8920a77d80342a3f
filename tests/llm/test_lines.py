"""Repeated lines and license texts against brute force."""

import random
import re

from farelens.llm import lines
from farelens.llm.license_texts import LICENSES
from farelens.llm.licenses import document_licenses, find_licenses, patience_align
from farelens.llm.lines import remove_repeated_lines, repeated_lines
from farelens.llm.tables import save


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_lines(rows):
    earlier, by_half, out = set(), {}, {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        kept = []
        for line in text.split("\n") if text is not None else []:
            words = line.split(" ")
            if line.strip(" \t\r"):
                near = False
                if len(words) >= 10:
                    halves = [(e, tuple(part)) for k in range(4, len(words)) if abs(2 * k - len(words)) < 3
                              for e, part in ((0, words[:k]), (1, words[-k:]))]
                    near = any(one_edit(words, x) for h in halves for x in by_half.get(h, []))
                    for h in halves:
                        by_half.setdefault(h, []).append(words)
                repeated = line in earlier or near
                earlier.add(line)
                if repeated:
                    continue
            kept.append(line)
        out[key] = text and "\n".join(kept)
    return out


def test_repeated_lines_match_brute_force(spark, sf_dir):
    rng = random.Random(4)  # lines made up for the test, many of them edited copies
    bases = [[rng.choice("abcdefghij") * 2 for _ in range(rng.randint(1, 25))] for _ in range(12)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2])):
            i = rng.randrange(len(words))
            words[i:i + rng.choice([0, 1])] = rng.choice([[], ["new"], [rng.choice("xyz")]])
            words = words or ["a"]
        return " ".join(words)

    rows = [(i, "\n".join(rng.choice([line(), line(), "", " "]) for _ in range(rng.randint(1, 9)))) for i in range(50)]
    rows += [(None, rows[0][1]), (60, None), (61, ""), (62, "\n\n"), (63, "a " * 5000), (64, "b " + "a " * 4999)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, id int").repartition(4)
    got = {r.row.doc_id: r.kept_text for r in remove_repeated_lines(docs).collect()}
    assert got == brute_lines(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0
    table = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    result = repeated_lines(spark, sf_dir)
    assert {r.doc_id: r.kept_text for r in result.collect()} == brute_lines(table)
    plan = result._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_texts_of_very_many_lines(spark):
    """Time grows with the number of lines, not with its square."""
    lines = [f"line {i} of a long text made up here, with more than ten words" if i % 3 else f"heading {i % 300}" for i in range(100000)]
    kept = list(dict.fromkeys(lines))
    docs = spark.createDataFrame([(1, "\n".join(lines[:50000])), (2, "\n".join(lines[50000:]))], "doc_id long, text string")
    rows = remove_repeated_lines(docs, edit_words=99).orderBy("row.doc_id").collect()
    assert "\n".join(r.kept_text for r in rows) == "\n".join(kept)
    assert [r.n_lines - r.n_removed for r in rows] == [len(r.kept_text.split("\n")) for r in rows]


def test_no_lines_are_gathered_on_the_driver(spark, monkeypatch):
    """Written lines look small to Spark, but unpacked they may not fit the driver."""
    plans = []
    monkeypatch.setattr(lines, "save", lambda table, label: plans.append(table) or save(table, label))
    words = "this line was made up for the test and has {} different word".split(" ")
    rows = [(i, "\n".join(" ".join(words).format(f"{i}-{j}") for j in range(20))) for i in range(20)]
    plans.append(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [r.n_removed for r in plans[-1].orderBy("row.doc_id").collect()] == [19] + [20] * 19
    assert not [p for p in plans if "Broadcast" in p._jdf.queryExecution().executedPlan().toString()]


def test_halves_and_variants_of_lines_are_sent_once(spark, monkeypatch):
    """The search for what lines share and the join that follows read the same shuffled rows, so these take disk space once."""
    tables = {}
    monkeypatch.setattr(lines, "save", lambda table, label: tables.update({label: table}) or save(table, label))
    words = "this line was made up for the test and has {} different word"
    docs = spark.createDataFrame([(i, words.format(i)) for i in range(20)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_lines(docs).orderBy("row.doc_id").collect()] == [0] + [1] * 19
    for label, key in (("lines", "half"), ("line-variants", "key")):
        tables[label].collect()
        plan = tables[label]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert len(re.findall(rf"\+- Exchange hashpartitioning\({key}#", plan)) == 1


def test_alignment_keeps_order():
    assert patience_align("a x b c d".split(), "a b c y d".split()) == [(0, 0), (2, 1), (3, 2), (4, 4)]
    assert patience_align("c a b".split(), "a b c".split()) == [(1, 0), (2, 1)]
    assert patience_align([], ["a"]) == []


def test_licenses_are_found_where_they_stand(spark, sf_dir):
    rng = random.Random(6)
    filler = " ".join(rng.choice(["lorem", "the", "of", "and", "software"]) for _ in range(500))
    texts, expected = [None, "", filler, "the " * 30000], set()
    for name, body in LICENSES.items():
        words = body.split()
        edited = [w for i, w in enumerate(words) if i % 12 != 7]
        texts.append(f"{filler}\n{' '.join(edited).upper()}\n{filler} {body} {body}")
        expected |= {(len(texts) - 1, name, n) for n in range(3)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licenses(docs).collect()
    counts = {}
    for r in sorted(rows, key=lambda r: r.start):
        counts.setdefault((r.doc_id, r.license), []).append(r)
    found = {(*key, n) for key, hits in counts.items() for n in range(len(hits))}
    assert expected <= found and not [k for k in found if k[0] < 4]
    assert all(r.coverage >= .8 for r in rows) and find_licenses(docs, templates={}).count() == 0
    lines = [r.doc_id for r in spark.read.parquet(f"{sf_dir}/documents.parquet").where("text like '%Released under the MIT License%'").collect()]
    assert set(lines) <= {r.doc_id for r in document_licenses(spark, sf_dir).where("license = 'MIT notice'").collect()}


def test_whole_licenses_inside_prose_are_covered_in_full(spark):
    rng = random.Random(8)
    prose = [rng.choice(["lorem", "the", "of", "and", "software", "permission", "license"]) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join([*prose, body, *prose])) for i, body in enumerate(LICENSES.values())], "doc_id long, text string")
    rows = {(r.doc_id, r.license): r for r in find_licenses(docs).collect()}
    for i, (name, body) in enumerate(LICENSES.items()):
        length = len(re.findall("[A-Za-z0-9]+", body))
        assert (rows[i, name].start, rows[i, name].length, rows[i, name].coverage) == (300, length, 1.0), name


def test_notices_get_the_name_of_their_own_license(spark):
    long = "This work is licensed under a Creative Commons Attribution{} International License"
    cases = {"Released under the Apache License": "Apache notice", "Released under the BSD License": "BSD notice",
             "Released under the Zebra License": None, "Licensed under the MIT License": "MIT notice",
             "Released under the Apache License, Version 2.0": "Apache-2.0 notice", "Licensed under CC BY 4.0": "CC-BY-4.0 short notice",
             "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0 notice", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0 notice",
             "This work is licensed under the GNU General Public License, version 2": "GPL-2.0 notice",
             "This work is licensed under the GNU General Public License, version 1": None,
             long.format(" 4.0"): "CC-BY-4.0 notice", long.format("-ShareAlike 4.0"): "CC-BY-SA-4.0 long notice", long.format(" 3.0"): None,
             LICENSES["GPL-2.0"]: "GPL-2.0", LICENSES["BSD-3-Clause"]: "BSD-3-Clause", LICENSES["Apache-2.0"]: "Apache-2.0"}
    docs = spark.createDataFrame([(i, f"Some words before. {text}. And some after.") for i, text in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    assert found == [(i, name) for i, name in enumerate(cases.values()) if name]
