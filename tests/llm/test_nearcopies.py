"""Near-copy groups and connected components against brute force."""

import random

import numpy as np

from farelens.llm import nearcopies
from farelens.llm.components import connected_components
from farelens.llm.nearcopies import group_near_copies, intersections, joining_links, near_copy_groups, remove_near_copies


def brute_sets(texts):
    out = []
    for t in texts:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        for c in "\t\n\v\f\r":
            w = w.replace(c, " ")
        w = [x for x in w.split(" ") if x]
        out.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return out


def brute_groups(ids, sets):
    """Smallest id reachable over links, by trying all pairs that share a shingle."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    owners = {}
    for i, s in enumerate(sets):
        for g in s:
            owners.setdefault(g, []).append(i)
    pairs = {(a, b) for o in owners.values() if len(o) < 400 for k, a in enumerate(o) for b in o[k + 1:]}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(least.get(find(i), d), d)
    return [least[find(i)] for i in range(len(ids))]


def test_groups_match_brute_force(spark):
    rng = random.Random(3)  # texts made up for the test: families of edited copies
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * 3 + str(rng.randint(0, 99)) for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(1, 14)):
            edited = [w if rng.random() > rng.choice([0, .01, .04]) else "new" + w for w in base]
            texts.append(" ".join(edited) if rng.random() < .7 else "\n".join(edited).upper())
    texts += [None, "", " \n", "one two", "ONE\ttwo", "one two three", texts[0], texts[0], "long " * 30000]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, tag string").repartition(4)
    sets = brute_sets(texts)
    rows = {r.doc_id: r for r in group_near_copies(docs).collect()}
    expected = brute_groups(ids, sets)
    assert [rows[i].component_id for i in ids] == expected
    assert [rows[i].n_shingles for i in ids] == [len(s) for s in sets]
    kept = remove_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in zip(ids, expected) if i == c}
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (5, "x y"), (5, "x z"), (5, "x z"), (6, None), (6, None)],
                                "doc_id long, text string")
    assert sorted(map(str, remove_near_copies(odd).collect())) == sorted(map(str, spark.createDataFrame(
        [(None, "a b c"), (5, "x y"), (5, "x z"), (6, None), (6, None)], odd.schema).collect()))
    assert group_near_copies(docs.limit(0)).count() == 0


def test_groups_on_table(spark, sf_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    expected = dict(zip([i for i, _ in docs], brute_groups([i for i, _ in docs], brute_sets([t for _, t in docs]))))
    assert {r.doc_id: r.component_id for r in near_copy_groups(spark, sf_dir).collect()} == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(300, 340)] + [(1000, i) for i in range(1001, 1200)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 300 for i in range(300, 341)}, **{i: 1000 for i in range(1000, 1200)}, 4: 4, 5: 4}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_intersections_of_sets(monkeypatch):
    monkeypatch.setattr(nearcopies, "COLUMNS", 7)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 90, rng.integers(1, 60))).astype(np.uint32) for _ in range(40)]
    common = intersections(sets)
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(40) for j in range(40))


def test_few_links_join_all_components_of_a_group():
    sets = [np.arange(100, dtype=np.uint32)] * 5 + [np.arange(500, 600, dtype=np.uint32)]
    root = np.array([1, 2, 3, 3, 4, 5])
    assert len(joining_links(sets, root, np.zeros(6), 75)) == 3
    assert joining_links(sets, root, np.array([1, 1, 1, 1, 1, 2]), 75) == []
    assert len(joining_links(sets, root, np.array([1, 1, 1, 1, 2, 2]), 75)) == 3


def test_groups_that_leaders_do_not_connect_are_found(spark, monkeypatch):
    """Chains of texts, each alike only to the next, in shares smaller than their buckets."""
    monkeypatch.setattr(nearcopies, "SHARE", 5)
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[8 * i:8 * i + 100])) for i in range(30)], "doc_id bigint, text string")
    rows = group_near_copies(docs).collect()
    assert {r.component_id for r in rows} == {0}


def test_links_below_many_closer_looking_partners_are_found(spark, monkeypatch):
    """Texts that share boilerplate and are almost alike, with few links among them, in shares smaller than their buckets."""
    monkeypatch.setattr(nearcopies, "SHARE", 20)
    common = [f"c{i}" for i in range(304)]  # 300 shingles
    texts = []
    for k in range(90):  # 300 of 410 shingles are common to two texts, and 309 of 401 to the texts 2k and 2k + 1 with k < 15
        pair = [f"p{k // 2}-{i}" for i in range(9)] if k < 30 else [f"o{k}-{i}" for i in range(9)]
        texts.append(" ".join(common + pair + [f"t{k}-{i}" for i in range(46)]))
    expected = brute_groups(list(range(90)), brute_sets(texts))
    assert expected == [k - k % 2 if k < 30 else k for k in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in group_near_copies(docs).collect()} == dict(enumerate(expected))


def test_all_members_of_a_large_bucket_are_compared(spark):
    """One bucket of 2,600 members, a large component among them, meets share by share."""
    roots = [i if i < 1400 else 1400 for i in range(2600)]
    members = spark.createDataFrame([(i, 7, r) for i, r in enumerate(roots)], "node bigint, bucket bigint, root bigint")
    groups = {}
    for r in nearcopies._blocks(members).collect():
        groups.setdefault(r.group, []).append((r.node, r.side))
    met = np.zeros((2600, 2600), bool)
    for group in groups.values():
        assert len(group) < 2500
        node, side = np.array(group).T
        met[np.ix_(node, node)] |= (side[:, None] != side) | (side == 0)
    roots = np.array(roots)
    assert (met | (roots[:, None] == roots)).all()
