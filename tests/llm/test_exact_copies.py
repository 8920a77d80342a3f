"""Groups of equal texts, compared with a plain dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest

from farelens.llm import exact_copies
from farelens.llm.exact_copies import group_exact_copies

SCHEMA = "doc_id bigint, text string, kept boolean, text_sha256 string"
DELETED = str.maketrans("", "", " \t\n\x0b\f\r")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(DELETED)].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(group)[1], len(group), min(group)[1] == doc_id, hashlib.sha256(text.encode()).hexdigest())
                  for text, group in groups.items() for _, doc_id in group)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, None, "mine") for i, t in rows], SCHEMA)
    return sorted(tuple(r) for r in group_exact_copies(docs, **options).collect())


ROWS = [(1, "a b c"), (2, "abc"), (3, "a  b\tc\n"), (4, "abd"), (5, None), (6, ""), (7, " \r\n\x0b\f"), (8, "café \U0001f600"), (9, "café\U0001f600 "),
        (10, "café \U0001f600"), (11, "x" * 300 + "1"), (12, "x" * 300 + "2"), (13, "x y" * 200_000), (14, "xy" * 200_000), (15, "ABC"), *((i, "again and again") for i in range(20, 60))]


def test_groups_equal_brute_force(spark):
    assert found(spark, ROWS, hash_all=True) == expected(ROWS)


def test_full_hash_only_where_others_may_be_equal(spark):
    rows = {r[0]: r for r in found(spark, ROWS)}
    assert rows[4] == (4, 4, 1, True, None)  # as long as "abc", but begins otherwise
    assert rows[11][4] and rows[11][1:4] == (11, 1, True)  # only the full hash tells it from the next
    assert [r[:4] for r in rows.values()] == [r[:4] for r in expected(ROWS)]


def test_shared_bits_do_not_join_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "_places", lambda texts: exact_copies.np.zeros(len(texts), exact_copies.np.int64))
    assert found(spark, ROWS) == expected(ROWS)


def test_missing_and_repeated_ids(spark):
    rows = group_exact_copies(spark.createDataFrame([(None, "one long  text"), (3, "one long text"), (3, "one long text"), (None, "alone")], "doc_id int, text string"))
    assert rows.schema["keep_id"].dataType.simpleString() == "int"
    assert sorted(map(str, ((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows.collect()))) == [
        "(3, 3, 3, True)", "(3, 3, 3, True)", "(None, 3, 3, False)", "(None, None, 1, True)"]


def test_other_column_names_and_empty_table(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x ")], "key string, body string")
    assert [tuple(r)[:4] for r in group_exact_copies(docs, "body", "key").orderBy("doc_id").collect()] == [("a", "a", 2, True), ("b", "a", 2, False)]
    assert group_exact_copies(docs.limit(0), "body", "key").count() == 0


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_documents_table(spark, data_root, table):
    path = f"{data_root}/{table}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in exact_copies.exact_copy_groups(spark, path).collect()) == expected(rows)
