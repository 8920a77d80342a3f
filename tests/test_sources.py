"""File round trips for the readers and writers, each in a fresh temporary folder."""

import csv
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from farelens.plans import flows
from farelens.schemas import POSTS, PROFILES, SchemaMismatch, conform_schema
from farelens.sources import files


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="farelens-test-")


def test_typed_tsv_keeps_every_row(spark, work):
    path = os.path.join(work, "posts.tsv")
    header = "\t".join(POSTS.fieldNames())
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write("1\t2\tP1\t3\t4\t2024-01-02\t1\thello\tnot-a-number\t5\n")   # bad int field
        f.write("2\t2\tP2\t3\n")                                             # short row
        f.write("3\t2\tP3\t3\t4\t2024-01-03\t2\tbye\t7\t8\textra\n")          # long row
    rows = files.read_tsv_typed(spark, path, POSTS).orderBy("sid").collect()
    assert [r.sid for r in rows] == [1, 2, 3]
    assert rows[0].numbr_likes is None and rows[0].number_comments == 5
    assert rows[1].cts is None and rows[2].numbr_likes == 7


def test_latin1_text_is_decoded(spark, work):
    path = os.path.join(work, "latin1.tsv")
    with open(path, "wb") as f:
        f.write("post_id\tdescription\nP1\tcafé\n".encode("iso-8859-1"))
    assert files.read_tsv_encoded(spark, path).first().description == "café"


def test_single_file_writer_refuses_existing_target_and_overwrite_replaces(spark, work):
    target = os.path.join(work, "out")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    files.write_csv_new(df, target)
    assert len([p for p in os.listdir(target) if p.endswith(".csv")]) == 1
    with pytest.raises(AnalysisException):
        files.write_csv_new(df, target)
    files.write_csv_overwrite(spark.createDataFrame([(2, "b")], "k int, v string"), target)
    assert [tuple(r) for r in spark.read.csv(target, header=True, inferSchema=True).collect()] == [(2, "b")]


def test_many_tasks_write_and_read_one_csv_file(spark, work):
    # Made-up text: line breaks, quotes and separators in every place, some fields longer than several splits.
    texts = ["", None, "plain", "a\nb", "a\r\nb", '"', '"\n"', '\n"x",\n', "k,text,more", "é\n" * 90, '"\n' * 70, " \n\n ", "\\", '\\"\n']
    rows = [(i, texts[i % len(texts)], texts[i * 5 % 13]) for i in range(260)]
    df = spark.createDataFrame(rows, "k int, text string, more string").repartition(7)
    files.write_csv_new(df, f"{work}/one", null_value="\\N")
    (part,) = [p for p in os.listdir(f"{work}/one") if p.endswith(".csv")]
    assert os.listdir(work) == ["one"]
    with open(f"{work}/one/{part}", encoding="utf-8", newline="") as file:
        written = list(csv.reader(file))
    assert written[0] == ["k", "text", "more"] and len(written) == 261
    conf = spark._jsc.hadoopConfiguration()
    for size in ("64", "1000", "100000"):
        conf.set("mapreduce.input.fileinputformat.split.maxsize", size)
        try:
            back = files.read_csv_split(spark, f"{work}/one", df.schema, null_value="\\N")
            assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
            assert (back.rdd.getNumPartitions() > 20) == (size != "100000")
        finally:
            conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    files.write_csv_overwrite(df.where("k < 0"), f"{work}/one")
    assert files.read_csv_split(spark, f"{work}/one", df.schema).isEmpty()


def test_stretches_of_one_file_are_copied_by_different_tasks(spark, work, monkeypatch):
    monkeypatch.setattr(files, "COPY_BYTES", 37)
    df = spark.range(0, 60, 1, 5).selectExpr("id", "repeat(id, id % 7) AS text")
    files.write_csv_new(df, f"{work}/one")
    (part,) = [p for p in os.listdir(f"{work}/one") if p.endswith(".csv")]
    with open(f"{work}/one/{part}", encoding="utf-8") as file:
        assert file.read().splitlines() == ["id,text", *(f"{i},{str(i) * (i % 7) or '""'}" for i in range(60))]


def test_many_tasks_read_merged_posts_from_their_one_file(spark, work):
    # Made-up captions and bios.
    posts = [(i, 1, f"P{i}", i % 3, 4, None, 1, f'day {i}\n"again"\n', i, 5) for i in range(60)]
    profiles = [(k, k, f"name {k}", None, "one\r\ntwo\n", 1, 2, 3, None, None, True) for k in range(2)]
    files.write_csv_parallel(spark.createDataFrame(posts, POSTS), f"{work}/posts", sep="\t")
    files.write_csv_parallel(spark.createDataFrame(profiles, PROFILES), f"{work}/profiles", sep="\t")
    conf = spark._jsc.hadoopConfiguration()
    conf.set("mapreduce.input.fileinputformat.split.maxsize", "500")
    try:
        merged = flows.merge_post_files_full(spark, f"{work}/posts", f"{work}/profiles", f"{work}/merged")
        assert merged.rdd.getNumPartitions() > 5
        got = sorted((r.df_sid, r.df_description, r.profile_name, r.pf_description) for r in merged.collect())
    finally:
        conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    assert len([p for p in os.listdir(f"{work}/merged") if p.endswith(".csv")]) == 1
    assert got == [(i, f'day {i}\n"again"\n', f"name {i % 3}", "one\r\ntwo\n") for i in range(60) if i % 3 < 2]


def test_csv_round_trip_keeps_text_exactly(spark, work):
    # Made-up caption text with the characters that usually break CSV.
    rows = [(1, ' lead and trail ', 'line one\nline two', 'say "hi", then \\ go', ""), (2, None, None, None, None)]
    df = spark.createDataFrame(rows, "k int, a string, b string, c string, d string")
    target = os.path.join(work, "text")
    files.write_csv_parallel(df, target, null_value="\\N")
    from pyspark.sql.types import StructType
    schema = StructType.fromJson(df.schema.jsonValue())
    back = files.read_csv_typed(spark, target, schema, multi_line=True, null_value="\\N").orderBy("k").collect()
    assert [tuple(r) for r in back] == rows


def test_itinerary_csv_must_name_every_column(spark, work):
    path = os.path.join(work, "partial.csv")
    with open(path, "w") as f:
        f.write("legId,searchDate\nL1,2026-03-01\n")
    with pytest.raises(SchemaMismatch):
        flows.read_itinerary_csv(spark, path)


def test_conform_rejects_incompatible_type(spark):
    df = spark.createDataFrame([(True,)], "elapsedDays boolean")
    from farelens.schemas import _struct
    with pytest.raises(SchemaMismatch):
        conform_schema(df, _struct("elapsedDays int"))
