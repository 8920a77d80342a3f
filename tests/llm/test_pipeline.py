"""The corpus pipeline keeps what it should, stage by stage."""

import corpus_pipeline


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.save(stage(spark, docs, sf_dir), "test")
        assert docs.columns == columns, name
        assert docs.where("n_chars <> length(text)").count() == 0
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > .7 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_stages_with_odd_rows(spark, sf_dir):
    """NULLs, empty and long texts, repeated rows and a clashing column pass every stage, as does an empty table; unlabelled documents stay."""
    rows = [(1, None, None, "x"), (2, "", None, None), (3, "a b c d e f g " * 9000, None, "x"), (4, "twice the same text here", None, "x"),
            (4, "twice the same text here", None, "x"), (None, "no id at all", None, "x")]
    docs = spark.createDataFrame([(*r, None, "mine") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, row string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_dir).count() == 0, name
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.save(stage(spark, kept, sf_dir), "test")
        assert kept.columns == docs.columns, name
        if name == "language":
            assert kept.count() == len(rows)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, None}
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf_dir)
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3, 4, None}
