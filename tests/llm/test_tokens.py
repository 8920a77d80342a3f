"""Token files and packed sequences: exact round trips against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelens.llm.packing import pack_documents, packed_sequences, sum_of_squares
from farelens.llm.token_files import TokenFile, read_tokens, token_file_digests, write_tokens
from farelens.llm.tokens import TextEncoder

ODD = [None, "", " ", "a  b\n\n c ", "\tx", "one two\nthree's 12 é\x1c<|endoftext|> !", "w " * 9000, "y" * 5000, "one", "one"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: os.path.join(folder, f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k")}


def plain_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_remembered_words_give_the_tokenizers_ids(files):
    for path in files.values():
        encoder = TextEncoder(path)
        for text in [t or "" for t in ODD] * 2:
            assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain_ids(path, text, 0)[:-1]


def test_token_files_round_trip(spark, files, tmp_path):
    path = files["word_bpe_49k"]
    rows = [(None if i == 3 else i * 5 % 17, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    url = str(tmp_path / "tokens")
    manifest = write_tokens(docs, url, path)
    got = read_tokens(spark, url).orderBy("start").collect()
    start = 0
    for row, (key, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = plain_ids(path, text, 1)
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(got) == len(rows)
    dictionary = (tmp_path / "tokens" / "dictionary").read_bytes()
    opened = [TokenFile(url, f["name"], dictionary, manifest["width"]) for f in manifest["files"]]
    found = [x for x in (f.find(5) for f in opened) if x is not None]
    assert [x.tolist() for x in found] == [plain_ids(path, ODD[1], 1)]
    write_tokens(docs.limit(0), str(tmp_path / "none"), path)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def check_packing(rows, texts, path, capacity):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for key, pieces in by_doc.items():
        ids, at = plain_ids(path, texts[key], 2), 0
        for i, p in enumerate(sorted(pieces, key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (i, at, crc(ids[at:at + p.length]))
            assert p.length == capacity or i == 0
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    return len(by_sequence), sum(r.length for r in rows)


def test_packing_is_gapless_and_tight(spark, files, sf_dir):
    path = files["byte_bpe_50k"]
    texts = dict(enumerate(ODD))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, piece int")
    for capacity in (64, 1024):
        check_packing(pack_documents(docs, path, capacity=capacity).collect(), texts, path, capacity)
    assert pack_documents(docs.limit(0), path).count() == 0
    lengths = np.random.default_rng(1).integers(1, 1025, 5000)
    bins, _ = sum_of_squares(lengths, 1024)
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1
    rows = packed_sequences(spark, sf_dir).collect()
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_token_files_of_a_table(spark, files, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = token_file_digests(spark, sf_dir).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    for r in rows[::25]:
        assert r.ids_crc32 == crc(plain_ids(files["word_bpe_49k"], texts[r.doc_id], 1))
