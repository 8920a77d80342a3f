"""Group near copies of texts: MinHash signatures, banding, checks on full sets, components.

Texts are compared by their sets of word shingles. Equal sets are merged before anything else, so
a text that was copied a million times takes part once. For each remaining set, many universal
hash functions are minimised over its shingles; sets that agree in a whole band of minima meet in
a bucket. A bucket does not emit all pairs: each member is paired with one leader. Pairs whose
signatures agree well enough are confirmed on the full sets, and confirmed links are joined into
components. Where a bucket still holds several components, the full sets of its members are brought
together, a bounded share against another, and all their intersections are counted at once. Of the
links found there, only those that join two components leave the task: fewer than it has members.

With 32 bands of 4 minima, two sets of similarity 0.75 miss every common bucket with a
probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.exchange import (SortedStore, by_part, new_store, pack, packed_schema, part_bounds, part_count,
                                   text_batches, unpack, write_array)
from farelens.llm.tables import save
from farelens.llm.wordhash import WordHasher, inside, join_hashes, mix, runs

SHINGLE = 5
SIMILARITY = 75  # percent
BANDS, ROWS = 32, 4
COLUMNS = 4096  # shared shingles that are counted at once
SHARE = 1000  # members of a large bucket that are compared at once with as many others
NO_ID = -(1 << 63)
SLACK = 0.15  # signatures may fall short of the similarity by about four standard deviations

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(hasher: WordHasher, column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles; a text with fewer words is one shingle."""
    hashes, firsts = hasher.column(column)
    known = {1: hashes}
    grams = runs(hashes, shingle, known)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= shingle:
            yield np.unique(grams[a:b - shingle + 1])
        else:
            yield runs(hashes[a:b], b - a) if b > a else hashes[:0]


def set_key(members: np.ndarray) -> int:
    """One 64-bit key for a whole set."""
    total = mix(members).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def minima(members: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set that is not empty."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 1024):
        hashed = short[None, a:a + 1024] * _FACTORS[:, None]
        hashed += _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _sketch(docs: DataFrame, shingle: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        number = np.arange(BANDS, dtype=np.uint64)
        for batch in text_batches(batches, 2, 1 << 20):
            counts, keys, least = [], [], np.zeros((batch.num_rows, BANDS * ROWS), np.uint32)
            for i, members in enumerate(shingle_sets(hasher, batch.column(2), shingle)):
                counts.append(len(members))
                keys.append(set_key(members) if len(members) else None)
                if len(members):
                    least[i] = minima(members)
            rows = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
            bands = join_hashes(join_hashes(rows[..., 0], rows[..., 1]), join_hashes(rows[..., 2], rows[..., 3]) + number)
            signature = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in signature], pa.binary())],
                ["doc_id", "tag", "n_shingles", "node", "bands", "signature"])

    return docs.mapInArrow(sketch, "doc_id bigint, tag int, n_shingles bigint, node bigint, bands array<bigint>, signature binary")


def _open_buckets(members: DataFrame) -> DataFrame:
    """Each ``bucket`` that holds several components, with its ``leader``."""
    buckets = members.groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "node", "root")).alias("leader"),
                                            F.min("root").alias("a"), F.max("root").alias("b"))
    return buckets.where("a <> b").drop("a", "b")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Each member of a bucket with its leader, as pairs ``a``, ``b``. ``members``: bucket, node, met, root.

    The leader is the one that meets most others over all its buckets: the text from which the rest
    were made rather than one of its far descendants.
    """
    pairs = members.join(_open_buckets(members), "bucket").where("leader.node <> node")
    return pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two sets, as products of the table of members that several sets have."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    column = np.cumsum(np.r_[True, members[1:] != members[:-1]]) - 1
    shared = np.bincount(column) > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def joining_links(sets: list[np.ndarray], root: np.ndarray, side: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links between sets of different components, no more than it takes to join all components that have any.

    Sets on the same side are not compared, except on side 0.
    """
    common = intersections(sets)
    size = np.array([len(x) for x in sets], np.float32)
    linked = 100 * common >= similarity * (size[:, None] + size - common)
    linked &= (root[:, None] != root) & ((side[:, None] != side) | (side == 0))
    one, two = np.nonzero(np.triu(linked))
    component = {r: r for r in root.tolist()}

    def find(r: int) -> int:
        while component[r] != r:
            component[r] = r = component[component[r]]
        return r

    links = []
    for i, j in zip(one.tolist(), two.tolist()):
        a, b = find(root[i].item()), find(root[j].item())
        if a != b:
            component[a] = b
            links.append((i, j))
    return links


def _blocks(members: DataFrame) -> DataFrame:
    """``node``, ``root``, ``group`` and ``side``: every two members of different components of a bucket meet in a group.

    A large bucket is dealt into shares, and each two shares make a group with two sides. The members
    of its largest component have shares of their own, which meet those of the others only: a bucket
    with one large component and few other members has hardly more rows in groups than members.
    """
    parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots"))
    shares = [F.ceil(n / SHARE).cast("int").alias(name) for n, name in ((F.col("main.n"), "mains"), (F.col("n") - F.col("main.n"), "others"))]
    buckets = buckets.where("roots > 1").select("bucket", F.col("main.root").alias("main"), F.col("n") <= SHARE, *shares).toDF(
        "bucket", "main", "small", "mains", "others")
    rows = members.join(buckets, "bucket").withColumn("is_main", F.col("root") == F.col("main"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("is_main"), F.col("mains")).otherwise(F.col("others"))).cast("int"))
    # Shares of the largest component have negative numbers, those of the others start at 0.
    rows = rows.withColumn("own", F.when(F.col("is_main"), -1 - F.col("own")).otherwise(F.col("own")))
    others = F.sequence(F.lit(0), F.col("others") - 1)
    met = F.when(F.col("small"), F.array(F.lit(0))).when(F.col("is_main"), others).otherwise(
        F.concat(others, F.sequence(-F.col("mains"), F.lit(-1))))
    rows = rows.select("bucket", "node", "root", "small", "own", F.explode(met).alias("other"))
    group = F.when(F.col("small"), F.xxhash64("bucket")).otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    side = F.when(F.col("small") | (F.col("own") == F.col("other")), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return rows.select("node", "root", group.alias("group"), side.cast("int").alias("side"))


def _block_links(members: DataFrame, docs: DataFrame, owners: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components which still meet in a bucket.

    Sets travel with half of each hash; links are confirmed on whole hashes later.
    """
    schema = pa.schema({"group": pa.int64(), "side": pa.int32(), "node": pa.int64(), "root": pa.int64(), "members": pa.binary()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # rows of a group that may go on in the next batch
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches(rest + ([] if batch is None else [batch.cast(schema)]), schema).combine_chunks()
            if not len(table):
                continue
            group, side, node, root = (table[name].to_numpy() for name in ("group", "side", "node", "root"))
            ends = (np.flatnonzero(group[1:] != group[:-1]) + 1).tolist() + ([len(group)] if batch is None else [])
            found = []
            for a, b in zip([0, *ends], ends):
                sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["members"][a:b]]
                found += [(int(node[a + i]), int(node[a + j])) for i, j in joining_links(sets, root[a:b], side[a:b], similarity)]
            one, two = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])
            rest = table.slice(ends[-1] if ends else 0).to_batches()

    blocks = save(_blocks(members), "blocks")
    sets = _full_sets(blocks.select("node").distinct(), docs, owners, shingle, np.uint32)
    rows = blocks.join(sets, "node").select("group", "side", "node", "root", "members")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint").distinct()


def _agreement(similarity: int) -> float:
    """Share of equal bytes that the signatures of two sets of this similarity have at least."""
    return 1 / 256 + (1 - 1 / 256) * (similarity / 100 - SLACK)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose signatures agree nearly as often as the similarity asks for."""
    least = _agreement(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, BANDS * ROWS) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    one, two = (sets.select(F.col("node").alias(name), F.col("signature").alias(f"s{name}")) for name in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sa", "sb").mapInArrow(compare, "a bigint, b bigint")


def _row_keys(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return join_hashes(ids.view(np.uint64), tags.astype(np.int64).view(np.uint64))


def _store_rows(rows: DataFrame) -> SortedStore:
    """The (doc_id, tag) of ``rows`` in files that workers can look them up in."""
    spark = rows.sparkSession
    folder, bounds = new_store(spark, "wanted"), part_bounds(part_count(spark))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack([np.unique(_row_keys(*(c.to_numpy() for c in batch.columns)))], bounds)

    def merge(part: int, table: pa.Table) -> pa.Table:
        keys = np.unique(unpack(table["c0"], np.uint64))
        write_array(folder, f"keys-{part}", keys)
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    by_part(rows.select("doc_id", "tag").mapInArrow(send, packed_schema(1)), merge, "n bigint").agg(F.sum("n")).collect()
    return SortedStore(folder, bounds)


def _full_sets(nodes: DataFrame, docs: DataFrame, owners: DataFrame, shingle: int, kind: type = np.uint64) -> DataFrame:
    """``node`` and ``members``: the shingle hashes of the sets in question, or their upper halves (``np.uint32``).

    Only their texts are cut into shingles again, where they are read.
    """
    wanted = _store_rows(owners.join(nodes, "node"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_batches(batches, 2, 1 << 20):
            keys, back = np.unique(_row_keys(*(batch.column(i).to_numpy() for i in (0, 1))), return_inverse=True)
            texts = batch.column(2).filter(pa.array(wanted.find(keys)[0][back]))
            sets = [members for members in shingle_sets(hasher, texts, shingle) if len(members)]
            halves = np.uint64(64 - 8 * np.dtype(kind).itemsize)
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.int64()), pa.array([(m >> halves).astype(kind).tobytes() for m in sets], pa.binary())],
                                             ["node", "members"])

    return save(docs.mapInArrow(cut, "node bigint, members binary"), "members").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, docs: DataFrame, owners: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Pairs that reach the similarity on their full shingle sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([one, two])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                passed.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(passed))

    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, owners, shingle)
    one, two = (sets.select(F.col("node").alias(name), F.col("members").alias(f"m{name}")) for name in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "ma", "mb").mapInArrow(confirm, "a bigint, b bigint")


def _roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))


def _keyed(docs: DataFrame, text: str, doc_id: str, content: Column | None = None) -> DataFrame:
    """``doc_id`` (NO_ID for NULL), ``tag`` and the text, or ``content`` instead of it."""
    body = F.col(text).cast("string")
    return docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.hash(body).alias("tag"),
                       body.alias("text") if content is None else content)


def _known(doc_id: str | Column) -> Column:
    """A document id with NULL in place of NO_ID."""
    return F.nullif(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(NO_ID)).alias("doc_id")


def group_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                      similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``tag``, ``n_shingles``, ``component_id``, ``stays``.

    Two documents are linked if their sets of ``shingle``-word shingles share at least
    ``similarity`` percent of their union; ``component_id`` is the smallest id that links lead to.
    Words are separated by ASCII white space, A-Z in lower case. A text with fewer words counts as
    one shingle; NULL and empty texts have none, are linked with nothing and stand for themselves.
    ``tag`` is a hash of the text and tells rows under one id apart; ``stays`` marks the smallest
    (id, tag) of each group and every row without shingles. A NULL id counts as the smallest.
    """
    docs = _keyed(docs, text, doc_id)
    rows = save(_sketch(docs.select("doc_id", "tag", "text"), shingle), "sketches")
    full = rows.where("node is not null")
    sets = save(full.groupBy("node").agg(F.min(F.struct("doc_id", "tag")).alias("owner"), F.first("bands").alias("bands"),
                                         F.first("signature").alias("signature")), "sets")
    owners = sets.select("node", "owner.doc_id", "owner.tag")
    members = sets.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    members = save(members.join(shared, "bucket"), "buckets")
    members = members.drop("met").join(members.groupBy("node").agg(F.sum("met").alias("met")), "node")
    rooted = members.withColumn("root", F.col("node"))
    pairs = save(_alike(_with_leaders(rooted), sets, similarity), "pairs")
    links = save(_confirmed(pairs, docs, owners, shingle, similarity), "links")
    rooted = members.join(_roots(links), "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("root"))
    more = save(_block_links(rooted, docs, owners, shingle, similarity), "block-links")
    roots = save(_roots(links.union(_confirmed(more, docs, owners, shingle, similarity))), "roots")
    rows = rows.select("doc_id", "tag", "n_shingles", "node")
    rows = rows.join(roots, "node", "left").select("doc_id", "tag", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = rows.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "tag")).alias("least"))
    stays = F.col("root").isNull() | (F.struct("doc_id", "tag") == F.col("least"))
    return rows.join(least, "root", "left").select(
        _known("doc_id"), "tag", "n_shingles", _known(F.coalesce("least.doc_id", "doc_id")).alias("component_id"), stays.alias("stays"))


def remove_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Of rows that repeat id and text one stays. Documents without words all stay.
    """
    groups = group_near_copies(docs, text, doc_id, **options)
    kept = groups.where("stays").groupBy("doc_id", "tag").agg(F.max("n_shingles").alias("n"))
    kept = kept.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "tag", "n")
    rows = _keyed(docs, text, doc_id, F.struct(*docs.columns).alias("row")).withColumnRenamed("doc_id", "id").join(kept, ["id", "tag"])
    number = F.row_number().over(Window.partitionBy("id", "tag").orderBy("n"))
    return rows.withColumn("number", number).where("n = 0 or number = 1").select("row.*")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: its group of near copies and whether it is the one to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_copies(docs).select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
