"""Compare how often the sources of a language use each term.

Every source of a language has counts over the same terms. These are held in segment trees, whose
leaves are the counts and whose inner nodes join two neighbouring stretches of terms. Nodes are
hash-consed over all sources: equal stretches of counts are one node, and with rare terms side by
side most stretches are runs of zeros. To compare two sources, both trees are walked down at once
and equal pairs of nodes are gathered with their number, so that each is priced once.

The terms of a language are dealt to blocks, each with trees of its own, and the blocks' sums are added up.
All arithmetic is on integers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.tables import save

TERM = "[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30
TOP_TERMS = 50
ADDED = 5  # to each count, so that a missing term is rare and not impossible
PARTS = 1_000_000_000
BLOCK_TERMS = 4096
HELD_TERMS = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term) of whole texts."""
    find = re.compile(TERM).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, holders) in seen.items():
                n = len(occurrences)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(occurrences.keys(), pa.string()),
                     pa.array(occurrences.values(), pa.int64()), pa.array(map(holders.__getitem__, occurrences), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            seen.clear()

        for batch in text_batches(batches, 2):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), pc.ascii_lower(batch.column(2)).to_pylist()):
                terms = find(text)
                occurrences, holders = seen[lang, source]
                occurrences.update(terms)
                holders.update(set(terms))
            if sum(len(occurrences) for occurrences, _ in seen.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    found = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Share of a term in billionths, rounded down, plus one."""
    parts = (F.col(n) + ADDED).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    whole = (F.col(total) + ADDED * F.col(terms)).cast("decimal(20,0)")
    return F.call_function("div", parts, whole) + 1


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """As ``_share``: three decimal places at a time, so that nothing exceeds 64 bits."""
    rest, out = counts + ADDED, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


class CountTrees:
    """Segment trees over the rows of a table of counts, with equal nodes shared. A negative count is no term."""

    def __init__(self, counts: np.ndarray):
        size = 1 << max(0, counts.shape[1] - 1).bit_length()
        leaves = np.full((len(counts), size), -1, np.int64)
        leaves[:, :counts.shape[1]] = counts
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            keys, joined = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            self.levels.append((keys // width, keys % width))
            nodes = joined.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Summed differences of shares between a row and each of ``others``; ``whole``: what each row's shares divide."""
        other, times = np.arange(len(others)), np.ones(len(others), np.int64)
        here, there = np.full(len(others), self.roots[one]), self.roots[others]
        for left, right in reversed(self.levels):
            width = len(left)  # nodes of this level; children come from the one below
            keys, at = np.unique((other * width + here) * width + there, return_inverse=True)
            times = np.bincount(at, times).astype(np.int64)
            other, here, there = np.tile(keys // width // width, 2), keys // width % width, keys % width
            here, there, times = np.r_[left[here], right[here]], np.r_[left[there], right[there]], np.tile(times, 2)
        a, b = self.counts[here], self.counts[there]
        real = a >= 0
        other, a, b, times = other[real], a[real], b[real], times[real]
        gaps = np.abs(shares(a, np.full(len(a), whole[one])) - shares(b, whole[others[other]]))
        total = np.zeros(len(others), np.int64)
        np.add.at(total, other, gaps * times)
        return total


def _block_distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of a language's terms."""
    sources = table.filter(pc.is_null(table["term"])).sort_by("source")
    counted = table.filter(pc.is_valid(table["term"]))
    names = sources["source"].combine_chunks()
    whole = sources["whole"].to_numpy()
    terms = counted.group_by("term").aggregate([("n", "sum")]).sort_by([("n_sum", "descending"), ("term", "ascending")])["term"].combine_chunks()
    counts = np.zeros((len(names), len(terms)), np.int64)
    counts[pc.index_in(counted["source"], names).to_numpy(), pc.index_in(counted["term"], terms).to_numpy()] = counted["n"].to_numpy()
    trees = CountTrees(counts)
    firsts, seconds, values = [], [], []
    for one in range(len(names) - 1):
        others = np.arange(one + 1, len(names))
        firsts.append(np.full(len(others), one))
        seconds.append(others)
        values.append(trees.distances(one, others, whole))
    one, other, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (firsts, seconds, values))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "one": names.take(pa.array(one)),
                     "other": names.take(pa.array(other)), "value": pa.array(value)})


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far sources of a language differ in their terms: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and of characters beyond ASCII, A-Z in lower case. Each language keeps those
    found in at least ``min_docs`` of its documents. A term's share in a source is counted in billionths,
    with 5 added to each count. In part ``pair`` the item is another source of the language and the value
    the sum of all terms' differences in share. In part ``term`` the item is a term that is more frequent in
    the source than in its language and the value is that excess; each source has its ``top_terms`` largest.
    Both are ranked by value, then by name.

    NULL texts, languages and sources count as ''. Sources without any kept term are compared too; a
    language with a single source has no pairs. Repeated rows count each. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = save(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    counts = save(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    terms = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    sources = save(sources.na.fill(0), "sources")

    excess = _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")
    more = counts.join(sources, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = more.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    dealt = counts.join(terms.select("lang", "terms"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "n", F.lit(None).cast("bigint").alias("whole"))
    whole = (F.col("total") + ADDED * F.col("terms")).alias("whole")
    each = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("n"), whole)
    apart = dealt.union(each).groupBy("lang", "block").applyInArrow(_block_distances, "lang string, one string, other string, value bigint")
    apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("one").alias("item")))).alias("pair")
    pairs = apart.select("lang", both, "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).union(more)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in terms between the sources of the ``documents`` table."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
