"""Remove lines that repeat an earlier line, exactly or but for one word.

Lines are compared by deletion neighbourhoods: a line is written once for each word with that word
left out, and once for each gap where a word might have been. Two lines of which one turns into
the other by adding, dropping or replacing one word have such a variant in common. A variant is
two hashes of the words before and after the gap, each bound to its distance from the line's
start or end, so equal variants mean equal remaining words in equal places: the edit distance is
0 or 1. Of all lines that share a variant the earliest stays.

Most lines have no near copy, and need no variants: one edit leaves the first or the second half of
a line as it was, so only lines that have a half in common with another are written out. All
steps are Spark's own expressions; lines that occur often are merged before each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.exchange import part_count
from farelens.llm.tables import save

EDIT_WORDS = 10
NO_ID = -(1 << 63)


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join by sorting. Written lines compress so well that Spark takes them for small, but to broadcast them unpacked fills the driver's memory."""
    return left.join(right.hint("merge"), on, how)


def _split(text: str | Column) -> Column:
    return F.split(text, "\n", -1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` looks into it for the items of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(line: str) -> Column:
    return F.split(line, " ", -1)


def _halves(words: Column, length: Column) -> Column:
    """Hashes of the first and last half, and of a third part for lines of one word more or less, whose halves end elsewhere."""
    half = (length / 2).cast("int")

    def first(n: Column) -> Column:
        return F.xxhash64(F.lit(0), F.slice(words, 1, n))

    def last(n: Column) -> Column:
        return F.xxhash64(F.lit(1), F.slice(words, length - n + 1, n))

    return F.array(first(half), last(half), F.when(length % 2 == 0, first(half - 1)).otherwise(last(half + 1)))


def _keyed(docs: DataFrame, text: str, doc_id: str, content: Column | None = None) -> DataFrame:
    """``id`` (NO_ID for NULL), ``tag`` and the text, or ``content`` instead of it."""
    body = F.col(text).cast("string")
    return docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.hash(body).alias("tag"),
                       body.alias("text") if content is None else content)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows of ``line`` and ``key`` whose key several lines have. Dealt out by key once, they serve both the search for such keys and the join."""
    rows = rows.select("line", key).where(f"line is not null and {key} is not null")  # else Spark adds this to one reader only and shuffles for each
    rows = rows.repartition(key)
    several = rows.groupBy(key).agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select(key)
    return _joined(rows, several, key)


def _variants(found: DataFrame) -> DataFrame:
    """``key`` and ``line``: each line with one word left out, and with a gap between any two words."""
    found = found.select("line", "text").repartition(part_count(found.sparkSession), "line")  # a text is smaller than the rows of its words
    found = found.select("line", _words("text").alias("words"))
    words = found.select("line", F.size("words").alias("n"), F.posexplode(F.concat("words", F.array(F.lit("")))).alias("i", "word"))
    inside = F.col("i") < F.col("n")
    words = words.select("line", "n", "i", F.when(inside, F.xxhash64("word", "i")).otherwise(0).alias("ahead"),
                         F.when(inside, F.xxhash64("word", F.col("n") - F.col("i"), F.lit("end"))).otherwise(0).alias("behind"))
    line = Window.partitionBy("line")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.bit_xor("ahead").over(so_far).bitwiseXOR(F.col("ahead"))
    after = F.bit_xor("behind").over(line).bitwiseXOR(F.bit_xor("behind").over(so_far))
    dropped = F.when(inside, F.xxhash64(before, after, "i", F.col("n") - 1))
    gap = F.xxhash64(before, after.bitwiseXOR(F.col("behind")), "i", "n")
    keys = words.select("line", F.array(dropped, gap).alias("keys"))
    return keys.select("line", F.explode("keys").alias("key")).where("key is not null")


def _one_edit(a: str, b: str) -> Column:
    """Whether two word lists differ by at most one word: what they share from both ends leaves no more."""

    def shared(one: Column, other: Column) -> Column:
        differs = F.array_position(F.zip_with(one, other, lambda x, y: ~x.eqNullSafe(y)), True)
        return F.when(differs == 0, F.size(one)).otherwise(differs - 1)

    longer = F.greatest(F.size(a), F.size(b))
    return shared(F.col(a), F.col(b)) + shared(F.reverse(a), F.reverse(b)) >= longer - 1


def _near_copies(docs: DataFrame, distinct: DataFrame, edit_words: int) -> DataFrame:
    """``line``: hashes of the lines that an earlier line equals but for one word."""
    halves = distinct.where(F.col("length") >= edit_words).select("line", F.explode("halves").alias("half"))
    wanted = _joined(distinct, _shared(halves, "half").select("line").distinct(), "line")
    places = wanted.groupBy("place.id", "place.tag").agg(F.collect_list(F.struct("line", "place")).alias("wanted"))
    texts = _with(_split("text"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w.getField("line").alias("line"), w.getField("place").alias("place"), F.get(lines, w.getField("place").getField("number")).alias("text"))))
    found = _joined(docs, places, ["id", "tag"]).select(F.inline_outer(texts)).dropDuplicates(["line"])
    found = save(found, "lines")
    variants = save(_shared(_variants(found), "key"), "line-variants")  # most keys are of one line only; they go before places are added
    found = found.select("line", "place", _words("text").alias("words"))
    first = _joined(variants, found.select("line", "place"), "line").groupBy("key").agg(F.min(F.struct("place", "line")).alias("first"))
    pairs = _joined(variants, first, "key").where("line <> first.line").select("line", F.col("first.line").alias("earlier")).distinct()
    texts = found.select(F.col("line").alias("earlier"), F.col("words").alias("others"))
    pairs = _joined(_joined(pairs, found.select("line", "words"), "line"), texts, "earlier")
    return pairs.where(_one_edit("words", "others")).select("line").distinct()


def find_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", edit_words: int = EDIT_WORDS) -> DataFrame:
    """Per document with repeated lines: ``id``, ``tag`` (a hash of its text) and ``removed``, the lines' numbers from 0.

    A line is repeated if the same line, or for lines of at least ``edit_words`` words one that
    differs by a single word, stands earlier: in a document with a smaller id or further up. Lines
    of white space never are. Whether the earlier line is itself removed makes no difference.
    """
    docs = _keyed(docs, text, doc_id)
    lines = docs.select("id", "tag", F.posexplode(_split("text")).alias("number", "text")).where(F.trim(F.translate("text", "\t\r", "  ")) != "")
    place = F.struct("id", "tag", "number")
    lengths = lines.select(F.xxhash64("text").alias("line"), place.alias("place"), _words("text").alias("words")).withColumn("length", F.size("words"))
    halves = F.when(F.col("length") >= edit_words, _halves(F.col("words"), F.col("length")))
    distinct = lengths.select("line", "place", "length", halves.alias("halves")).groupBy("line").agg(
        F.min("place").alias("place"), F.max("place").alias("last"), F.max("length").alias("length"), F.min("halves").alias("halves"))
    distinct = save(distinct, "distinct-lines")
    near = _near_copies(docs, distinct, edit_words).withColumn("near", F.lit(True))
    repeated = save(_joined(distinct.select("line", "place", "last"), near, "line", "left").where("near or place <> last"), "repeated-lines")
    places = _joined(lines.select(F.xxhash64("text").alias("line"), "id", "tag", "number"), repeated, "line")
    places = places.where(F.col("near").isNotNull() | (place != F.col("place")))
    return places.groupBy("id", "tag").agg(F.collect_set("number").alias("removed"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", edit_words: int = EDIT_WORDS) -> DataFrame:
    """``row`` (the document as it came), ``n_lines``, ``n_removed`` and ``kept_text``, as ``find_repeated_lines`` decides.

    A NULL text has no lines and stays NULL, an empty one stays empty. A NULL id comes first. Rows
    that repeat both id and text count as one document and get equal results.
    """
    removed = find_repeated_lines(docs, text, doc_id, edit_words)
    rows = _keyed(docs, text, doc_id, F.struct(*docs.columns).alias("row"))
    rows = _joined(rows, removed, ["id", "tag"], "left")
    body = F.col("row").getField(text).cast("string")
    lines = _split(body)
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    left = F.array_except(numbers, "removed")
    kept = F.when(F.col("removed").isNull(), body).otherwise(_with(lines, lambda own: F.array_join(F.transform(left, lambda i: F.get(own, i)), "\n")))
    return rows.select("row", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), kept.alias("kept_text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of the ``documents`` table without repeated lines."""
    rows = remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_lines", "n_removed", "kept_text")
