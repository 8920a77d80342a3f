"""Find words that differ by one letter, and trace rare spellings to the common word behind them.

All words together form two tries: one of their beginnings, one of their endings read backwards.
A place in a word is a pair of nodes: what stands before it and what stands behind it. If one letter
of a word is skipped, the nodes around it are the pair of every word with another letter there, and
of the one word with no letter there. So words with equal pairs are exactly the neighbours at one
replaced, inserted or deleted letter. Words are distinct, so a pair has no more of them than there
are letters, and no group grows with the data.

A node's number is the sum of a random 64-bit number for each letter and its distance from the trie's
root. Every task numbers the nodes of its own words, in time that grows with their length, and no trie
is gathered anywhere. Two different pairs are equal by chance with a probability of 2**-64 or less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.exchange import text_batches
from farelens.llm.tables import save
from farelens.llm.wordhash import U64, mix

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
TIMES_MORE = 10
HELD_WORDS = 200_000
LETTERS_AT_ONCE = 1 << 17


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of at least ``min_letters`` letters, A-Z in lower case."""
    find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in text_batches(batches, 0, 1 << 21):
            for body in pc.ascii_lower(pc.fill_null(batch.column(0), "")).to_pylist():
                seen.update(find(body))
            if len(seen) > HELD_WORDS:
                yield flush()
        yield flush()

    words = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def _node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """All places of words as four columns: nodes before and behind, which word it is, and what is skipped there.

    ``skipped``: 0 for no letter, 1 for a letter like the one before it, 2 for any other. Skipping
    any of several equal letters gives the same word, so only the first counts as missing.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(U64)
    start = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(start, lengths)
    from_end = np.repeat(lengths, lengths) - 1 - place

    def sums(distance: np.ndarray, side: int) -> np.ndarray:
        return np.r_[U64(0), np.cumsum(mix(mix(distance.astype(U64) * U64(2) + U64(side)) + letters), dtype=U64)]

    forward, backward = sums(place, 0), sums(from_end, 1)
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(letters))
    before = forward[at] - forward[start[word]]
    ending = backward[start + lengths]
    skips = before, ending[word] - backward[at + 1]
    gaps = before, ending[word] - backward[at]
    ends = forward[start + lengths] - forward[start], np.zeros(len(words), U64)
    repeated = (place > 0) & (letters == np.r_[U64(0), letters[:-1]])
    kinds = np.where(repeated, 1, 2), np.zeros(len(at), np.int64), np.zeros(len(words), np.int64)
    sides = [np.concatenate(side).view(np.int64) for side in zip(skips, gaps, ends)]
    return *sides, np.concatenate([word, word, np.arange(len(words))]), np.concatenate(kinds).astype(np.int8)


def near_words(words: DataFrame) -> DataFrame:
    """``number``, ``n_near`` and ``best`` (``n`` and negative ``number``) of the words that differ from another by one letter.

    ``words``: a ``number`` that grows with the word's place in the alphabet, ``word`` and ``n``, each word once.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, LETTERS_AT_ONCE):
            before, behind, word, skipped = _node_pairs(batch.column(1).to_pylist())
            number, n = (batch.column(i).to_numpy()[word] for i in (0, 2))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (before, behind, number, n, skipped))), ["before", "behind", "number", "n", "skipped"])

    pairs = words.select("number", "word", "n").mapInArrow(
        places, "before bigint, behind bigint, number bigint, n bigint, skipped byte")
    members = pairs.groupBy("before", "behind").agg(F.collect_list(F.struct("number", "n", "skipped")).alias("members")).where("size(members) > 1")
    near = """filter(members, other -> other.number <> me.number and
                     (least(me.skipped, other.skipped) > 0 or greatest(me.skipped, other.skipped) = 2))"""
    best = "array_max(transform(near, other -> struct(other.n as n, -other.number as number)))"
    found = members.select("members", F.explode("members").alias("me")).select("me.number", F.expr(near).alias("near")).where("size(near) > 0")
    return found.select("number", F.size("near").alias("n_near"), F.expr(best).alias("best")).groupBy("number").agg(
        F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _follow(forms: DataFrame) -> DataFrame:
    """``number`` and ``root``: where the links from ``number`` to ``form`` end; the links make no circle."""
    links = save(forms.select("number", F.col("form").alias("root")), "spelling-links")
    while True:
        ahead = links.select(F.col("number").alias("root"), F.col("root").alias("further"))
        longer = save(links.join(ahead, "root", "left").select("number", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-links")
        if longer.where("moved").isEmpty():
            return links
        links = longer.drop("moved")


def group_spellings(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    times_more: int = TIMES_MORE) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are unbroken runs of Latin letters (a-z and those from U+00C0 to U+00FF) with A-Z in lower
    case, at least ``min_letters`` long and found at least ``min_count`` times; ``n`` is how often.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter. The
    commonest of them (of several the first by code points) is the word's ``form`` if it is at least
    ``times_more`` times as frequent, with ``form_n`` occurrences. ``root`` is where following forms
    from word to word ends. NULL and empty texts have no words; repeated rows count each.
    """
    counted = count_words(docs, text, min_letters).where(F.col("n") >= min_count)
    words = save(counted.orderBy("word").select(F.monotonically_increasing_id().alias("number"), "word", "n"), "words")
    near = near_words(words)
    form = F.when(F.col("best.n") >= times_more * F.col("n"), -F.col("best.number"))
    rows = save(words.join(near, "number", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), F.col("best.n")).alias("form_n")), "near-words")
    roots = _follow(rows.where("form is not null"))
    names = [words.select(F.col("number").alias(at), F.col("word").alias(f"{at}_word")) for at in ("form", "root")]
    rows = rows.join(roots, "number", "left").join(names[0], "form", "left").join(names[1], "root", "left")
    return rows.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
