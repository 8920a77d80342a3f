"""Per-segment list handling: '||'-separated text to arrays, and first-segment fields.

An itinerary stores one value per flight segment in a single text field, joined by ``||``.
Splitting keeps empty tokens ('' stays '') and NULL text stays NULL. Numeric lists are cast
as whole arrays with ``try_cast``, so a token that is not a plain integer (such as ``None``)
becomes a NULL element while length and order are kept. Spaces around an integer and a plus sign are read over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schemas import SEP, SEP_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_segments(c: Column | str) -> Column:
    """Split a per-segment text on ``||`` into ``array<string>``, empty tokens kept."""
    return F.split(_col(c), SEP_PATTERN)


def split_segment_ints(c: Column | str) -> Column:
    """Split into ``array<int>``; a non-integer token becomes a NULL element."""
    return split_segments(c).try_cast("array<int>")


def split_segment_longs(c: Column | str) -> Column:
    """Split into ``array<bigint>``; a non-integer token becomes a NULL element."""
    return split_segments(c).try_cast("array<bigint>")


def first_segment(c: Column | str) -> Column:
    """First element of a per-segment list (the text before the first ``||``); NULL for NULL.

    Equal to element 0 of ``split_segments`` without building the array.
    """
    return F.substring_index(_col(c), SEP, 1)


def segment_sum(c: Column | str) -> Column:
    """Sum of the integer tokens of a per-segment list; NULL if any token is not an integer."""
    ints = split_segment_longs(c)
    return F.when(F.exists(ints, lambda x: x.isNull()), F.lit(None).cast("bigint")).otherwise(
        F.aggregate(ints, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x))
    )
