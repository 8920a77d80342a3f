"""ISO-8601 durations as whole seconds, evaluated as native Spark expressions.

The grammar is ``[±]P[nD][T[nH][nM][n[.f]S]]``: letters in either case, each number with an
optional sign, a fraction after ``.`` or ``,``, at least one part after
``P`` and, when ``T`` is present, at least one part after ``T``. Weeks, months, years and
surrounding spaces are not part of it. The exact total is floored to whole seconds, so
``PT-0.5S`` is -1. Anything else, NULL included, gives NULL instead of an error.

Numbers may have any number of digits. A duration whose seconds do not fit 64 bits gives NULL.

The text is matched once per row: one ``regexp_replace`` rewrites a valid duration as its
groups, and plain string and integer operations do the rest, all inside whole-stage code
generation; no Python runs per row. The pattern itself enforces the "at least one part" rules
with look-aheads. Filters should test ``is_iso_duration`` (one match) rather than the seconds,
so a pushed-down filter does not evaluate the conversion a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups: 1 overall sign, 2 days, 3 hours, 4 minutes, 5 seconds, 6 fraction of a second.
ISO_DURATION_PATTERN = (
    r"(?i)^([-+]?)P(?=[-+]?[0-9]|T)(?:([-+]?[0-9]+)D)?"
    r"(?:T(?=[-+]?[0-9])(?:([-+]?[0-9]+)H)?(?:([-+]?[0-9]+)M)?"
    r"(?:([-+]?[0-9]+)(?:[.,]([0-9]*))?S)?)?\z"
)


# One pass of the pattern rewrites a valid duration as its six groups behind a marker that no
# valid duration starts with; the groups are then taken apart with a plain split.
_MARK = "\u0001"
_PARTS = _MARK + "$1;$2;$3;$4;$5;$6"


def is_iso_duration(c: Column | str) -> Column:
    """Whether the text is a valid ISO-8601 duration whose seconds fit 64 bits (NULL for NULL text).

    Up to 16 characters no number is large enough to overflow, and one pattern match decides.
    """
    text = F.col(c) if isinstance(c, str) else c
    return text.rlike(ISO_DURATION_PATTERN) & ((F.length(text) <= 16) | iso_duration_seconds(text).isNotNull())


def _matched_groups(text: Column, rewritten: Column) -> Column:
    """The six groups of a matched duration as ``array<string>``; NULL when not matched."""
    matched = rewritten.startswith(_MARK) & ~text.startswith(_MARK)
    return F.split(F.when(matched, F.substring(rewritten, 2, (1 << 31) - 1)), ";")


def _seconds_from_groups(groups: Column) -> Column:
    # Every group is '' or a signed run of digits, so only a number beyond 64 bits fails the cast.
    def part(i: int, unit: int) -> Column:
        g = F.get(groups, i)
        number = F.when(g != "", g.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        return F.try_multiply(number, F.lit(unit).cast("bigint"))

    sign, seconds_text, fraction = F.get(groups, 0), F.get(groups, 4), F.get(groups, 5)
    whole = F.try_add(F.try_add(part(1, 86400), part(2, 3600)), F.try_add(part(3, 60), part(4, 1)))
    negate = sign == "-"
    signed_whole = F.when(negate, F.try_subtract(F.lit(0).cast("bigint"), whole)).otherwise(whole)
    # A non-zero fraction carries the sign of its seconds number, then the overall sign; when
    # that is negative, flooring takes one more second off.
    fraction_negative = (F.translate(fraction, "0", "") != "") & (seconds_text.startswith("-") != negate)
    return F.when(groups.isNotNull(), F.try_subtract(signed_whole, fraction_negative.cast("bigint")))


def iso_duration_seconds(c: Column | str) -> Column:
    """Whole seconds of an ISO-8601 duration text, floored; NULL when not valid.

    A self-contained expression for ad-hoc use. Inside one projection Spark may evaluate the
    pattern once per reference; ``add_duration_seconds`` evaluates it once per row.
    """
    text = F.col(c) if isinstance(c, str) else c
    return _seconds_from_groups(_matched_groups(text, F.regexp_replace(text, ISO_DURATION_PATTERN, _PARTS)))


def add_duration_seconds(df: DataFrame, source: str = "travelDuration",
                         target: str = "travelDurationSeconds") -> DataFrame:
    """Append ``target``, the whole seconds of the ISO-8601 text in ``source``.

    The match and the split are separate projection steps, which the optimizer keeps apart
    because their results are used several times, so the pattern runs once per row.
    """
    text = F.col(source)
    staged = df.withColumn("__iso_rewritten", F.regexp_replace(text, ISO_DURATION_PATTERN, _PARTS))
    staged = staged.withColumn("__iso_groups", _matched_groups(text, F.col("__iso_rewritten")))
    return (staged.withColumn(target, _seconds_from_groups(F.col("__iso_groups")))
            .drop("__iso_rewritten", "__iso_groups"))
