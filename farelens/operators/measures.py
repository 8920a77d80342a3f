"""Generic grouped measures, most-frequent values, rolling means and sorted heads.

Grouped measures are planned as a partial aggregation before the shuffle and a final one
after it, so a hot key (one airport or profile holding a large share of rows) is combined
map-side and never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped(df: DataFrame, keys: Sequence[Column | str], **measures: Column) -> DataFrame:
    """Group by ``keys`` (NULL keys form one group) and compute named aggregate columns."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def row_counts(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Number of rows per key."""
    return grouped(df, keys, **{name: F.count(F.lit(1))})


def most_frequent(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """The most frequent value of ``key`` (NULL is a candidate) and its row count.

    Ties go to the smallest key in ascending order, NULL first. The final step is a top-1,
    which Spark runs as a per-partition top-1 followed by a merge of one row per partition.
    """
    counts = row_counts(df, [key], name)
    return counts.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(1)


def sorted_head(df: DataFrame, keys: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def rolling_mean(daily: DataFrame, order: str, value: str, name: str, before: int = 3,
                 after: int = 3) -> DataFrame:
    """Append the mean of ``value`` over a frame of rows around each row, ordered by ``order``.

    The frame counts rows, not time, and shrinks at both ends. It has no partition key, so it
    runs in one task: apply it only to an already reduced series (one row per day).
    """
    w = Window.orderBy(F.col(order).asc_nulls_first()).rowsBetween(-before, after)
    return daily.withColumn(name, F.avg(value).over(w))
