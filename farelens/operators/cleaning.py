"""Projections, filters and row cleaning. All are narrow except deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prefix_columns(df: DataFrame, cols: Iterable[str], prefix: str) -> DataFrame:
    """Rename ``cols`` to ``prefix + name``, typically ahead of a join."""
    return df.withColumnsRenamed({c: prefix + c for c in cols})


def retype_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns in place; ``'date'`` reads ``yyyy-MM-dd`` text, others are try-casts.

    A value that does not convert becomes NULL instead of failing the job.
    """
    changes: dict[str, Column] = {}
    for name, type_name in types.items():
        if type_name == "date" and not isinstance(df.schema[name].dataType, T.DateType):
            changes[name] = F.try_to_date(F.col(name).cast("string"), "yyyy-MM-dd")
        else:
            changes[name] = F.col(name).try_cast(type_name)
    return df.withColumns(changes)


def scale_column(df: DataFrame, c: str, factor: Decimal, decimals: int) -> DataFrame:
    """``c``, a double, multiplied by ``factor`` and rounded to ``decimals``, halves away from zero.

    The product is that of the number as it is written, in decimal arithmetic: 10.1 times 0.85 is
    exactly 8.585 and gives 8.59. NULL, NaN, infinite values and those of 1e30 or more, which no
    decimal type holds, are multiplied as doubles.
    """
    x = F.col(c)
    size = F.abs(x)

    def exact(kind: str) -> Column:
        return F.round(x.try_cast(kind) * F.lit(factor), decimals).cast("double")

    # From 1e14 on a double has fewer than four decimals.
    return df.withColumn(c, F.when(size < 1e14, exact("decimal(34,20)")).when(size < 1e30, exact("decimal(34,4)"))
                         .otherwise(x * F.lit(float(factor))))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row holding a NULL in any column or a NaN in any floating column.

    Empty strings are values, not gaps.
    """
    return df.na.drop(how="any")


def drop_incomplete_text(df: DataFrame) -> DataFrame:
    """As ``drop_incomplete``, and empty text also counts as missing.

    This is what a table sees after a trip through CSV, where empty text reads back as NULL.
    """
    complete = drop_incomplete(df)
    cond = F.lit(True)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cond = cond & (F.col(f.name) != "")
    return complete.where(cond)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and NaN equals NaN.

    Planned as a partial aggregation before the shuffle, so repeated rows collapse map-side.
    """
    return df.dropDuplicates()


def post_descriptions(posts: DataFrame) -> DataFrame:
    """Every non-NULL post caption, untruncated and with duplicates kept."""
    return posts.select("description").where(F.col("description").isNotNull())
