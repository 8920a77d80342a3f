"""Column profiling: summaries, quartiles, distinct and NULL counts, coverage and histograms.

Each profile is one aggregation pass over the table, however many columns it covers; a
one-row-per-column shape is produced afterwards from that single row with ``inline``, which
is a narrow step on one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.calendar import parse_date
from farelens.functions.stats import sample_stddev

DEFAULT_ACCURACY = 100_000
"""Sketch accuracy of approximate percentiles: rank error at most n / accuracy."""


def _unpivot_structs(row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: non-NULL count, mean, sample deviation, min and max as doubles.

    A NaN makes mean, deviation and max NaN while min ignores it. Deviation is NULL below two
    values; all measures but the count are NULL when there is no value.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 sample_stddev(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in cols]
    return _unpivot_structs(row, structs)


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per text column: non-NULL count and lexical (code point) min and max."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in cols]
    return _unpivot_structs(row, structs)


def summary_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``describe_numeric`` plus approximate quartiles p25, p50, p75 per column.

    Each quartile is one of the column's own values, within rank error n / accuracy of the
    value at rank ceil(q n). The sketch is mergeable, so it aggregates partially per task.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 sample_stddev(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                        F.get(F.col(f"{c}__q"), 0).alias("p25"), F.get(F.col(f"{c}__q"), 1).alias("p50"),
                        F.get(F.col(f"{c}__q"), 2).alias("p75"))
               for c in cols]
    return _unpivot_structs(row, structs)


def distinct_values(df: DataFrame, c: Column | str, name: str | None = None) -> DataFrame:
    """The distinct values of one column or expression, NULL included as one row."""
    col = F.col(c) if isinstance(c, str) else c
    return df.select(col.alias(name) if name else col).distinct()


def _as_text_pairs(df: DataFrame) -> DataFrame:
    """One (column index, value as text) row per input cell; a narrow, map-side expansion."""
    pairs = [F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(df.columns)]
    return df.select(F.inline(F.array(*pairs)))


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of every column, same names.

    Cells are unpivoted to (column, value) pairs, deduplicated (partially before the
    shuffle, so repeated values never cross the network twice from one task) and counted per
    column. The work is one shuffle of distinct pairs whatever the number of columns.
    """
    per_column = (_as_text_pairs(df).where(F.col("v").isNotNull()).distinct()
                  .groupBy("i").agg(F.count(F.lit(1)).alias("n")))
    wide = per_column.agg(*[F.coalesce(F.max(F.when(F.col("i") == i, F.col("n"))), F.lit(0).cast("bigint")).alias(c)
                            for i, c in enumerate(df.columns)])
    return wide


def approx_distinct_counts(df: DataFrame, log_size: int = 14) -> DataFrame:
    """One row per column: an estimate of its distinct non-NULL values, 0 where it has none.

    Every column is summed up in a HyperLogLog sketch of 2**``log_size`` registers (a relative
    error of about 1% by default) in one aggregation; each task sends one sketch per column.
    """
    sketches = df.agg(*(F.hll_sketch_agg(F.col(c).cast("string"), F.lit(log_size)).alias(f"s{i}") for i, c in enumerate(df.columns)))
    rows = (F.struct(F.lit(c).alias("column"), F.coalesce(F.hll_sketch_estimate(f"s{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(df.columns))
    return sketches.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: the number of NULLs in every column, same names and order."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``null_count`` and ``null_percentage`` (NULL for no rows).

    NaN, empty text and NULL array elements are values, not NULLs.
    """
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("null_count"),
                        F.try_divide(F.col(f"{c}__nulls") * 100.0, F.col("__rows")).alias("null_percentage"))
               for c in df.columns]
    return _unpivot_structs(row, structs)


def month_coverage(df: DataFrame, c: str) -> DataFrame:
    """Whether months 1 to 12 all occur in date column ``c``, years pooled."""
    months = F.count_distinct(F.month(parse_date(c, df)))
    return df.agg(months.alias("months_present")).withColumn(
        "all_months_present", F.col("months_present") == 12)


def histogram(df: DataFrame, c: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of non-NULL, non-NaN values of ``c``: bin, lower, upper, count.

    Bin of x is ``min(floor((x - lo) / (hi - lo) * bins), bins - 1)`` in doubles, so the last
    bin is closed. Every bin is listed, empty ones with count 0. Constant input gives one bin
    (lower = upper = lo) and no input gives no rows.

    Values are first reduced to distinct values with counts (a partial aggregation per task);
    the bounds are a one-row aggregate of that, broadcast to the binning step, and only
    (bin, partial count) pairs are shuffled after it.
    """
    x = F.col(c).cast("double")
    # Distinct values with their multiplicity: both the bounds and the binning read this one
    # aggregate, so the input is scanned once and the two branches reuse its shuffle.
    values = (df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
              .groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("n").alias("rows")).where(
        F.col("rows") > 0).withColumn("__one", F.lit(1))
    width = F.col("hi") - F.col("lo")
    binned = (values.withColumn("__one", F.lit(1)).join(F.broadcast(bounds), "__one")
              .select(F.when(width > 0, F.least(F.floor((F.col("x") - F.col("lo")) / width * bins),
                                                 F.lit(bins - 1)))
                      .otherwise(F.lit(0)).cast("int").alias("bin"), "n"))
    counts = binned.groupBy("bin").agg(F.sum("n").alias("count"))
    edges = (bounds.select("lo", "hi", F.explode(F.when(F.col("hi") > F.col("lo"),
                                                         F.sequence(F.lit(0), F.lit(bins - 1)))
                                                  .otherwise(F.array(F.lit(0)))).alias("bin")))
    step = (F.col("hi") - F.col("lo")) / bins
    edges = edges.select("bin", (F.col("lo") + F.col("bin") * step).alias("lower"),
                         (F.col("lo") + (F.col("bin") + 1) * step).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count")))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
