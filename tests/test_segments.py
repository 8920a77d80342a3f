from pyspark.sql import functions as F

from farelens.functions.calendar import format_epoch_utc, parse_date, strip_time_suffix
from farelens.functions.segments import (
    first_segment,
    segment_sum,
    split_segment_ints,
    split_segment_longs,
    split_segments,
)


def test_split_keeps_empty_tokens_and_null(spark):
    df = spark.createDataFrame([("||a||",), ("",), (None,), ("x",)], "s string")
    assert [r[0] for r in df.select(split_segments("s")).collect()] == [["", "a", ""], [""], None, ["x"]]


def test_numeric_lists_null_bad_tokens(spark):
    df = spark.createDataFrame([("100||None",), ("1||2.5|| 3",), ("",)], "s string")
    assert [r[0] for r in df.select(split_segment_ints("s")).collect()] == [[100, None], [1, None, 3], [None]]
    assert df.select(split_segment_longs("s")).first()[0] == [100, None]


def test_segment_sum_voids_bad_rows(spark):
    df = spark.createDataFrame([("100||200",), ("100||None",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(segment_sum("s")).collect()] == [300, None, None, None]


def test_first_segment_matches_split(spark):
    df = spark.createDataFrame([("A||H1||B",), ("||x",), ("",), (None,), ("solo",)], "s string")
    rows = df.select(first_segment("s").alias("a"), F.get(split_segments("s"), 0).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert [r.a for r in rows] == ["A", "", "", None, "solo"]


def test_epoch_formatting_is_utc_and_single_integer(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("86400",), ("86400||90000",), ("-1",), (None,), ("abc",)], "s string")
        got = [r[0] for r in df.select(format_epoch_utc("s")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == ["1970-01-02 00:00:00", None, "1969-12-31 23:59:59", None, None]


def test_dates_and_time_suffix(spark):
    df = spark.createDataFrame([("2026-03-05",), ("2026/03/05",), ("2026-03-05T10:00",), (None,)], "s string")
    rows = df.select(parse_date("s").alias("d"), strip_time_suffix("s").alias("t")).collect()
    assert [str(r.d) if r.d else None for r in rows] == ["2026-03-05", None, None, None]
    assert [r.t for r in rows] == ["2026-03-05", "2026/03/05", "2026-03-05", None]
