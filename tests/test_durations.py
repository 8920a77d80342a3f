import pytest

from farelens.functions.durations import is_iso_duration, iso_duration_seconds

CASES = [
    ("PT2H29M", 8940), ("PT45M", 2700), ("PT90M", 5400), ("pt1h", 3600),
    ("P1DT3H", 97200), ("P1D", 86400), ("P0DT5M", 300),
    ("PT1.9S", 1), ("PT1,5S", 1), ("PT-0.5S", -1), ("PT1.S", 1),
    ("-PT6H3M", -21780), ("PT-6H3M", -21420), ("-PT-6H+3M", 21420),
    ("-PT1.5S", -2), ("-PT-1.5S", 1),
    ("P", None), ("PT", None), ("P1DT", None), ("P1W", None), ("P1M", None), ("P1Y", None),
    (" PT1H", None), ("PT1H ", None), ("PT1H\n", None), ("", None), (None, None), ("PTH", None),
    ("1H", None), ("PT1.1234567891S", 1), ("PT000000000000001H", 3600), ("PT0000000000000000000000000090S", 90),
    ("P9999999999999999999D", None), ("P106751991167301D", None), ("P106751991167300D", 9223372036854720000),
    ("PT9223372036854775807S", 9223372036854775807), ("PT9223372036854775808S", None), ("PT9223372036854775807S1M", None),
]


def test_iso_duration_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(iso_duration_seconds("t")).collect()]
    assert got == [e for _, e in CASES]
    valid = [r[0] for r in df.select(is_iso_duration("t")).collect()]
    assert valid == [None if t is None else e is not None for t, e in CASES]


@pytest.mark.parametrize("text,minutes", [("PT2H29M", 149), ("P1DT3H", 1620), ("-PT6H3M", -363)])
def test_duration_minutes_truncate(spark, text, minutes):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(text,)], "t string")
    secs = iso_duration_seconds("t")
    assert df.select((secs / 60).cast("bigint")).first()[0] == minutes
    assert df.select(secs.alias("s")).where(F.col("s").isNotNull()).count() == 1
