"""Hand-made inputs for the decisions the analyses make on awkward data."""

import math

from pyspark.sql import functions as F

from farelens.operators import cleaning, engagement, fares, joins, measures, profiling
from farelens.schemas import POSTS, PROFILES, RAW


def raw_rows(spark, rows):
    """Itinerary rows from partial dicts; every other column is NULL."""
    names = RAW.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW)


def test_share_counts_null_flags_in_denominator(spark):
    df = raw_rows(spark, [{"isBasicEconomy": True}, {"isBasicEconomy": False}, {}, {}])
    assert fares.share(df, "isBasicEconomy", "p").first()[0] == 25.0
    assert fares.share(df.limit(0), "isBasicEconomy", "p").first()[0] is None


def test_duration_by_airline_truncates(spark):
    df = raw_rows(spark, [{"segmentsAirlineName": "Kestrel", "travelDuration": "PT1S"},
                          {"segmentsAirlineName": "Kestrel", "travelDuration": "PT2S"}])
    assert fares.duration_by_airline(df).collect()[0].avg_travelDuration == 1


def test_distance_counts_trip_once_per_segment(spark):
    df = raw_rows(spark, [{"segmentsAirlineName": "Kestrel||Kestrel", "travelDuration": "PT3H",
                           "totalTravelDistance": 500}])
    assert fares.distance_by_airline(df).first().total_travelDistance == 1000


def test_iso_week_of_new_year(spark):
    df = raw_rows(spark, [{"flightDate": "2022-01-01", "legId": "L"}])
    row = fares.weekly_fares(df).first()
    assert (row.week, row.count_legId) == (52, 1)


def test_likes_buckets(spark):
    posts = spark.createDataFrame([(1, 9), (2, 10), (3, None)], "sid long, numbr_likes int").withColumn(
        "number_comments", F.lit(1))
    got = {r.likes_buckets: r.avg_likes for r in engagement.engagement_by_likes_bucket(posts).collect()}
    assert got == {"<10": 9.0, ">10": 10.0}


def test_histogram_last_bin_closed_and_empty_bins_kept(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "v double")
    rows = profiling.histogram(df, "v").orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1] * 9 + [2]
    assert (rows[0].lower, rows[-1].upper) == (0.0, 10.0)
    sparse = spark.createDataFrame([(0.0,), (10.0,), (float("nan"),), (None,)], "v double")
    assert [r["count"] for r in profiling.histogram(sparse, "v").orderBy("bin").collect()] == [1] + [0] * 8 + [1]


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in profiling.histogram(const, "v").collect()] == [(0, 3.0, 3.0, 2)]
    assert profiling.histogram(const.limit(0), "v").count() == 0


def test_correlations_pairwise_and_zero_filled(spark):
    posts = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (None, 9)], "numbr_likes int, number_comments int")
    row = engagement.engagement_correlation(posts).first()
    assert math.isclose(row.corr_pairwise, 1.0)
    assert math.isclose(row.corr_zero_filled, -0.302636, abs_tol=1e-6)
    const = spark.createDataFrame([(1, 5), (2, 5)], "numbr_likes int, number_comments int")
    assert engagement.engagement_correlation(const).first().corr_pairwise is None


def test_rolling_mean_counts_rows_not_days(spark):
    import datetime
    days = [datetime.date(2026, 1, 1) + datetime.timedelta(days=d) for d in (0, 1, 5, 6, 7, 20, 21, 30)]
    daily = spark.createDataFrame([(d, float(i + 1)) for i, d in enumerate(days)], "flightDate date, avg_totalFare double")
    got = [r.r for r in measures.rolling_mean(daily, "flightDate", "avg_totalFare", "r").orderBy("flightDate").collect()]
    assert got == [2.5, 3.0, 3.5, 4.0, 5.0, 5.5, 6.0, 6.5]


def test_top_sequence_tie_goes_to_smallest(spark):
    df = raw_rows(spark, [{"segmentsCabinCode": "coach"}, {"segmentsCabinCode": "business"}])
    row = fares.top_cabin_sequence(df).first()
    assert (row.segmentsCabinCodeArray, row["count"]) == (["business"], 1)
    nulls = raw_rows(spark, [{}, {}, {"segmentsEquipmentDescription": "Jet"}])
    assert fares.top_equipment_sequence(nulls).first().segmentsEquipmentDescriptionArray is None


def test_drop_incomplete_keeps_empty_text(spark):
    df = spark.createDataFrame([("a", float("nan")), (None, 1.0), ("", 2.0)], "s string, x double")
    assert [tuple(r) for r in cleaning.drop_incomplete(df).collect()] == [("", 2.0)]
    assert cleaning.drop_incomplete_text(df).count() == 0


def test_fare_basis_split_and_first_stop(spark):
    from farelens.operators.itineraries import normalize_itineraries
    df = raw_rows(spark, [{"fareBasisCode": "Y", "segmentsArrivalAirportCode": "H1||B",
                           "segmentsDepartureAirportCode": "A||H1"}])
    row = normalize_itineraries(df).first()
    assert (row.FareClass, row.FareBasis, row.DepartureAirportCode, row.ArrivalAirportCode) == ("Y", "", "A", "H1")


def test_merge_drops_null_keys_and_multiplies_repeats(spark):
    posts = spark.createDataFrame([(i, k) for i, k in [(1, 1), (2, 2), (3, None)]], "sid long, profile_id long")
    posts = posts.select(*[F.col(f.name) if f.name in ("sid", "profile_id") else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in POSTS.fields])
    profiles = spark.createDataFrame([(10, 1), (11, 1), (12, None)], "sid long, profile_id long")
    profiles = profiles.select(*[F.col(f.name) if f.name in ("sid", "profile_id") else F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in PROFILES.fields])
    merged = joins.merge_drop_clashes(posts, profiles)
    assert merged.count() == 2 and len(merged.columns) == 14
    assert len(joins.merge_prefix_clashes(posts, profiles).columns) == 19


def test_salted_join_equals_plain_join(spark):
    left = spark.range(0, 2000).select((F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50)).alias("k"),
                                       F.col("id").alias("v"))
    right = spark.createDataFrame([(7, "hot-a"), (7, "hot-b"), (1, "x"), (None, "n")], "k long, w string")
    hot = joins.hot_keys(left, "k", 0.2)
    assert [r.k for r in hot.collect()] == [7]
    salted = joins.salted_join(left, right, "k", ["v"], 0.2, salts=8)
    plain = left.join(right, "k")
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_top_posts_nulls_last(spark):
    posts = spark.createDataFrame([("a", None, 1), ("b", 5, None), ("c", 5, 2)], "post_id string, numbr_likes int, number_comments int")
    assert [r.post_id for r in engagement.top_posts(posts, 3).collect()] == ["c", "b", "a"]
