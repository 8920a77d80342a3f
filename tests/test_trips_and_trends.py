"""Hand-made inputs with expected rows for segments flown, fare trends, the audit and engagement rates."""

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest

from farelens.operators import audit, engagement, fare_trends, joins, segments_flown
from farelens.plans import engagement_jobs, flows, itinerary_jobs
from farelens.schemas import POSTS, PROFILES, RAW, SchemaMismatch
from farelens.sources import files


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_segments_follow_the_longest_list(spark):
    raw = table(spark, RAW, [{"legId": "a", "segmentsAirlineCode": "K||", "segmentsDistance": "100||None||7"}, {"legId": "b"}])
    got = [(r.legId, r.segment, r.airlineCode, r.distance, r.cabinCode) for r in segments_flown.flight_segments(raw).collect()]
    assert got == [("a", 1, "K", 100, None), ("a", 2, "", None, None), ("a", 3, None, 7, None)]


def test_layovers_need_both_times(spark):
    raw = table(spark, RAW, [
        {"segmentsDepartureTimeEpochSeconds": "0||150||400", "segmentsArrivalTimeEpochSeconds": "100||300||500", "segmentsArrivalAirportCode": "H||G||B"},
        {"segmentsDepartureTimeEpochSeconds": "0||90", "segmentsArrivalTimeEpochSeconds": "100||200", "segmentsArrivalAirportCode": "H||B"},
        {"segmentsDepartureTimeEpochSeconds": "0||x", "segmentsArrivalTimeEpochSeconds": "100||200", "segmentsArrivalAirportCode": "H||B"},
        {"segmentsDepartureTimeEpochSeconds": "0||105", "segmentsArrivalTimeEpochSeconds": "100||200"},
        {"segmentsDepartureTimeEpochSeconds": "0", "segmentsArrivalTimeEpochSeconds": "100", "segmentsArrivalAirportCode": "B"}])
    got = {tuple(r) for r in segments_flown.layovers_by_airport(raw).collect()}
    assert got == {("H", 2, 20.0, -10, 50), ("G", 1, 100.0, 100, 100), (None, 1, 5.0, 5, 5)}


def test_fare_history_compares_with_the_search_before(spark):
    fares = [("2026-03-01", 9.0), ("2026-03-01", 5.0), ("2026-03-09", 8.0), ("2026/03/10", 1.0), ("2026-03-11", float("nan"))]
    raw = table(spark, RAW, [{"legId": "a", "searchDate": d, "totalFare": f} for d, f in fares])
    got = sorted(tuple(r) for r in fare_trends.fare_history(raw).collect())
    assert got == [("a", date(2026, 3, 1), 5.0, None, None, None), ("a", date(2026, 3, 9), 8.0, date(2026, 3, 1), 5.0, 3.0)]


def test_booking_curve_is_relative_to_the_leg(spark):
    raw = table(spark, RAW, [{"legId": "a", "elapsedDays": 10, "totalFare": 100.0}, {"legId": "a", "elapsedDays": 1, "totalFare": 300.0},
                             {"legId": "a", "elapsedDays": 1, "totalFare": 0.0}, {"legId": "a", "totalFare": 5.0}])
    assert {tuple(r) for r in fare_trends.booking_curve(raw).collect()} == {(10, 1, 0.5), (1, 1, 1.5)}


def test_converted_fares_round_the_written_number(spark):
    values = [10.1, -10.1, None, float("inf"), 1e15, 0.0]
    raw = table(spark, RAW, [{"legId": str(i), "baseFare": x, "totalFare": 2.0} for i, x in enumerate(values)])
    rows = fare_trends.convert_fares(raw, Decimal("0.85")).orderBy("legId").collect()
    assert [r.baseFare for r in rows] == [8.59, -8.59, None, float("inf"), 8.5e14, 0.0]
    assert rows[0].totalFare == 1.7 and rows[0].asDict().keys() == {f.name for f in RAW.fields}


def test_predictions_beat_the_overall_mean(spark, sf_dir):
    rows = itinerary_jobs.predict_fares(spark, sf_dir).collect()
    raw = spark.read.parquet(os.path.join(sf_dir, "itineraries.parquet"))
    latest = max(r.searchDate[:7] for r in rows)
    mean = raw.where(f"searchDate like '____-__-__' and searchDate < '{latest}' and not isnan(totalFare)").agg({"totalFare": "avg"}).first()[0]
    error = sum(abs(r.predicted_totalFare - r.totalFare) for r in rows)
    assert rows and error <= 0.75 * sum(abs(mean - r.totalFare) for r in rows)
    one_month = table(spark, RAW, [{"searchDate": "2026-03-01", "totalFare": 1.0}])
    assert fare_trends.predict_fares(one_month).count() == 0


def test_audit_sets_contradictions_aside(spark):
    good = {"legId": "good", "elapsedDays": 2, "searchDate": "2026-03-01", "flightDate": "2026-03-03", "isNonStop": False,
            "startingAirport": "A", "destinationAirport": "B", "segmentsDepartureAirportCode": "A||H", "segmentsArrivalAirportCode": "H||B",
            "totalTravelDistance": 30, "segmentsDistance": "10||20", "travelDuration": "PT5M",
            "segmentsDepartureTimeEpochSeconds": "0||200", "segmentsArrivalTimeEpochSeconds": "100||300"}
    raw = table(spark, RAW, [good, {**good, "legId": "bad", "isNonStop": True, "startingAirport": "a"}, {"legId": "unknown"}])
    out = os.path.join(tempfile.mkdtemp(prefix="farelens-test-"), "audit")
    counts = {r.rule: (r.checked, r.violated) for r in audit.audit_itineraries(raw, out).collect()}
    assert counts == {"elapsed_days": (2, 0), "non_stop": (2, 1), "origin": (2, 1), "destination": (2, 0), "distance": (2, 0), "duration": (2, 0)}
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.legId, r.broken_rules) for r in aside] == [("bad", ["non_stop", "origin"])]
    assert {r.legId for r in spark.read.parquet(f"{out}/accepted").collect()} == {"good", "unknown"}


def test_engagement_rate_takes_latest_records(spark):
    posts = table(spark, POSTS, [{"sid": 1, "post_id": "p", "profile_id": 7, "numbr_likes": 900, "number_comments": 1},
                                 {"sid": 2, "post_id": "p", "profile_id": 7, "numbr_likes": 10, "number_comments": 2},
                                 {"sid": 3, "post_id": "q", "profile_id": 7, "numbr_likes": 20}, {"sid": 4, "post_id": "r", "profile_id": 8}])
    profiles = table(spark, PROFILES, [{"sid": 1, "profile_id": 7, "profile_name": "old", "followers": 1},
                                       {"sid": 2, "profile_id": 7, "profile_name": "new", "followers": 100}, {"sid": 3, "profile_name": "none"}])
    assert [tuple(r) for r in engagement.engagement_rate(posts, profiles).collect()] == [(7, "new", 100, 2, 15.0, 2.0, 17.0)]


def test_hashtags_ignore_case_and_repeats(spark):
    # Made-up captions.
    posts = table(spark, POSTS, [{"sid": 1, "description": "Sun#Art, #art #CAFÉ! # 5", "numbr_likes": 4}, {"sid": 2, "description": "#art"}, {"sid": 3}])
    assert {tuple(r) for r in engagement.hashtag_engagement(posts).collect()} == {("art", 2, 4.0, None), ("café", 1, 4.0, None)}


def test_salted_merge_equals_plain_merge(spark, sf_dir):
    posts, profiles = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("hot_posts", "profiles"))
    salted = engagement_jobs.salted_merge_posts_profiles(spark, sf_dir)
    plain = joins.merge_drop_clashes(posts, profiles)
    assert salted.columns == plain.columns and salted.count() == plain.count()
    assert salted.exceptAll(plain).isEmpty()


def test_itinerary_files_keep_their_text(spark):
    work = tempfile.mkdtemp(prefix="farelens-test-")
    row = {"legId": "0012", "searchDate": "2026-03-05T10:00:00", "segmentsAirlineCode": "007", "segmentsEquipmentDescription": "two\nlines",
           "segmentsDepartureTimeRaw": "2026-05-04T07:15:00.000-05:00", "baseFare": 1.5}
    files.write_csv_parallel(table(spark, RAW, [row]), f"{work}/raw")
    segmented = flows.segment_itinerary_files(spark, f"{work}/raw", f"{work}/segmented", multi_line=True).collect()
    assert [(r.legId, r.searchDate, r.segmentsAirlineCodeArray, r.segmentsDepartureTimeRawArray, r.baseFare) for r in segmented] == [
        ("0012", row["searchDate"], ["007"], [row["segmentsDepartureTimeRaw"]], 1.5)]
    normalized = flows.normalize_itinerary_files(spark, f"{work}/raw", f"{work}/normalized", multi_line=True).collect()
    assert [(r.legId, r.searchDate, r.segmentsEquipmentDescription) for r in normalized] == [("0012", "2026-03-05", "two\nlines")]


def test_itinerary_files_reject_words_for_numbers(spark):
    work = tempfile.mkdtemp(prefix="farelens-test-")
    words = table(spark, RAW, [{"legId": "a"}]).selectExpr(*["'three days' elapsedDays" if n == "elapsedDays" else n for n in RAW.fieldNames()])
    files.write_csv_parallel(words, f"{work}/raw")
    assert set(files.read_csv_strings(spark, f"{work}/raw").dtypes) == {(n, "string") for n in RAW.fieldNames()}
    with pytest.raises(SchemaMismatch, match="elapsedDays"):
        flows.read_itinerary_csv(spark, f"{work}/raw")
