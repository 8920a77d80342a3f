"""Report flows: run a family of analyses and write every section as a Parquet table.

A report writes each section under one output folder and returns a small index DataFrame
(section, rows, path). Sections are independent Spark jobs over Parquet, so each reads only
the columns it needs. Scalar measures that share an input are computed in one pass.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import add_calendar_parts
from farelens.functions.stats import flag_share, guarded_corr
from farelens.operators import cleaning, engagement, fares, itineraries, profiling
from farelens.operators.measures import grouped, row_counts
from farelens.plans import flows
from farelens.session import new_work_dir
from farelens.sources import files
from farelens.sources.tables import load_itineraries, load_posts, load_profiles

Section = tuple[str, Callable[[], DataFrame]]


def write_sections(spark: SparkSession, out_dir: str, sections: Sequence[Section]) -> DataFrame:
    """Write every section to ``out_dir/<name>`` and return (section, rows, path) per section."""
    index = []
    for name, build in sections:
        path = os.path.join(out_dir, name)
        files.write_table(build(), path)
        index.append((name, files.read_table(spark, path).count(), path))
    return spark.createDataFrame(index, "section string, rows bigint, path string")


def itinerary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment the itineraries, then describe, group and profile them; one table per section."""
    out_dir = out_dir or new_work_dir(spark, "itinerary-report")
    raw = load_itineraries(spark, data_dir)
    sections: list[Section] = [
        ("segmented", lambda: itineraries.segment_itineraries(raw)),
        ("flag_summary", lambda: fares.flag_summary(raw)),
        ("describe", lambda: profiling.describe_numeric(
            raw, ["baseFare", "totalFare", "elapsedDays", "seatsRemaining", "totalTravelDistance"])),
        ("fares_by_cabin_sequence", lambda: fares.fares_by_cabin_sequence(raw)),
        ("duration_by_airline", lambda: fares.duration_by_airline(raw)),
        ("duration_by_airline_sequence", lambda: fares.duration_by_airline_sequence(raw)),
        ("base_fare_by_code_sequence", lambda: fares.base_fare_by_code_sequence(raw)),
        ("flights_by_airline_sequence", lambda: fares.flights_by_airline_sequence(raw)),
        ("seats_by_code_sequence", lambda: fares.seats_by_code_sequence(raw)),
        ("distance_by_airline", lambda: fares.distance_by_airline(raw)),
        ("fare_by_origin", lambda: fares.fare_by_origin(raw)),
        ("fare_by_destination", lambda: fares.fare_by_destination(raw)),
        ("elapsed_days_by_code_sequence", lambda: fares.elapsed_days_by_code_sequence(raw)),
        ("flights_by_origin", lambda: fares.flights_by_origin(raw)),
        ("flights_by_destination", lambda: fares.flights_by_destination(raw)),
        ("top_cabin_sequence", lambda: fares.top_cabin_sequence(raw)),
        ("top_equipment_sequence", lambda: fares.top_equipment_sequence(raw)),
        ("top_airline", lambda: fares.top_airline(raw)),
        ("base_fare_range", lambda: fares.base_fare_range(raw)),
        ("flights_by_code_sequence", lambda: fares.flights_by_code_sequence(raw)),
        ("rolling_daily_fare", lambda: fares.rolling_daily_fare(raw)),
        ("base_fare_by_search_year_month", lambda: fares.base_fare_by_search_year_month(raw)),
        ("base_fare_by_search_month", lambda: fares.base_fare_by_search_month(raw)),
        ("month_coverage", lambda: profiling.month_coverage(raw, "searchDate")),
        ("null_profile", lambda: profiling.null_profile(itineraries.segment_itineraries(raw))),
    ]
    return write_sections(spark, out_dir, sections)


def flight_details_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize the itineraries to CSV, read that table back and report on it.

    The normalized table is handed over as CSV exactly as a downstream team would receive
    it, so empty text reads back as NULL. The reports run over the uncleaned table, except
    the cleaning section and the correlation, which use complete rows.
    """
    out_dir = out_dir or new_work_dir(spark, "flight-details-report")
    norm_path = os.path.join(out_dir, "normalized_csv")
    files.write_csv_parallel(itineraries.normalize_itineraries(load_itineraries(spark, data_dir)),
                             norm_path, overwrite=False)
    # Every section would parse the whole CSV again; Parquet gives each only its columns.
    typed_path = os.path.join(out_dir, "normalized")
    files.write_table(flows.read_normalized_csv(spark, norm_path), typed_path)
    norm = files.read_table(spark, typed_path)
    dated = add_calendar_parts(norm, "flightDate")
    sections: list[Section] = [
        ("clean_normalized", lambda: itineraries.clean_normalized_itineraries(norm)),
        ("fare_correlation", lambda: fares.fare_correlation(itineraries.complete_normalized(norm))),
        ("describe", lambda: profiling.describe_numeric(
            norm, ["baseFare", "totalFare", "seatsRemaining", "totalTravelDistance", "travelDurationSeconds"])),
        ("distinct_origins", lambda: profiling.distinct_values(norm, "startingAirport")),
        ("weekly_fares", lambda: grouped(dated, ["week"], avg_baseFare=F.avg("baseFare"), count_legId=F.count("legId"))),
        ("distance_by_cabin", lambda: grouped(norm, ["segmentsCabinCode"],
                                              avg_totalTravelDistance=F.avg("totalTravelDistance"))),
        ("flights_by_first_airline", lambda: row_counts(norm, ["AirlineName"])),
        ("flights_by_route", lambda: row_counts(norm, ["startingAirport", "destinationAirport"])),
        ("flights_by_month", lambda: row_counts(dated, ["month"])),
        ("flights_by_weekday", lambda: row_counts(dated, [F.col("day_of_week").alias("dayOfWeek")])),
        ("fare_by_first_airline", lambda: grouped(norm, ["AirlineName"], avg_totalFare=F.avg("totalFare"))),
        ("flights_by_duration", lambda: row_counts(
            norm, [F.try_multiply(F.col("travelDurationSeconds"), F.lit(60).cast("bigint"))
                   .alias("travelDurationSeconds")])),
        ("flights_by_refundable", lambda: row_counts(norm, ["isRefundable"])),
        ("avg_seats", lambda: norm.agg(F.round(F.avg("seatsRemaining"), 2).alias("avgSeatsRemaining"))),
        ("flights_by_equipment", lambda: row_counts(norm, ["segmentsEquipmentDescription"])),
        ("nonstop_share", lambda: norm.agg(flag_share("isNonStop").alias("non_stop_flights_percentage"))),
        ("duration_by_first_airline", lambda: grouped(
            norm, ["AirlineName"], avg_travelDurationSeconds=F.avg("travelDurationSeconds"))),
        ("duration_fare_correlation", lambda: itineraries.complete_normalized(norm).agg(
            guarded_corr("travelDurationSeconds", "baseFare").alias("corr"))),
    ]
    return write_sections(spark, out_dir, sections)


def engagement_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summaries, NULL counts, means per like bucket, profile and day, correlation, top profiles and posts, captions."""
    out_dir = out_dir or new_work_dir(spark, "engagement-report")
    posts = load_posts(spark, data_dir)
    measures = ["numbr_likes", "number_comments"]
    sections: list[Section] = [
        ("describe", lambda: profiling.describe_numeric(posts, measures)),
        ("summary_quartiles", lambda: profiling.summary_quartiles(posts, measures)),
        ("null_counts", lambda: profiling.null_counts(posts)),
        ("likes_buckets", lambda: engagement.engagement_by_likes_bucket(posts)),
        ("profile_means", lambda: engagement.engagement_by_profile(posts, load_profiles(spark, data_dir))),
        ("correlation", lambda: engagement.engagement_correlation(posts)),
        ("top_profiles", lambda: engagement.top_profiles(posts)),
        ("top_posts", lambda: engagement.top_posts(posts)),
        ("likes_comments_frequency", lambda: engagement.likes_comments_frequency(posts)),
        ("daily_means", lambda: engagement.engagement_by_date(posts)),
        ("complete_posts", lambda: cleaning.drop_incomplete(posts)),
        ("captions", lambda: cleaning.post_descriptions(posts)),
    ]
    return write_sections(spark, out_dir, sections)

