"""Itinerary jobs: each loads the ``itineraries`` table of a data folder and runs one analysis.

Every job takes a session and the folder holding ``itineraries.parquet`` and returns a lazy
DataFrame; nothing runs until the caller acts on it. Parquet column pruning means each job
reads only the columns its analysis touches, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import (audit, cleaning, fare_periods, fare_trends, fares, itineraries, journeys, network, profiling,
                                segments_flown)
from farelens.session import new_work_dir
from farelens.sources.tables import load_itineraries

FARE_COLUMNS = ["baseFare", "totalFare", "elapsedDays", "seatsRemaining", "totalTravelDistance"]
"""Numeric itinerary columns summarized by ``describe_fares``."""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itinerary rows; repeats and rows with NULLs count."""
    raw = load_itineraries(spark, data_dir)
    return fares.row_count(raw)


def nonstop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itineraries flagged non-stop; NULL and false do not count."""
    raw = load_itineraries(spark, data_dir)
    return fares.flag_count(raw, "isNonStop")


def refundable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itineraries flagged refundable; NULL and false do not count."""
    raw = load_itineraries(spark, data_dir)
    return fares.flag_count(raw, "isRefundable")


def basic_economy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of itinerary rows that are basic economy fares."""
    raw = load_itineraries(spark, data_dir)
    return fares.share(raw, "isBasicEconomy", "basic_economy_percentage")


def refundable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of itinerary rows that are refundable."""
    raw = load_itineraries(spark, data_dir)
    return fares.share(raw, "isRefundable", "refundable_flights_percentage")


def nonstop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of itinerary rows that are non-stop."""
    raw = load_itineraries(spark, data_dir)
    return fares.share(raw, "isNonStop", "non_stop_flights_percentage")


def base_fare_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest base fare over all itineraries."""
    raw = load_itineraries(spark, data_dir)
    return fares.base_fare_range(raw)


def avg_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seats remaining, rounded half away from zero to two decimals."""
    raw = load_itineraries(spark, data_dir)
    return fares.avg_seats(raw)


def fares_by_cabin_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base and total fare per sequence of segment cabins."""
    raw = load_itineraries(spark, data_dir)
    return fares.fares_by_cabin_sequence(raw)


def duration_by_airline_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip seconds per sequence of segment airline names."""
    raw = load_itineraries(spark, data_dir)
    return fares.duration_by_airline_sequence(raw)


def slowest_airline_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five airline-name sequences with the longest mean trip."""
    raw = load_itineraries(spark, data_dir)
    return fares.slowest_airline_sequences(raw)


def base_fare_by_code_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per sequence of segment airline codes."""
    raw = load_itineraries(spark, data_dir)
    return fares.base_fare_by_code_sequence(raw)


def flights_by_airline_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per sequence of segment airline names."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_airline_sequence(raw)


def seats_by_code_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seats remaining per sequence of segment airline codes."""
    raw = load_itineraries(spark, data_dir)
    return fares.seats_by_code_sequence(raw)


def elapsed_days_by_code_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored elapsed days per sequence of segment airline codes."""
    raw = load_itineraries(spark, data_dir)
    return fares.elapsed_days_by_code_sequence(raw)


def flights_by_code_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per sequence of segment airline codes."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_code_sequence(raw)


def duration_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip seconds per airline over the segments it flies, truncated."""
    raw = load_itineraries(spark, data_dir)
    return fares.duration_by_airline(raw)


def distance_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trip miles per airline, once per segment it flies."""
    raw = load_itineraries(spark, data_dir)
    return fares.distance_by_airline(raw)


def fares_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base and total fare per airline over the segments it flies."""
    raw = load_itineraries(spark, data_dir)
    return fares.fares_by_airline(raw)


def top_cabin_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent sequence of segment cabins and its row count."""
    raw = load_itineraries(spark, data_dir)
    return fares.top_cabin_sequence(raw)


def top_equipment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent sequence of segment aircraft and its row count."""
    raw = load_itineraries(spark, data_dir)
    return fares.top_equipment_sequence(raw)


def top_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline flying the most segments among trips of known duration."""
    raw = load_itineraries(spark, data_dir)
    return fares.top_airline(raw)


def fare_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare per starting airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_by_origin(raw)


def fare_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare per destination airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_by_destination(raw)


def flights_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per starting airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_origin(raw)


def flights_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per destination airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_destination(raw)


def flights_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per directed pair of starting and destination airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_route(raw)


def fares_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base and total fare per directed pair of starting and destination airport."""
    raw = load_itineraries(spark, data_dir)
    return fares.fares_by_route(raw)


def fare_by_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean total fare by flight date."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_by_flight_date(raw)


def rolling_daily_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean total fare with a centred seven-row rolling mean of the daily means."""
    raw = load_itineraries(spark, data_dir)
    return fares.rolling_daily_fare(raw)


def base_fare_by_search_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per calendar month of the search date."""
    raw = load_itineraries(spark, data_dir)
    return fares.base_fare_by_search_year_month(raw)


def base_fare_by_search_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per month of the search date, years pooled."""
    raw = load_itineraries(spark, data_dir)
    return fares.base_fare_by_search_month(raw)


def distinct_search_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct months of the search date."""
    raw = load_itineraries(spark, data_dir)
    return fares.distinct_search_months(raw)


def weekly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare and number of legs per ISO week of the flight date."""
    raw = load_itineraries(spark, data_dir)
    return fares.weekly_fares(raw)


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per month of the flight date, years pooled."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_month(raw)


def flights_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per weekday name of the flight date."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_weekday(raw)


def flights_by_first_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per airline of the first segment."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_first_airline(raw)


def fare_by_first_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare per airline of the first segment."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_by_first_airline(raw)


def duration_by_first_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip seconds per airline of the first segment."""
    raw = load_itineraries(spark, data_dir)
    return fares.duration_by_first_airline(raw)


def distance_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip miles per unsplit cabin list text."""
    raw = load_itineraries(spark, data_dir)
    return fares.distance_by_cabin(raw)


def flights_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per unsplit aircraft list text."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_equipment(raw)


def flights_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each trip duration after scaling by 60."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_duration(raw)


def flights_by_refundable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per value of the refundable flag."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_refundable(raw)


def leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, mean and sum of fares and trip seconds over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.leg_totals(raw)


def leg_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, approximate medians of fares and trip seconds over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.leg_medians(raw)


def flights_by_nonstop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of complete rows per value of the non-stop flag."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_nonstop(raw)


def flights_by_airline_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of complete rows per unsplit airline-name list text."""
    raw = load_itineraries(spark, data_dir)
    return fares.flights_by_airline_string(raw)


def base_fare_by_cabin_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per unsplit cabin list text over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.base_fare_by_cabin_string(raw)


def segment_duration_by_airline_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time in the air per unsplit airline-name list text over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.segment_duration_by_airline_string(raw)


def fare_spread_by_airline_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of total fare per unsplit airline-name list text."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_spread_by_airline_string(raw)


def fare_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare per weekday name of the flight date over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_by_weekday(raw)


def busiest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of complete rows per flight date text."""
    raw = load_itineraries(spark, data_dir)
    return fares.busiest_dates(raw)


def distance_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of trip miles and total fare over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.distance_fare_correlation(raw)


def clean_fares_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base and total fare per starting airport over complete normalized rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.clean_fares_by_origin(itineraries.normalize_complete(raw))


def fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of base and total fare over distinct complete normalized rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.fare_correlation(itineraries.normalize_complete(raw))


def duration_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of trip seconds and base fare over complete normalized rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.duration_fare_correlation(itineraries.normalize_complete(raw))


def total_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of total fare over complete normalized rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.total_fare_histogram(itineraries.normalize_complete(raw))


def seats_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of seats remaining over complete normalized rows."""
    raw = load_itineraries(spark, data_dir)
    return fares.seats_histogram(itineraries.normalize_complete(raw))


def complete_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing value, plus the trip duration in seconds."""
    raw = load_itineraries(spark, data_dir)
    return itineraries.complete_itineraries(raw)


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with the duration text replaced by trip seconds and whole minutes."""
    raw = load_itineraries(spark, data_dir)
    return itineraries.duration_minutes(raw)


def dedupe_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct itinerary row."""
    raw = load_itineraries(spark, data_dir)
    return cleaning.drop_duplicate_rows(raw)


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct starting airports, NULL included."""
    raw = load_itineraries(spark, data_dir)
    return profiling.distinct_values(raw, "startingAirport")


def describe_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and extremes of the numeric columns, one row each."""
    raw = load_itineraries(spark, data_dir)
    return profiling.describe_numeric(raw, FARE_COLUMNS)


def describe_duration_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and lexical extremes of the duration text over complete rows."""
    raw = load_itineraries(spark, data_dir)
    return profiling.describe_text(itineraries.complete_itineraries(raw), ["travelDuration"])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of every column of the complete rows with trip seconds."""
    raw = load_itineraries(spark, data_dir)
    return profiling.distinct_counts(itineraries.complete_itineraries(raw))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every itinerary column, one row each."""
    raw = load_itineraries(spark, data_dir)
    return profiling.approx_distinct_counts(raw)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and percentage per column of the segmented table."""
    raw = load_itineraries(spark, data_dir)
    return profiling.null_profile(itineraries.segment_itineraries(raw))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether search dates cover all twelve calendar months, years pooled."""
    raw = load_itineraries(spark, data_dir)
    return profiling.month_coverage(raw, "searchDate")


def segmented_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmented table: per-segment lists as parallel typed arrays."""
    raw = load_itineraries(spark, data_dir)
    return itineraries.segment_itineraries(raw)


def normalized_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat 25-column normalized table."""
    raw = load_itineraries(spark, data_dir)
    return itineraries.normalize_itineraries(raw)


def clean_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete normalized rows with dates and numbers retyped."""
    raw = load_itineraries(spark, data_dir)
    return itineraries.clean_normalized_from_raw(raw)


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per segment flown."""
    return segments_flown.flight_segments(load_itineraries(spark, data_dir))


def layovers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits between flights per connecting airport."""
    return segments_flown.layovers_by_airport(load_itineraries(spark, data_dir))


def fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest fare per leg and search date, and its change since the one before."""
    return fare_trends.fare_history(load_itineraries(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares by days left before the flight, relative to each leg's mean."""
    return fare_trends.booking_curve(load_itineraries(spark, data_dir))


def convert_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries with both fares in another currency."""
    return fare_trends.convert_fares(load_itineraries(spark, data_dir))


def predict_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of the latest month of searches, predicted from earlier months."""
    return fare_trends.predict_fares(load_itineraries(spark, data_dir))


def audit_itineraries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per consistency rule; accepted and contradictory rows go to tables in ``out_dir``."""
    return audit.audit_itineraries(load_itineraries(spark, data_dir), out_dir or new_work_dir(spark, "audit"))


def planes_in_the_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and most planes at once in the air, per airline and UTC day."""
    return network.planes_in_the_air(load_itineraries(spark, data_dir))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of airports in the flight network."""
    return network.airport_rank(load_itineraries(spark, data_dir))


def cheapest_return_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest return trip per search date, route and outbound flight date."""
    return journeys.cheapest_return_trips(load_itineraries(spark, data_dir))


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest journey between any two airports per search date, changes between itineraries included."""
    return journeys.cheapest_connections(load_itineraries(spark, data_dir))


def fare_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady fares per route."""
    return fare_periods.fare_breaks(load_itineraries(spark, data_dir))
