"""Itinerary analyses: fares, airlines, airports, routes, calendar trends and whole-table measures.

Every function takes raw itineraries (the 27-column table) or, where named, the complete or
normalized variant, and returns a lazy DataFrame. Grouped results are unordered unless the
function is a top-k. Means skip NULL inputs and propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import parse_date, weekday_name
from farelens.functions.durations import is_iso_duration
from farelens.functions.segments import first_segment, segment_sum, split_segments
from farelens.functions.stats import flag_share, guarded_corr, sample_stddev
from farelens.operators.cleaning import drop_duplicate_rows
from farelens.operators.itineraries import (
    complete_itineraries,
    timed_airline_segments,
    with_trip_seconds,
)
from farelens.operators.measures import grouped, most_frequent, rolling_mean, row_counts, sorted_head
from farelens.operators.profiling import DEFAULT_ACCURACY, histogram


def _empty_as_null(c: Column) -> Column:
    """Empty text as NULL, as it reads back from a CSV hand-over."""
    return F.nullif(c, F.lit(""))


def first_airline(raw: DataFrame) -> Column:
    """First element of the airline-name list; an empty first element counts as NULL."""
    return _empty_as_null(first_segment("segmentsAirlineName"))


# Whole-table measures -----------------------------------------------------------------------

def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("count"))


def flag_count(raw: DataFrame, flag: str) -> DataFrame:
    """Rows whose ``flag`` is true; NULL and false do not count."""
    return raw.agg(F.count_if(F.col(flag)).alias("count"))


def share(raw: DataFrame, flag: str, name: str) -> DataFrame:
    """Percentage of rows whose ``flag`` is true; NULL flags count in the denominator."""
    return raw.agg(flag_share(flag).alias(name))


def flag_summary(raw: DataFrame) -> DataFrame:
    """All flag counts and shares in one pass over the table."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("isNonStop")).alias("nonstop_count"),
        F.count_if(F.col("isRefundable")).alias("refundable_count"),
        flag_share("isBasicEconomy").alias("basic_economy_percentage"),
        flag_share("isRefundable").alias("refundable_flights_percentage"),
        flag_share("isNonStop").alias("non_stop_flights_percentage"),
    )


def base_fare_range(raw: DataFrame) -> DataFrame:
    return raw.agg(F.max("baseFare").alias("max_baseFare"), F.min("baseFare").alias("min_baseFare"))


def avg_seats(raw: DataFrame) -> DataFrame:
    """Mean seats remaining rounded half away from zero to two decimals."""
    return raw.agg(F.round(F.avg("seatsRemaining"), 2).alias("avgSeatsRemaining"))


# By segment sequence (array keys) -----------------------------------------------------------

def _by_sequence(raw: DataFrame, source: str, key: str, **measures: Column) -> DataFrame:
    return grouped(raw, [split_segments(source).alias(key)], **measures)


def fares_by_cabin_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsCabinCode", "segmentsCabinCodeArray",
                        avg_baseFare=F.avg("baseFare"), avg_totalFare=F.avg("totalFare"))


def base_fare_by_code_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsAirlineCode", "segmentsAirlineCodeArray",
                        avg_baseFare=F.avg("baseFare"))


def seats_by_code_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsAirlineCode", "segmentsAirlineCodeArray",
                        avg_seatsRemaining=F.avg("seatsRemaining"))


def elapsed_days_by_code_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsAirlineCode", "segmentsAirlineCodeArray",
                        avg_elapsedDays=F.avg("elapsedDays"))


def flights_by_code_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsAirlineCode", "segmentsAirlineCodeArray",
                        total_flights=F.count(F.lit(1)))


def flights_by_airline_sequence(raw: DataFrame) -> DataFrame:
    return _by_sequence(raw, "segmentsAirlineName", "segmentsAirlineNameArray",
                        total_flights=F.count(F.lit(1)))


def _timed_sequences(raw: DataFrame) -> DataFrame:
    timed = with_trip_seconds(raw.where(F.col("segmentsAirlineName").isNotNull() & is_iso_duration("travelDuration")))
    return timed.select(split_segments("segmentsAirlineName").alias("segmentsAirlineNameArray"),
                        "travelDurationSeconds")


def duration_by_airline_sequence(raw: DataFrame) -> DataFrame:
    """Mean trip seconds per airline-name sequence, over trips with known seconds."""
    return grouped(_timed_sequences(raw), ["segmentsAirlineNameArray"],
                   avg_travelDuration=F.avg("travelDurationSeconds"))


def slowest_airline_sequences(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` airline-name sequences with the longest mean trip; ties to the smaller array."""
    return sorted_head(duration_by_airline_sequence(raw),
                       [F.desc("avg_travelDuration"), F.asc("segmentsAirlineNameArray")], n)


def top_cabin_sequence(raw: DataFrame) -> DataFrame:
    seq = raw.select(split_segments("segmentsCabinCode").alias("segmentsCabinCodeArray"))
    return most_frequent(seq, "segmentsCabinCodeArray")


def top_equipment_sequence(raw: DataFrame) -> DataFrame:
    seq = raw.select(split_segments("segmentsEquipmentDescription").alias("segmentsEquipmentDescriptionArray"))
    return most_frequent(seq, "segmentsEquipmentDescriptionArray")


# By exploded airline ------------------------------------------------------------------------

def duration_by_airline(raw: DataFrame) -> DataFrame:
    """Mean whole-trip seconds per airline over its segments, truncated toward zero."""
    return grouped(timed_airline_segments(raw), ["airlineName"],
                   avg_travelDuration=F.avg("travelDurationSeconds").cast("bigint"))


def distance_by_airline(raw: DataFrame) -> DataFrame:
    """Sum of whole-trip miles per airline, once per segment the airline flies."""
    return grouped(timed_airline_segments(raw, keep=("totalTravelDistance",)), ["airlineName"],
                   total_travelDistance=F.sum(F.col("totalTravelDistance").cast("bigint")))


def fares_by_airline(raw: DataFrame) -> DataFrame:
    """Mean fares per airline, each segment the airline flies weighing once."""
    return grouped(timed_airline_segments(raw, keep=("baseFare", "totalFare")), ["airlineName"],
                   avg_baseFare=F.avg("baseFare"), avg_totalFare=F.avg("totalFare"))


def top_airline(raw: DataFrame) -> DataFrame:
    """The airline with the most segments among trips of known duration; ties to the smallest name."""
    return most_frequent(timed_airline_segments(raw).select("airlineName"), "airlineName")


# By airport and route -----------------------------------------------------------------------

def fare_by_origin(raw: DataFrame) -> DataFrame:
    return grouped(raw, ["startingAirport"], avg_totalFare=F.avg("totalFare"))


def fare_by_destination(raw: DataFrame) -> DataFrame:
    return grouped(raw, ["destinationAirport"], avg_totalFare=F.avg("totalFare"))


def flights_by_origin(raw: DataFrame) -> DataFrame:
    return row_counts(raw, ["startingAirport"], "total_flights")


def flights_by_destination(raw: DataFrame) -> DataFrame:
    return row_counts(raw, ["destinationAirport"], "total_flights")


def flights_by_route(raw: DataFrame) -> DataFrame:
    return row_counts(raw, ["startingAirport", "destinationAirport"])


def fares_by_route(raw: DataFrame) -> DataFrame:
    return grouped(raw, ["startingAirport", "destinationAirport"], avg_baseFare=F.avg("baseFare"), avg_totalFare=F.avg("totalFare"))


# By calendar --------------------------------------------------------------------------------

def fare_by_flight_date(raw: DataFrame) -> DataFrame:
    return grouped(raw, [parse_date("flightDate", raw).alias("flightDate")],
                   avg_totalFare=F.avg("totalFare"))


def rolling_daily_fare(raw: DataFrame) -> DataFrame:
    """Daily mean total fare with a centred seven-row mean of the daily means."""
    return rolling_mean(fare_by_flight_date(raw), "flightDate", "avg_totalFare", "rolling_avg_totalFare")


def base_fare_by_search_year_month(raw: DataFrame) -> DataFrame:
    d = parse_date("searchDate", raw)
    return grouped(raw, [F.month(d).alias("month"), F.year(d).alias("year")],
                   avg_baseFare=F.avg("baseFare"))


def base_fare_by_search_month(raw: DataFrame) -> DataFrame:
    return grouped(raw, [F.month(parse_date("searchDate", raw)).alias("searchMonth")],
                   avg_baseFare=F.avg("baseFare"))


def distinct_search_months(raw: DataFrame) -> DataFrame:
    return raw.select(F.month(parse_date("searchDate", raw)).alias("searchMonth")).distinct()


def weekly_fares(raw: DataFrame) -> DataFrame:
    """Mean base fare and non-NULL leg count per ISO week of the flight date, years pooled."""
    return grouped(raw, [F.weekofyear(parse_date("flightDate", raw)).alias("week")],
                   avg_baseFare=F.avg("baseFare"), count_legId=F.count("legId"))


def flights_by_month(raw: DataFrame) -> DataFrame:
    return row_counts(raw, [F.month(parse_date("flightDate", raw)).alias("month")])


def flights_by_weekday(raw: DataFrame) -> DataFrame:
    return row_counts(raw, [weekday_name(parse_date("flightDate", raw)).alias("dayOfWeek")])


# By first airline, unsplit list text, flag or duration --------------------------------------

def flights_by_first_airline(raw: DataFrame) -> DataFrame:
    return row_counts(raw, [first_airline(raw).alias("AirlineName")])


def fare_by_first_airline(raw: DataFrame) -> DataFrame:
    return grouped(raw, [first_airline(raw).alias("AirlineName")], avg_totalFare=F.avg("totalFare"))


def duration_by_first_airline(raw: DataFrame) -> DataFrame:
    return grouped(with_trip_seconds(raw), [first_airline(raw).alias("AirlineName")],
                   avg_travelDurationSeconds=F.avg("travelDurationSeconds"))


def distance_by_cabin(raw: DataFrame) -> DataFrame:
    """Mean trip miles per unsplit cabin list text; NULL and empty text are one group."""
    return grouped(raw, [_empty_as_null(F.col("segmentsCabinCode")).alias("segmentsCabinCode")],
                   avg_totalTravelDistance=F.avg("totalTravelDistance"))


def flights_by_equipment(raw: DataFrame) -> DataFrame:
    """Rows per unsplit aircraft list text; NULL and empty text are one group."""
    key = _empty_as_null(F.col("segmentsEquipmentDescription")).alias("segmentsEquipmentDescription")
    return row_counts(raw, [key])


def flights_by_duration(raw: DataFrame, factor: int = 60) -> DataFrame:
    """Rows per trip seconds multiplied by ``factor`` (NULL durations are one group)."""
    scaled = F.try_multiply(F.col("travelDurationSeconds"), F.lit(factor).cast("bigint"))
    return row_counts(with_trip_seconds(raw), [scaled.alias("travelDurationSeconds")])


def flights_by_refundable(raw: DataFrame) -> DataFrame:
    return row_counts(raw, ["isRefundable"])


# Over complete raw rows ---------------------------------------------------------------------

def leg_totals(raw: DataFrame) -> DataFrame:
    """Per leg: mean and sum of both fares and of trip seconds, over complete rows.

    A sum of seconds beyond 64 bits is NULL.
    """
    c = complete_itineraries(raw)
    return grouped(c, ["legId"],
                   meanBaseFare=F.avg("baseFare"), totalBaseFare=F.sum("baseFare"),
                   meanTotalFare=F.avg("totalFare"), totalTotalFare=F.sum("totalFare"),
                   meanTravelDuration=F.avg("travelDurationSeconds"),
                   totalTravelDuration=F.try_sum("travelDurationSeconds"))


def leg_medians(raw: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per leg: approximate medians (each one of the leg's own values) over complete rows.

    The percentile sketch has bounded size and merges across tasks, so a leg with very many
    rows never needs all its values in one place.
    """
    c = complete_itineraries(raw)
    return grouped(c, ["legId"],
                   medianBaseFare=F.percentile_approx("baseFare", 0.5, accuracy),
                   medianTotalFare=F.percentile_approx("totalFare", 0.5, accuracy),
                   medianTravelDuration=F.percentile_approx("travelDurationSeconds", 0.5, accuracy))


def flights_by_nonstop(raw: DataFrame) -> DataFrame:
    return row_counts(complete_itineraries(raw), ["isNonStop"])


def flights_by_airline_string(raw: DataFrame) -> DataFrame:
    return row_counts(complete_itineraries(raw), ["segmentsAirlineName"])


def base_fare_by_cabin_string(raw: DataFrame) -> DataFrame:
    return grouped(complete_itineraries(raw), ["segmentsCabinCode"], avg_baseFare=F.avg("baseFare"))


def segment_duration_by_airline_string(raw: DataFrame) -> DataFrame:
    """Mean summed segment seconds per unsplit airline list; a bad token voids that row."""
    c = complete_itineraries(raw)
    return grouped(c, ["segmentsAirlineName"],
                   avg_segmentsDurationInSeconds=F.avg(segment_sum("segmentsDurationInSeconds")))


def fare_spread_by_airline_string(raw: DataFrame) -> DataFrame:
    return grouped(complete_itineraries(raw), ["segmentsAirlineName"],
                   avg_totalFare=F.avg("totalFare"), stddev_totalFare=sample_stddev("totalFare"))


def fare_by_weekday(raw: DataFrame) -> DataFrame:
    c = complete_itineraries(raw)
    return grouped(c, [weekday_name(parse_date("flightDate", c)).alias("day_of_week")],
                   avg_totalFare=F.avg("totalFare"))


def busiest_dates(raw: DataFrame) -> DataFrame:
    return row_counts(complete_itineraries(raw), ["flightDate"])


def distance_fare_correlation(raw: DataFrame) -> DataFrame:
    return complete_itineraries(raw).agg(guarded_corr("totalTravelDistance", "totalFare").alias("corr"))


# Over complete normalized rows ---------------------------------------------------------------
# These take normalized rows that are already complete: ``normalize_complete(raw)`` for raw
# itineraries, or ``complete_normalized(norm)`` for a normalized table read from files. In
# effect they are single-segment trips, since multi-segment epoch text normalizes to NULL.

def clean_fares_by_origin(clean: DataFrame) -> DataFrame:
    return grouped(clean, ["startingAirport"], avgBaseFare=F.avg("baseFare"), avgTotalFare=F.avg("totalFare"))


def fare_correlation(clean: DataFrame) -> DataFrame:
    """Pearson correlation of base and total fare over distinct complete normalized rows."""
    return drop_duplicate_rows(clean).agg(guarded_corr("baseFare", "totalFare").alias("corr"))


def duration_fare_correlation(clean: DataFrame) -> DataFrame:
    return clean.agg(guarded_corr("travelDurationSeconds", "baseFare").alias("corr"))


def total_fare_histogram(clean: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(clean, "totalFare", bins)


def seats_histogram(clean: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(clean, "seatsRemaining", bins)
