"""Itinerary reshaping: raw '||' lists to arrays, to a flat table, and the cleaned variants.

Each function is one projection (plus a filter where stated) over its input, so it runs
inside a single whole-stage-codegen span with no shuffle, and row counts are preserved
except where a filter is documented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import epoch_day, format_epoch_utc, strip_time_suffix
from farelens.functions.durations import add_duration_seconds, is_iso_duration
from farelens.functions.segments import (
    first_segment,
    split_segment_ints,
    split_segment_longs,
    split_segments,
)
from farelens.operators.cleaning import drop_incomplete, drop_incomplete_text, retype_columns
from farelens.schemas import NORM, RAW, SEG, conform_schema

SCALAR_COLUMNS = [f.name for f in RAW.fields[:15]]

# Segmented column name -> (source text column, element kind).
_SEGMENTED = {
    "durationInSecondsIntArray": ("segmentsDurationInSeconds", "int"),
    "distanceIntArray": ("segmentsDistance", "int"),
    "segmentsCabinCodeArray": ("segmentsCabinCode", "string"),
    "segmentsEquipmentDescriptionArray": ("segmentsEquipmentDescription", "string"),
    "segmentsAirlineCodeArray": ("segmentsAirlineCode", "string"),
    "segmentsAirlineNameArray": ("segmentsAirlineName", "string"),
    "segmentsDepartureAirportCodeArray": ("segmentsDepartureAirportCode", "string"),
    "segmentsArrivalAirportCodeArray": ("segmentsArrivalAirportCode", "string"),
    "segmentsArrivalTimeRawArray": ("segmentsArrivalTimeRaw", "string"),
    "segmentsArrivalTimeEpochSecondsArray": ("segmentsArrivalTimeEpochSeconds", "bigint"),
    "segmentsDepartureTimeRawArray": ("segmentsDepartureTimeRaw", "string"),
    "segmentsDepartureTimeEpochSecondsArray": ("segmentsDepartureTimeEpochSeconds", "bigint"),
}

_SPLITTERS = {"int": split_segment_ints, "bigint": split_segment_longs, "string": split_segments}


def segment_itineraries(raw: DataFrame) -> DataFrame:
    """Raw itineraries to the segmented table: twelve per-segment texts become arrays.

    The fifteen scalar columns are copied; the twelve source texts are dropped. The input is
    first conformed to the raw schema, which rejects a missing or incompatible column.
    """
    raw = conform_schema(raw, RAW)
    arrays = [_SPLITTERS[kind](src).alias(name) for name, (src, kind) in _SEGMENTED.items()]
    return raw.select(*SCALAR_COLUMNS, *arrays)


def segmented_array(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with the one segmented array ``name`` appended, for analyses that need one."""
    src, kind = _SEGMENTED[name]
    return raw.withColumn(name, _SPLITTERS[kind](src))


def with_trip_seconds(df: DataFrame) -> DataFrame:
    """Append ``travelDurationSeconds``, the ISO-8601 ``travelDuration`` in whole seconds."""
    return add_duration_seconds(df, "travelDuration", "travelDurationSeconds")


def normalize_itineraries(raw: DataFrame) -> DataFrame:
    """Raw itineraries to the flat 25-column table.

    Dates keep their text before the first 'T'. Departure and arrival times are the whole
    epoch text read as one integer and shown ``yyyy-MM-dd HH:mm:ss`` in UTC, so a multi-segment
    text gives NULL. Airline name and both airports come from the first segment (the arrival
    airport is therefore the first stop). FareClass is the first character of the fare basis
    code and FareBasis the rest. Airline code, equipment and cabin stay unsplit.
    """
    raw = with_trip_seconds(conform_schema(raw, RAW))
    code = F.col("fareBasisCode")
    derived = {
        "searchDate": strip_time_suffix("searchDate"),
        "flightDate": strip_time_suffix("flightDate"),
        "segmentsDepartureTime": format_epoch_utc("segmentsDepartureTimeEpochSeconds"),
        "segmentsArrivalTime": format_epoch_utc("segmentsArrivalTimeEpochSeconds"),
        "AirlineName": first_segment("segmentsAirlineName"),
        "DepartureAirportCode": first_segment("segmentsDepartureAirportCode"),
        "ArrivalAirportCode": first_segment("segmentsArrivalAirportCode"),
        "FareClass": F.substring(code, 1, 1),
        "FareBasis": F.expr("substring(fareBasisCode, 2, length(fareBasisCode) - 1)"),
    }
    cols = [derived[f.name].alias(f.name) if f.name in derived else F.col(f.name) for f in NORM.fields]
    return raw.select(*cols)


def complete_itineraries(raw: DataFrame) -> DataFrame:
    """Raw rows with no NULL in any column and no NaN fare, plus ``travelDurationSeconds``.

    Empty text counts as a value. Repeated rows are kept.
    """
    return with_trip_seconds(drop_incomplete(conform_schema(raw, RAW)))


NORM_TYPES = {"searchDate": "date", "flightDate": "date", "elapsedDays": "int",
              "seatsRemaining": "int", "baseFare": "double", "totalFare": "double"}


def complete_normalized(norm: DataFrame) -> DataFrame:
    """Normalized rows with no NULL, NaN or empty text in any of the 25 columns.

    Because multi-segment epoch text normalizes to NULL times, in effect only single-segment
    trips remain; one-character fare basis codes (empty FareBasis) drop out too.
    """
    return drop_incomplete_text(conform_schema(norm, NORM))


def clean_normalized_itineraries(norm: DataFrame) -> DataFrame:
    """``complete_normalized`` with both dates read as dates and the numbers retyped."""
    return retype_columns(complete_normalized(norm), NORM_TYPES)


def normalized_complete_condition(raw: DataFrame) -> Column:
    """On raw columns: whether the row's normalized form has no NULL, NaN or empty text.

    Stated on the inputs, so it is cheap to evaluate and to plan; a filter on the derived
    columns would be pushed through the normalizing projection and make the optimizer infer
    constraints over every copy of the derived expressions.
    """
    def text(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(name) != "")

    def value(name: str) -> Column:
        return F.col(name).isNotNull()

    def number(name: str) -> Column:
        return F.col(name).isNotNull() & ~F.isnan(name)

    cond = (
        text("legId") & text("startingAirport") & text("destinationAirport") & text("travelDuration")
        & text("segmentsAirlineCode") & text("segmentsEquipmentDescription") & text("segmentsCabinCode")
        & value("elapsedDays") & value("isBasicEconomy") & value("isRefundable") & value("isNonStop")
        & number("baseFare") & number("totalFare") & value("seatsRemaining")
        & value("totalTravelDistance")
        & (strip_time_suffix("searchDate") != "") & (strip_time_suffix("flightDate") != "")
        & epoch_day("segmentsDepartureTimeEpochSeconds").isNotNull()
        & epoch_day("segmentsArrivalTimeEpochSeconds").isNotNull()
        & (first_segment("segmentsAirlineName") != "")
        & (first_segment("segmentsDepartureAirportCode") != "")
        & (first_segment("segmentsArrivalAirportCode") != "")
        & (F.length("fareBasisCode") >= 2)
        & is_iso_duration("travelDuration")
    )
    return cond


def normalize_complete(raw: DataFrame) -> DataFrame:
    """Normalized rows with no NULL, NaN or empty text, computed from raw itineraries.

    Equal to ``complete_normalized(normalize_itineraries(raw))``, but filters before
    normalizing, so the filter reaches the scan and plans quickly.
    """
    raw = conform_schema(raw, RAW)
    return normalize_itineraries(raw.where(normalized_complete_condition(raw)))


def clean_normalized_from_raw(raw: DataFrame) -> DataFrame:
    """``clean_normalized_itineraries`` of the normalized form of ``raw``."""
    return retype_columns(normalize_complete(raw), NORM_TYPES)


def duration_minutes(raw: DataFrame) -> DataFrame:
    """Complete rows with ``travelDuration`` replaced by trip seconds and whole minutes.

    Minutes are the seconds divided by 60, truncated toward zero.
    """
    complete = complete_itineraries(raw).drop("travelDuration")
    secs = F.col("travelDurationSeconds")
    return complete.withColumn("durationMinutes", F.when(secs.isNotNull(), (secs / 60).cast("bigint")))


def explode_airlines(df: DataFrame, names: str = "segmentsAirlineNameArray",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL airline name of each itinerary, as ``airlineName``.

    Whole-trip measures listed in ``keep`` are repeated for every segment, so a trip with two
    segments on one airline counts twice for it.
    """
    return (df.select(*keep, F.explode(names).alias("airlineName"))
            .where(F.col("airlineName").isNotNull()))


def timed_airline_segments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Airline entries of itineraries with known trip seconds and a non-NULL name list.

    Adds ``travelDurationSeconds`` and explodes the airline names, carrying ``keep``.
    """
    timed = with_trip_seconds(segmented_array(
        raw.where(F.col("segmentsAirlineName").isNotNull() & is_iso_duration("travelDuration")),
        "segmentsAirlineNameArray"))
    return explode_airlines(timed, keep=("travelDurationSeconds", *keep))


__all__ = [
    "segment_itineraries", "segmented_array", "with_trip_seconds", "normalize_itineraries",
    "complete_itineraries", "complete_normalized", "clean_normalized_itineraries",
    "normalized_complete_condition", "normalize_complete", "clean_normalized_from_raw",
    "duration_minutes", "explode_airlines", "timed_airline_segments",
]
