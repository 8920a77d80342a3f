"""Analyses of single flights: one row per segment flown, and waiting times between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.segments import split_segment_longs, split_segments
from farelens.operators.measures import grouped

# Output column -> (source text column, type).
_FLOWN = {
    "departureAirportCode": ("segmentsDepartureAirportCode", "string"),
    "arrivalAirportCode": ("segmentsArrivalAirportCode", "string"),
    "departureTimeEpochSeconds": ("segmentsDepartureTimeEpochSeconds", "bigint"),
    "departureTimeRaw": ("segmentsDepartureTimeRaw", "string"),
    "arrivalTimeEpochSeconds": ("segmentsArrivalTimeEpochSeconds", "bigint"),
    "arrivalTimeRaw": ("segmentsArrivalTimeRaw", "string"),
    "airlineName": ("segmentsAirlineName", "string"),
    "airlineCode": ("segmentsAirlineCode", "string"),
    "equipmentDescription": ("segmentsEquipmentDescription", "string"),
    "durationInSeconds": ("segmentsDurationInSeconds", "int"),
    "distance": ("segmentsDistance", "int"),
    "cabinCode": ("segmentsCabinCode", "string"),
}


def flight_segments(raw: DataFrame) -> DataFrame:
    """One row per itinerary row and segment, numbered from 1, with typed per-segment values.

    A row has as many segments as its longest list. Where a list is NULL or too short, or a
    number does not read as an integer, the value is NULL.
    """
    nothing = F.array().cast("array<string>")
    lists = raw.select("legId", "searchDate", "flightDate",
                       *[F.coalesce(split_segments(source), nothing).alias(name) for name, (source, _) in _FLOWN.items()])
    flown = lists.select("legId", "searchDate", "flightDate", F.posexplode(F.arrays_zip(*_FLOWN)).alias("place", "flown"))
    values = [F.col("flown")[name] if kind == "string" else F.col("flown")[name].try_cast(kind)
              for name, (_, kind) in _FLOWN.items()]
    return flown.select("legId", "searchDate", "flightDate", (F.col("place") + 1).alias("segment"),
                        *[value.alias(name) for value, name in zip(values, _FLOWN)])


def layovers_by_airport(raw: DataFrame) -> DataFrame:
    """Number, mean, shortest and longest of the waits between two segments, per connecting airport.

    A wait runs from a segment's arrival to the next one's departure and is negative where the
    times say so. Connections without both times are left out; unknown airports are one group.
    """
    departures = split_segment_longs("segmentsDepartureTimeEpochSeconds")
    trips = raw.where(F.col("segmentsDepartureTimeEpochSeconds").contains("||")).select(
        split_segment_longs("segmentsArrivalTimeEpochSeconds").alias("arrived"),
        F.slice(departures, F.lit(2), F.size(departures)).alias("left"),
        F.coalesce(split_segments("segmentsArrivalAirportCode"), F.array().cast("array<string>")).alias("airport"))
    waits = trips.select(F.inline(F.arrays_zip("arrived", "left", "airport"))).select(
        "airport", F.try_subtract("left", "arrived").alias("seconds")).where(F.col("seconds").isNotNull())
    return grouped(waits, ["airport"], connections=F.count(F.lit(1)), avg_layoverSeconds=F.avg("seconds"),
                   min_layoverSeconds=F.min("seconds"), max_layoverSeconds=F.max("seconds"))
