"""Check itineraries for contradictions between their columns and set contradictory rows aside."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import parse_date
from farelens.functions.durations import iso_duration_seconds
from farelens.functions.segments import first_segment, segment_sum, split_segments


def _last(c: str) -> Column:
    return F.element_at(split_segments(c), -1)


def audit_rules(raw: DataFrame) -> dict[str, Column]:
    """Per rule whether a row keeps it; NULL where a value it needs is missing or unreadable."""
    departures, arrivals = "segmentsDepartureAirportCode", "segmentsArrivalAirportCode"
    flown = F.try_subtract(_last("segmentsArrivalTimeEpochSeconds").try_cast("bigint"),
                           first_segment("segmentsDepartureTimeEpochSeconds").try_cast("bigint"))
    return {
        "elapsed_days": F.col("elapsedDays") == F.datediff(parse_date("flightDate", raw), parse_date("searchDate", raw)),
        "non_stop": F.col("isNonStop") == ~F.col(departures).contains("||"),
        "origin": F.col("startingAirport") == first_segment(departures),
        "destination": F.col("destinationAirport") == _last(arrivals),
        "distance": F.col("totalTravelDistance") == segment_sum("segmentsDistance"),
        "duration": iso_duration_seconds("travelDuration") == flown,
    }


def count_violations(raw: DataFrame) -> DataFrame:
    """One row per rule: how many rows could be checked, and how many of them break it."""
    rules = audit_rules(raw)
    counts = raw.select(*[keeps.alias(name) for name, keeps in rules.items()]).agg(
        *[F.struct(F.lit(name).alias("rule"), F.count(name).alias("checked"), F.count_if(~F.col(name)).alias("violated")).alias(name)
          for name in rules])
    return counts.select(F.inline(F.array(*rules)))


def audit_itineraries(raw: DataFrame, out_dir: str) -> DataFrame:
    """Split itineraries into ``out_dir/accepted`` and ``out_dir/quarantine``; count violations per rule.

    Both tables keep their rows unchanged; the quarantine adds ``broken_rules``, the names of the
    rules that a row breaks. Fails if one of them exists.
    """
    broken = F.array_compact(F.array(*[F.when(~keeps, F.lit(name)) for name, keeps in audit_rules(raw).items()]))
    judged = raw.withColumn("broken_rules", broken)
    judged.where(F.size("broken_rules") > 0).write.parquet(os.path.join(out_dir, "quarantine"))
    judged.where(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(os.path.join(out_dir, "accepted"))
    return count_violations(raw)
