"""The flight network behind the itineraries: planes in the air and the importance of airports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.segments import split_segments
from farelens.operators.segments_flown import flight_segments

DAY = 86400


def planes_in_the_air(raw: DataFrame) -> DataFrame:
    """Per airline and UTC day with a departure: ``departures``, ``peak_planes`` and ``peak_time`` in epoch seconds.

    Itineraries share flights: segments with the same airline, airports and times are one. A plane is in
    the air from its departure until just before it lands. Departures and landings are summed up per
    moment and swept in order of time, each day on its own, starting from the balance of all days before;
    so the longest sequence one task sorts is a day of one airline.
    """
    times = ["departureTimeEpochSeconds", "arrivalTimeEpochSeconds"]
    flights = flight_segments(raw).where("airlineCode <> '' and departureTimeEpochSeconds < arrivalTimeEpochSeconds").select(
        "airlineCode", "departureAirportCode", "arrivalAirportCode", *times).distinct()
    moments = F.explode(F.array(F.struct(F.col(times[0]).alias("time"), F.lit(1).alias("change")),
                                F.struct(F.col(times[1]).alias("time"), F.lit(-1).alias("change")))).alias("moment")
    day = F.expr("(time - pmod(time, 86400)) div 86400")
    changes = flights.select("airlineCode", moments).select("airlineCode", "moment.*").groupBy("airlineCode", "time").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("departures")).withColumn("day", day)
    days = changes.groupBy("airlineCode", "day").agg(F.sum("change").alias("change"), F.sum("departures").alias("departures"))
    before = Window.partitionBy("airlineCode").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).where("departures > 0").drop("change")
    midnight = days.select("airlineCode", (F.col("day") * DAY).alias("time"), F.lit(0).cast("bigint").alias("change"), "day")
    swept = changes.drop("departures").unionByName(midnight).groupBy("airlineCode", "day", "time").agg(F.sum("change").alias("change"))
    planes = F.sum("change").over(Window.partitionBy("airlineCode", "day").orderBy("time"))
    peaks = swept.withColumn("planes", planes).groupBy("airlineCode", "day").agg(F.max(F.struct("planes", -F.col("time"))).alias("peak"))
    return days.join(peaks, ["airlineCode", "day"]).select(
        "airlineCode", F.date_from_unix_date(F.col("day").try_cast("int")).alias("day"), "departures",
        (F.col("carried") + F.col("peak.planes")).alias("peak_planes"), (-F.col("peak.col2")).alias("peak_time"))


def airport_rank(raw: DataFrame, follow: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """``rank`` of each airport: how often a traveller is there who takes a random flight with probability ``follow``, else goes anywhere.

    Every segment is a link, repeated ones count each time; from an airport without flights the traveller goes
    anywhere. Links are counted per pair of airports first. What remains is the network itself: it does not grow with the
    number of itineraries, and three-letter codes bound it, so a single task walks through it until no rank is off by
    more than ``tolerance`` of its value.
    """
    ends = ["segmentsDepartureAirportCode", "segmentsArrivalAirportCode"]
    lists = raw.groupBy(*ends).count().select(F.arrays_zip(*[split_segments(c).alias(n) for c, n in zip(ends, ("a", "b"))]).alias("legs"), "count")
    links = lists.select(F.inline("legs"), "count").toDF("a", "b", "n").where("a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("n").alias("n"))

    def walk(links: pd.DataFrame) -> pd.DataFrame:
        airports, places = np.unique(np.r_[links["a"], links["b"]].astype(str), return_inverse=True)
        (a, b), size = np.split(places, 2), len(airports)
        leaving = np.bincount(a, links["n"], size)
        share, stuck = links["n"].to_numpy() / leaving[a], leaving == 0
        rank, change = np.full(size, 1 / size), 1.0
        while change * follow / (1 - follow) > tolerance * rank.min():
            onward = follow * (np.bincount(b, rank[a] * share, size) + rank[stuck].sum() / size) + (1 - follow) / size
            rank, change = onward, np.abs(onward - rank).sum()
        return pd.DataFrame({"airport": airports, "rank": rank / rank.sum()})

    return links.groupBy().applyInPandas(walk, "airport string, rank double")
