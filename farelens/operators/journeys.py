"""Journeys put together from several itineraries."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.calendar import parse_date
from farelens.functions.segments import first_segment, split_segments

LONGEST_STAY = 30
SHORTEST_WAIT, LONGEST_WAIT = 3600, 86400
ORIGINS = 16  # origins that one task follows at a time


def _priced(raw: DataFrame) -> DataFrame:
    """Itineraries with a readable search date (``searched``), a destination and a finite fare."""
    return raw.withColumn("searched", parse_date("searchDate", raw)).where(
        "searched is not null and startingAirport is not null and destinationAirport is not null and abs(totalFare) < double('infinity')")


def cheapest_return_trips(raw: DataFrame, longest_stay: int = LONGEST_STAY) -> DataFrame:
    """The cheapest return for every search date, route and outbound flight date that has one.

    Both ways are found on the same search date; the way back is 1 to ``longest_stay`` days later. Of
    equally cheap ways back the earliest counts. Itineraries are first reduced to the lowest fare per route and
    flight date, so what is joined does not grow with the number of offers.
    """
    flights = _priced(raw).withColumn("flown", parse_date("flightDate", raw)).where("flown is not null")
    lowest = flights.groupBy("searched", "startingAirport", "destinationAirport", "flown").agg(F.min("totalFare").alias("fare"))
    back = lowest.select("searched", F.col("startingAirport").alias("destinationAirport"), F.col("destinationAirport").alias("startingAirport"),
                         F.col("flown").alias("returned"), F.col("fare").alias("return_fare"))
    trips = lowest.join(back, ["searched", "startingAirport", "destinationAirport"]).where(F.datediff("returned", "flown").between(1, longest_stay))
    best = trips.groupBy("searched", "startingAirport", "destinationAirport", "flown").agg(
        F.first("fare").alias("fare"), F.min(F.struct("return_fare", "returned")).alias("back"))
    return best.select(F.col("searched").alias("searchDate"), "startingAirport", "destinationAirport", F.col("flown").alias("flightDate"),
                       F.col("back.returned").alias("return_flightDate"), F.col("fare").alias("outbound_totalFare"),
                       F.col("back.return_fare").alias("return_totalFare"), (F.col("fare") + F.col("back.return_fare")).alias("trip_totalFare"))


class _Arrivals:
    """Fares of the journeys that arrived at one airport, oldest first, and the lowest of them per origin.

    The queue is two stacks with running minima, so adding, dropping and asking take constant time.
    """

    def __init__(self) -> None:
        self.old: list[tuple[int, np.ndarray]] = []
        self.new: list[tuple[int, np.ndarray]] = []
        self.lowest_new = np.full(ORIGINS, np.inf)

    def add(self, time: int, fares: np.ndarray) -> None:
        self.new.append((time, fares))
        self.lowest_new = np.minimum(self.lowest_new, fares)

    def since(self, time: int) -> np.ndarray:
        """Lowest fares of those that arrived at ``time`` or later; earlier ones are forgotten."""
        while True:
            while self.old and self.old[-1][0] < time:
                self.old.pop()
            if self.old or not self.new:
                return np.minimum(self.old[-1][1], self.lowest_new) if self.old else self.lowest_new
            lowest = np.full(ORIGINS, np.inf)
            for arrived, fares in reversed(self.new):
                lowest = np.minimum(lowest, fares)
                self.old.append((arrived, lowest))
            self.new, self.lowest_new = [], np.full(ORIGINS, np.inf)


class _Sweep:
    """Lowest fares from up to ``ORIGINS`` airports, found by taking itineraries in order of departure."""

    def __init__(self) -> None:
        self.landed: defaultdict[str, _Arrivals] = defaultdict(_Arrivals)
        self.flying: list[tuple] = []
        self.lowest: defaultdict[str, np.ndarray] = defaultdict(lambda: np.full(ORIGINS, np.inf))
        self.single: defaultdict[str, np.ndarray] = defaultdict(lambda: np.full(ORIGINS, np.inf))
        self.names: dict[int, str] = {}

    def fly(self, number: int, a: str, b: str, departs: int, arrives: int, fare: float, slot: int | None) -> None:
        while self.flying and self.flying[0][0] <= departs - SHORTEST_WAIT:
            arrived, _, airport, fares = heapq.heappop(self.flying)
            self.landed[airport].add(arrived, fares)
        fares = self.landed[a].since(departs - LONGEST_WAIT) + fare
        if slot is not None:
            self.names[slot] = a
            fares[slot] = min(fares[slot], fare)
            self.single[b][slot] = min(self.single[b][slot], fare)
        if np.isfinite(fares).any():
            np.minimum(self.lowest[b], fares, out=self.lowest[b])
            heapq.heappush(self.flying, (arrives, number, b, fares))

    def results(self) -> list[tuple]:
        return [(self.names[slot], b, float(fares[slot]), float(self.single[b][slot]) if np.isfinite(self.single[b][slot]) else None)
                for b, fares in self.lowest.items() for slot in np.flatnonzero(np.isfinite(fares)).tolist() if self.names[slot] != b]


def cheapest_connections(raw: DataFrame) -> DataFrame:
    """The cheapest journey between any two airports, per search date, of one itinerary or a chain of them.

    The next itinerary of a chain leaves from where the last one ended, 1 to 24 hours after it arrived.
    ``single_totalFare`` is the lowest fare without a change, NULL if there is none. Itineraries without a
    fare above zero, an airport or readable times, or that do not arrive after they depart, are left out.

    Offers are reduced to the lowest fare per airports and times first. Tasks read those of a search date in
    order of departure, each for some of its origins, and keep only journeys that can still be continued:
    memory follows a day of flights, not the number of itineraries.
    """
    departs = first_segment("segmentsDepartureTimeEpochSeconds").try_cast("bigint")
    arrives = F.element_at(split_segments("segmentsArrivalTimeEpochSeconds"), -1).try_cast("bigint")
    offers = _priced(raw).where("totalFare > 0").select(
        "searched", F.col("startingAirport").alias("a"), F.col("destinationAirport").alias("b"), departs.alias("departs"), arrives.alias("arrives"), "totalFare")
    flights = offers.where("arrives > departs").groupBy("searched", "a", "b", "departs", "arrives").agg(F.min("totalFare").cast("double").alias("fare"))
    number = F.row_number().over(Window.partitionBy("searched").orderBy("a")) - 1
    origins = offers.select("searched", "a").distinct().withColumn("number", number).select(
        "searched", "a", F.floor(F.col("number") / ORIGINS).cast("int").alias("own"), (F.col("number") % ORIGINS).alias("slot"))
    parts = origins.groupBy("searched").agg(F.max("own").alias("last"))
    shared = flights.join(origins, ["searched", "a"]).join(parts, "searched").withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    shared = shared.select(F.unix_date("searched").alias("searched"), "part", "a", "b", "departs", "arrives", "fare", F.when(F.col("part") == F.col("own"), F.col("slot")).alias("slot"))
    ordered = shared.repartition("searched", "part").sortWithinPartitions("searched", "part", "departs")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            rows = [(group[0], *row) for row in sweep.results()]
            names = ["searchDate", "origin", "destination", "lowest_totalFare", "single_totalFare"]
            types = [pa.date32(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], pa.int32() if t == pa.date32() else t).cast(t) for i, t in enumerate(types)]
            return pa.RecordBatch.from_arrays(columns, names)

        group, sweep, number = None, _Sweep(), 0
        for batch in batches:
            for searched, part, *flight in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (searched, part):
                    if group:
                        yield found()
                    group, sweep = (searched, part), _Sweep()
                number += 1
                sweep.fly(number, *flight)
        if group:
            yield found()

    return ordered.mapInArrow(search, "searchDate date, origin string, destination string, lowest_totalFare double, single_totalFare double")
