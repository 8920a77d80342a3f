"""Streaming jobs reach the batch result, also across a stop and restart."""

import os
import tempfile

from compare import rows_match
from farelens.operators import fares, itineraries
from farelens.schemas import RAW
from farelens.streaming import jobs


def _itineraries(spark, rows):
    names = RAW.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW)


def test_route_counts_and_segments_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="farelens-stream-")
    source = os.path.join(work, "in")
    first = _itineraries(spark, [{"legId": "a", "startingAirport": "X", "destinationAirport": "Y", "segmentsCabinCode": "coach"},
                                 {"legId": "b", "startingAirport": "X", "destinationAirport": None}])
    second = _itineraries(spark, [{"legId": "c", "startingAirport": "X", "destinationAirport": "Y",
                                   "segmentsCabinCode": "coach||first", "flightDate": "2026-05-04", "totalFare": 10.0},
                                  {"legId": "a", "startingAirport": "X", "destinationAirport": "Y", "segmentsCabinCode": "coach"}])
    routes, seg = os.path.join(work, "routes"), os.path.join(work, "seg")
    first.write.parquet(source)
    jobs.flights_by_route_stream(spark, source, routes, os.path.join(work, "c1")).awaitTermination()
    jobs.segment_itineraries_stream(spark, source, seg, os.path.join(work, "c2")).awaitTermination()
    second.write.mode("append").parquet(source)
    jobs.flights_by_route_stream(spark, source, routes, os.path.join(work, "c1")).awaitTermination()
    jobs.segment_itineraries_stream(spark, source, seg, os.path.join(work, "c2")).awaitTermination()
    everything = first.unionByName(second)
    assert not rows_match([tuple(r) for r in jobs.read_result(spark, routes).collect()],
                          [tuple(r) for r in fares.flights_by_route(everything).collect()])
    assert not rows_match([tuple(r) for r in jobs.read_result(spark, seg).collect()],
                          [tuple(r) for r in itineraries.segment_itineraries(everything).collect()])
