"""How fares move: from one search date to the next, and as the flight comes closer; and what they will be."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.calendar import parse_date
from farelens.functions.segments import first_segment
from farelens.operators.cleaning import scale_column


def _finite(c: str) -> Column:
    """Whether a double is neither NULL, NaN nor infinite."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))


def convert_fares(raw: DataFrame, rate: Decimal = Decimal("0.85"), decimals: int = 2) -> DataFrame:
    """Itineraries with both fares multiplied by ``rate`` and rounded, halves away from zero."""
    return scale_column(scale_column(raw, "baseFare", rate, decimals), "totalFare", rate, decimals)


def fare_history(raw: DataFrame) -> DataFrame:
    """Lowest total fare per leg and search date, with the one of the leg's search date before it.

    Rows without a valid search date or a finite fare are left out. Only one row per leg and
    date reaches the window, so a leg's share of one task is bounded by the calendar.
    """
    lowest = (raw.select("legId", parse_date("searchDate", raw).alias("searchDate"), "totalFare")
              .where(F.col("searchDate").isNotNull() & _finite("totalFare"))
              .groupBy("legId", "searchDate").agg(F.min("totalFare").alias("lowest_totalFare")))
    leg = Window.partitionBy("legId").orderBy("searchDate")
    before = lowest.withColumns({"previous_searchDate": F.lag("searchDate").over(leg),
                                 "previous_totalFare": F.lag("lowest_totalFare").over(leg)})
    return before.withColumn("fare_change", F.col("lowest_totalFare") - F.col("previous_totalFare"))


def booking_curve(raw: DataFrame) -> DataFrame:
    """Mean fare per number of days left before the flight, relative to each leg's mean fare.

    Fares are first summed per leg and days left; a leg's mean comes from those sums, so its
    share of one task is bounded by the number of different days.
    """
    sums = (raw.where(F.col("elapsedDays").isNotNull() & _finite("totalFare") & (F.col("totalFare") > 0))
            .groupBy("legId", "elapsedDays").agg(F.sum("totalFare").alias("fares"), F.count(F.lit(1)).alias("n")))
    leg = Window.partitionBy("legId")
    usual = F.sum("fares").over(leg) / F.sum("n").over(leg)
    return (sums.select("elapsedDays", "n", (F.col("fares") / usual).alias("relative"))
            .groupBy("elapsedDays").agg(F.sum("n").alias("offers"), (F.sum("relative") / F.sum("n")).alias("fare_index")))


def predict_fares(raw: DataFrame, weight: float = 3.0, band_miles: int = 250) -> DataFrame:
    """Total fares of the latest month of searches, predicted from those of all earlier months.

    The prediction is the mean earlier fare of the leg in its first segment's cabin, drawn towards
    that of trips of about the same length in that cabin, that towards the cabin's, and that
    towards the overall mean, each as if it were ``weight`` more observations. Legs, lengths or
    cabins not seen before (or NULL) leave the wider mean. Rows without a valid search date or a
    finite fare are left out; with one month of searches there is nothing to learn from and no row
    to return.
    """
    rows = (raw.select("legId", "searchDate", "totalFare", first_segment("segmentsCabinCode").alias("cabin"),
                       F.floor(F.col("totalTravelDistance") / band_miles).alias("band"),
                       F.trunc(parse_date("searchDate", raw), "month").alias("month"))
            .where(F.col("month").isNotNull() & _finite("totalFare")))
    latest = rows.agg(F.max("month")).first()[0]
    earlier = rows.where(F.col("month") < F.lit(latest))
    overall = earlier.agg(F.avg("totalFare")).first()[0]
    found = rows.where((F.col("month") == F.lit(latest)) & F.lit(overall is not None)).withColumn("guess", F.lit(overall).cast("double"))
    for keys in (["cabin"], ["cabin", "band"], ["cabin", "legId"]):
        seen = earlier.groupBy(*keys).agg(F.avg("totalFare").alias("mean"), F.count(F.lit(1)).alias("n"))
        share = F.coalesce(F.col("n") / (F.col("n") + weight), F.lit(0.0))
        found = found.join(seen, keys, "left").withColumn(
            "guess", F.coalesce("mean", "guess") * share + F.col("guess") * (1 - share)).drop("mean", "n")
    return found.select("legId", "searchDate", "totalFare", F.col("guess").alias("predicted_totalFare"))
