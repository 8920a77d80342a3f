"""Periods of steady fares: the dates on which the fares of a route shifted lastingly."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.calendar import parse_date

SHORTEST_PERIOD = 7


def cut_series(values: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where the periods of a series start, if cut so that squared distances from period means plus a price per period are least.

    The price is 3·v·ln(n), with v half the mean squared difference between neighbours. Each period but that of an
    uncut series has at least ``shortest`` values. Of equally good cuts the fewest count, then the earliest.
    The best cut of each beginning is built from those of shorter ones.
    """
    n = len(values)
    price = 1.5 * float(np.mean(np.diff(values) ** 2)) * math.log(n) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred ** 2)]
    same = 1e-9 * (float(squares[-1]) + price)  # totals closer than this are equal but for rounding
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in [*range(shortest, n - shortest + 1), n]:
        found = None
        for start in (s for s in best if end - s >= shortest or (s == 0 and end == n)):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            total, cuts = best[start][0] + max(float(spread), 0.0) + price, [*best[start][1], start]
            if found is None or total < found[0] - same or (total <= found[0] + same and (len(cuts), cuts) < (len(found[1]), found[1])):
                found = total, cuts
        best[end] = found
    return best[n][1]


def fare_breaks(raw: DataFrame, shortest: int = SHORTEST_PERIOD) -> DataFrame:
    """Periods of each route's lowest fare per search date: first and last date, and the mean of the values.

    Fares are first reduced to one per route and search date, so a route's series is no longer than the calendar.
    """
    priced = raw.select("startingAirport", "destinationAirport", parse_date("searchDate", raw).alias("searched"), "totalFare").where(
        "searched is not null and startingAirport is not null and destinationAirport is not null and abs(totalFare) < double('infinity')")
    lowest = priced.groupBy("startingAirport", "destinationAirport", "searched").agg(F.min("totalFare").alias("fare"))

    def periods(route: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("searched")
        fares, dates = series["fare"].to_numpy(), series["searched"].tolist()
        starts = cut_series(fares, shortest)
        ends = [*starts[1:], len(fares)]
        return pd.DataFrame([(*route, dates[a], dates[b - 1], float(fares[a:b].mean())) for a, b in zip(starts, ends)],
                            columns=["startingAirport", "destinationAirport", "first_searchDate", "last_searchDate", "avg_lowest_totalFare"])

    return lowest.groupBy("startingAirport", "destinationAirport").applyInPandas(
        periods, "startingAirport string, destinationAirport string, first_searchDate date, last_searchDate date, avg_lowest_totalFare double")
