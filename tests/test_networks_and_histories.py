"""Flight network, fare periods, hashtag rules, profile versions and distinct posts against plain computations."""

import itertools
import math
import os
import random
import re
import tempfile
from collections import Counter
from datetime import date

import numpy as np
import pytest

from farelens.functions.segments import split_segment_ints, split_segment_longs
from farelens.operators import engagement, fare_periods, itineraries, journeys, network, profile_versions
from farelens.plans import engagement_jobs, flows, itinerary_jobs
from farelens.schemas import POSTS, PROFILES, RAW, SchemaMismatch
from farelens.sources import files
from farelens.sources.versions import complete_versions
from farelens.streaming import jobs


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def dense_rank(links):
    airports = sorted({x for link in links for x in link})
    moves = np.zeros((len(airports), len(airports)))
    for a, b in links:
        moves[airports.index(a), airports.index(b)] += 1
    out = moves.sum(1, keepdims=True)
    chances = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(airports), 1 / len(airports))
    rank = np.full(len(airports), 1 / len(airports))
    for _ in range(500):
        rank = rank @ chances
    return dict(zip(airports, rank))


@pytest.mark.parametrize("trips", [
    [("A", "B")],
    [("H||A||H", "A||H||B"), ("C||", "H||X"), ("B", "H")],  # a hub: flows keep alternating; the second trip lacks a code
])
def test_airport_rank_small(spark, trips):
    raw = table(spark, RAW, [{"segmentsDepartureAirportCode": a, "segmentsArrivalAirportCode": b} for a, b in trips])
    links = [(a, b) for x, y in trips for a, b in zip(x.split("||"), y.split("||")) if a and b]
    expected = dense_rank(links)
    got = {r.airport: r["rank"] for r in network.airport_rank(raw).collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[a], expected[a], rel_tol=1e-6) for a in got)


def test_airport_rank_of_table(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/itineraries.parquet")
    links = [(a, b) for r in raw.collect() for a, b in zip((r.segmentsDepartureAirportCode or "").split("||"), (r.segmentsArrivalAirportCode or "").split("||")) if a and b]
    expected = dense_rank(links)
    got = {r.airport: r["rank"] for r in itinerary_jobs.airport_rank(spark, odd_dir).collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[a], expected[a], rel_tol=1e-6) for a in got)


def brute_cuts(values, shortest):
    n = len(values)
    price = 3 * (np.mean(np.diff(values) ** 2) / 2) * math.log(n) if n > 1 else 0
    best = None
    for k in range(n // shortest or 1):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(values, cuts)
            if k and min(map(len, parts)) < shortest:
                continue
            total = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)
            if best is None or total < best[0] - 1e-6:
                best = total, [0, *cuts]
    return best[1]


def test_cut_series_equals_trying_all_cuts():
    draw = random.Random(3)
    for n in [1, 2, 3, 5, 6, 7, 11, 14, 16] * 6:
        values, level = [], 100.0
        for _ in range(n):
            level += draw.choice([0, 0, 0, 0, 40, -40])
            values.append(level + draw.choice([0, 1]))
        values = np.array(values)
        assert fare_periods.cut_series(values, 3) == brute_cuts(values, 3)
    assert fare_periods.cut_series(np.full(60, 0.1)) == [0]


def test_fare_breaks_finds_a_planted_shift(spark):
    dates = [date(2026, 3, 1).fromordinal(date(2026, 3, 1).toordinal() + i) for i in range(40)]
    rows = [{"startingAirport": "A", "destinationAirport": "B", "searchDate": str(d), "totalFare": 100.0 + i % 2 + (80 if i >= 25 else 0)} for i, d in enumerate(dates)]
    rows += [{**r, "totalFare": r["totalFare"] + 500} for r in rows] + [{**rows[0], "totalFare": float("nan")}, {**rows[0], "searchDate": "2026/01/01", "totalFare": 1.0}]
    got = sorted(tuple(r) for r in fare_periods.fare_breaks(table(spark, RAW, rows)).collect())
    assert got == [("A", "B", dates[0], dates[24], 100.48), ("A", "B", dates[25], dates[39], pytest.approx(180 + 8 / 15))]


def test_fare_breaks_cover_the_series(spark, odd_dir):
    rows = sorted(tuple(r) for r in itinerary_jobs.fare_breaks(spark, odd_dir).collect())
    assert rows
    for one, other in itertools.pairwise(rows):
        assert one[2] <= one[3] and (one[:2] != other[:2] or one[3] < other[2])


def brute_rules(baskets):
    total, counts = len(baskets), Counter()
    frequent = {frozenset([t]) for b in baskets for t in b}
    while frequent:
        found = Counter(s for b in baskets for s in frequent if s <= b)
        found = {s: n for s, n in found.items() if 100 * n >= total}
        counts.update(found)
        frequent = {a | b for a in found for b in found if len(a | b) == len(a) + 1}
    return {(tuple(sorted(s - {t})), t): (n, n / counts[s - {t}], n / counts[s - {t}] * total / counts[frozenset([t])])
            for s, n in counts.items() if len(s) > 1 for t in s if 2 * n >= counts[s - {t}]}


def test_hashtag_rules_equal_brute_force(spark, sf_dir):
    made = ["#Sun #sea", "#sea #SUN #sand", "#sun", "no tag", None, "# #", "#sea#sand #sand"] * 30 + ["#rare #sea"]
    posts = table(spark, POSTS, [{"post_id": str(i), "description": d} for i, d in enumerate(made)])
    for got, captions in ((engagement.hashtag_rules(posts), made),
                          (engagement_jobs.hashtag_rules(spark, sf_dir), [r[0] for r in spark.read.parquet(f"{sf_dir}/posts.parquet").select("description").collect()])):
        tags = spark.createDataFrame([(i, c) for i, c in enumerate(captions)], "post_id int, description string")
        used = engagement.hashtag_engagement(tags.selectExpr("post_id numbr_likes", "0 number_comments", "description")).collect()
        known = {r.hashtag for r in used}
        baskets = [frozenset(t for t in (x.lower() for x in re.findall(r"#(\w+)", c or "")) if t in known) for c in captions]
        expected = brute_rules([b for b in baskets if b])
        rows = {(tuple(r.antecedent), r.consequent): (r.posts, r.confidence, r.lift) for r in got.collect()}
        assert rows.keys() == expected.keys()
        assert all(rows[k] == pytest.approx(expected[k]) for k in rows)
    assert engagement.hashtag_rules(posts.limit(0)).count() == 0


def test_profile_history_takes_deliveries_in_any_order(spark):
    draw = random.Random(8)  # made-up records with few values, so that versions often repeat
    rows = [{"sid": i, "profile_id": draw.choice([1, 2, 3, None]), "cts": draw.choice([None, *(date(2026, 1, d) for d in range(1, 12))]),
             "followers": draw.choice([5, 6, None]), "profile_name": draw.choice(["a", "A"])} for i in range(150)]
    whole = profile_versions.fold_versions(profile_versions.latest_of_day(table(spark, PROFILES, rows))).drop("records")
    expected = sorted(map(str, whole.collect()))
    store = tempfile.mkdtemp(prefix="farelens-history-") + "/store"
    for part in (rows[100:], rows[:40], rows[40:100]):
        history = profile_versions.update_profile_history(spark, table(spark, PROFILES, part), store)
    assert sorted(map(str, history.collect())) == expected
    before = complete_versions(spark, store)
    again = profile_versions.update_profile_history(spark, table(spark, PROFILES, rows[20:120]), store)
    assert sorted(map(str, again.collect())) == expected and complete_versions(spark, store) == before


def test_distinct_posts_survive_restart_and_late_records(spark):
    work = tempfile.mkdtemp(prefix="farelens-stream-")
    deliveries = [[(5, "p", 10), (1, "q", None), (2, "q", 4)], [(4, "p", 99), (3, "Q", 1)], [(9, "q", None)]]
    for rows in deliveries:
        table(spark, POSTS, [{"sid": s, "post_id": p, "numbr_likes": n} for s, p, n in rows]).write.mode("append").parquet(f"{work}/in")
        jobs.distinct_posts_stream(spark, f"{work}/in", f"{work}/out", f"{work}/progress").awaitTermination()
    got = sorted((r.post_id, r.sid, r.numbr_likes) for r in jobs.read_distinct_posts(spark, f"{work}/out").collect())
    assert got == [("Q", 3, 1), ("p", 5, 10), ("q", 9, None)]


def test_itinerary_files_are_parsed_once_and_reject_wrong_types(spark):
    work = tempfile.mkdtemp(prefix="farelens-test-")
    good = table(spark, RAW, [{"legId": "0012", "elapsedDays": 3, "isNonStop": True, "totalFare": 12.5, "segmentsCabinCode": "coach||first"}, {"legId": "b"}])
    files.write_csv_parallel(good.select(*reversed(RAW.fieldNames())), f"{work}/raw")
    rows = flows.parse_itinerary_csv(spark, f"{work}/raw")
    assert rows.dtypes == good.dtypes and sorted(map(str, rows.collect())) == sorted(map(str, good.collect()))
    plan = itineraries.segment_itineraries(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Exchange" not in plan
    for column, word in (("elapsedDays", "three days"), ("isNonStop", "maybe"), ("totalFare", "cheap")):
        words = good.withColumns({n: good[n].cast("string") for n in RAW.fieldNames()}).selectExpr(*[f"'{word}' {n}" if n == column else n for n in RAW.fieldNames()])
        files.write_csv_parallel(words, f"{work}/{column}")
        for flow in (flows.segment_itinerary_files, flows.normalize_itinerary_files):
            target = f"{work}/{column}-{flow.__name__}"
            with pytest.raises(SchemaMismatch, match=f"{column}.*{word}"):
                flow(spark, f"{work}/{column}", target)
            assert not os.path.exists(target) or not [n for n in os.listdir(target) if not n.startswith((".", "_temporary"))]


def test_spaces_and_plus_signs_belong_to_integers(spark):
    row = spark.createDataFrame([(" 3||+5||-7||1.0||None||||9999999999",)], "t string").select(split_segment_ints("t"), split_segment_longs("t")).first()
    assert list(row) == [[3, 5, -7, None, None, None, None], [3, 5, -7, None, None, None, 9999999999]]


def brute_connections(offers):
    """Lowest fares by extending every journey until none gets cheaper."""
    lowest, single = {}, {}
    for searched in {o[0] for o in offers}:
        flights = [o[1:] for o in offers if o[0] == searched]
        for origin in {f[0] for f in flights}:
            fares = {i: f[4] for i, f in enumerate(flights) if f[0] == origin}
            for i, fare in fares.items():
                key = (searched, origin, flights[i][1])
                single[key] = min(fare, single.get(key, math.inf))
            changed = list(fares)
            while changed:
                i = changed.pop()
                for j, (a, _, departs, _, fare) in enumerate(flights):
                    if a == flights[i][1] and 3600 <= departs - flights[i][3] <= 86400 and fares[i] + fare < fares.get(j, math.inf) - 1e-9:
                        fares[j] = fares[i] + fare
                        changed.append(j)
            for i, fare in fares.items():
                key = (searched, origin, flights[i][1])
                lowest[key] = min(fare, lowest.get(key, math.inf))
    return {k: (round(v, 6), single.get(k)) for k, v in lowest.items() if k[1] != k[2]}


def test_cheapest_connections_match_brute_force(spark):
    rng = random.Random(11)  # a made-up network with more airports than one task follows at a time
    airports = [f"A{i:02}" for i in range(20)]
    offers = []
    for _ in range(700):
        a, b = rng.choice(airports), rng.choice(airports)
        departs = 1800 * rng.randint(0, 300)
        offers.append((date(2022, 5, rng.choice([1, 1, 1, 2])), a, b, departs, departs + 1800 * rng.randint(1, 12), float(rng.randint(20, 900))))
    offers += offers[:30] + [(date(2022, 5, 3), "X", "Y", 0, 60, 10.0), (date(2022, 5, 3), "Y", "Z", 3660, 7200, 10.0), (date(2022, 5, 3), "Y", "W", 3659, 7200, 10.0),
                             (date(2022, 5, 3), "Z", "V", 93600, 93700, 10.0), (date(2022, 5, 3), "Z", "U", 93601, 93700, 10.0)]

    def row(searched, a, b, departs, arrives, fare):
        return {"searchDate": searched.isoformat(), "startingAirport": a, "destinationAirport": b, "totalFare": fare,
                "segmentsDepartureTimeEpochSeconds": f"{departs}||7", "segmentsArrivalTimeEpochSeconds": f"x||{arrives}"}

    unfit = [row(date(2022, 5, 3), "X", "Q", *rest) for rest in ((5, 5, 1.0), (5, 9, 0.0), (5, 9, math.nan), (5, 9, math.inf), (5, 9, None), (5, "None", 1.0))]
    raw = table(spark, RAW, [row(*o) for o in offers] + unfit + [row(date(2022, 5, 3), "X", None, 5, 9, 1.0)])
    found = journeys.cheapest_connections(raw).collect()
    got = {(r.searchDate, r.origin, r.destination): (round(r.lowest_totalFare, 6), r.single_totalFare) for r in found}
    assert got == brute_connections(offers) and len(found) == len(got)
    assert (date(2022, 5, 3), "X", "V") in got and (date(2022, 5, 3), "X", "U") not in got and (date(2022, 5, 3), "X", "W") not in got
    assert journeys.cheapest_connections(raw.limit(0)).count() == 0
