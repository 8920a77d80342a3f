"""Reference statements in DuckDB SQL for the jobs whose result SQL can state.

Each constant computes the same result as the job of the same name, over views named
``itineraries``, ``posts`` and ``profiles``. They are an independent formulation used to test
the Spark jobs, not a second engine: nothing in the library runs them. DuckDB differs from
Spark in a few places, which the statements spell out: ISO weekday numbering, how a double
becomes an integer, and regular expressions without look-aheads. NaN tests are written as
a text comparison because DuckDB mis-evaluates a NaN test pushed into a Parquet scan.
"""

from __future__ import annotations


def _iso_seconds(t: str) -> str:
    """DuckDB expression: whole seconds of ISO-8601 duration text ``t``, floored; else NULL."""
    p = ("'^([-+]?)[Pp](?:([-+]?[0-9]{1,18})[Dd])?(?:([Tt])(?:([-+]?[0-9]{1,18})[Hh])?"
         "(?:([-+]?[0-9]{1,18})[Mm])?(?:([-+]?[0-9]{1,18})(?:[.,]([0-9]{0,9}))?[Ss])?)?$'")

    def g(i: int) -> str:
        return f"regexp_extract({t}, {p}, {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast({g(i)} AS BIGINT), 0)"

    valid = (f"regexp_full_match({t}, {p}) AND ({g(2)} <> '' OR {g(3)} <> '') "
             f"AND ({g(3)} = '' OR {g(4)} <> '' OR {g(5)} <> '' OR {g(6)} <> '')")
    whole = f"({num(2)} * 86400 + {num(4)} * 3600 + {num(5)} * 60 + {num(6)})"
    sign = f"(CASE WHEN {g(1)} = '-' THEN -1 ELSE 1 END)"
    carry = (f"(CASE WHEN regexp_matches({g(7)}, '[1-9]') AND (({g(6)} LIKE '-%') <> ({g(1)} = '-')) "
             f"THEN -1 ELSE 0 END)")
    return f"(CASE WHEN {valid} THEN CAST({whole} * {sign} + {carry} AS BIGINT) END)"


def _date(t: str) -> str:
    """DuckDB expression: ``yyyy-MM-dd`` text to a date; other text NULL."""
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def _first(t: str) -> str:
    """DuckDB expression: first '||' element, empty as NULL."""
    return f"nullif(split_part({t}, '||', 1), '')"


SECS = _iso_seconds("travelDuration")

COMPLETE = ("SELECT * FROM itineraries WHERE "
            + " AND ".join(f"{c} IS NOT NULL" for c in [
                "legId", "searchDate", "flightDate", "startingAirport", "destinationAirport",
                "fareBasisCode", "travelDuration", "elapsedDays", "isBasicEconomy", "isRefundable",
                "isNonStop", "baseFare", "totalFare", "seatsRemaining", "totalTravelDistance",
                "segmentsDepartureTimeEpochSeconds", "segmentsDepartureTimeRaw",
                "segmentsArrivalTimeEpochSeconds", "segmentsArrivalTimeRaw",
                "segmentsArrivalAirportCode", "segmentsDepartureAirportCode", "segmentsAirlineName",
                "segmentsAirlineCode", "segmentsEquipmentDescription", "segmentsDurationInSeconds",
                "segmentsDistance", "segmentsCabinCode"])
            + " AND lower(CAST(baseFare AS VARCHAR)) <> 'nan' AND lower(CAST(totalFare AS VARCHAR)) <> 'nan'")

TIMED_AIRLINES = (f"SELECT unnest(string_split(segmentsAirlineName, '||')) AS airlineName, {SECS} AS secs, "
                  f"totalTravelDistance, baseFare, totalFare FROM itineraries "
                  f"WHERE segmentsAirlineName IS NOT NULL AND {SECS} IS NOT NULL")

FARE_BY_ORIGIN_SQL = "SELECT startingAirport, avg(totalFare) AS avg_totalFare FROM itineraries GROUP BY 1"
FARE_BY_DESTINATION_SQL = "SELECT destinationAirport, avg(totalFare) AS avg_totalFare FROM itineraries GROUP BY 1"
FLIGHTS_BY_ORIGIN_SQL = "SELECT startingAirport, count(*) AS total_flights FROM itineraries GROUP BY 1"
FLIGHTS_BY_DESTINATION_SQL = "SELECT destinationAirport, count(*) AS total_flights FROM itineraries GROUP BY 1"
FLIGHTS_BY_ROUTE_SQL = "SELECT startingAirport, destinationAirport, count(*) AS count FROM itineraries GROUP BY 1, 2"
FLIGHTS_BY_REFUNDABLE_SQL = "SELECT isRefundable, count(*) AS count FROM itineraries GROUP BY 1"
ROW_COUNT_SQL = "SELECT count(*) AS count FROM itineraries"
NONSTOP_COUNT_SQL = "SELECT count(*) FILTER (WHERE isNonStop) AS count FROM itineraries"
REFUNDABLE_COUNT_SQL = "SELECT count(*) FILTER (WHERE isRefundable) AS count FROM itineraries"
BASIC_ECONOMY_SHARE_SQL = ("SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE isBasicEconomy) / count(*) END "
                           "AS basic_economy_percentage FROM itineraries")
REFUNDABLE_SHARE_SQL = ("SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE isRefundable) / count(*) END "
                        "AS refundable_flights_percentage FROM itineraries")
NONSTOP_SHARE_SQL = ("SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE isNonStop) / count(*) END "
                     "AS non_stop_flights_percentage FROM itineraries")
BASE_FARE_RANGE_SQL = ("SELECT CASE WHEN bool_or(lower(CAST(baseFare AS VARCHAR)) = 'nan') THEN 'NaN'::DOUBLE "
                       "ELSE max(baseFare) END AS max_baseFare, "
                       "min(baseFare) FILTER (WHERE lower(CAST(baseFare AS VARCHAR)) <> 'nan') AS min_baseFare FROM itineraries")
AVG_SEATS_SQL = "SELECT round(avg(seatsRemaining), 2) AS avgSeatsRemaining FROM itineraries"

FARES_BY_CABIN_SEQUENCE_SQL = ("SELECT string_split(segmentsCabinCode, '||') AS segmentsCabinCodeArray, "
                               "avg(baseFare) AS avg_baseFare, avg(totalFare) AS avg_totalFare FROM itineraries GROUP BY 1")
BASE_FARE_BY_CODE_SEQUENCE_SQL = ("SELECT string_split(segmentsAirlineCode, '||') AS segmentsAirlineCodeArray, "
                                  "avg(baseFare) AS avg_baseFare FROM itineraries GROUP BY 1")
SEATS_BY_CODE_SEQUENCE_SQL = ("SELECT string_split(segmentsAirlineCode, '||') AS segmentsAirlineCodeArray, "
                              "avg(seatsRemaining) AS avg_seatsRemaining FROM itineraries GROUP BY 1")
ELAPSED_DAYS_BY_CODE_SEQUENCE_SQL = ("SELECT string_split(segmentsAirlineCode, '||') AS segmentsAirlineCodeArray, "
                                     "avg(elapsedDays) AS avg_elapsedDays FROM itineraries GROUP BY 1")
FLIGHTS_BY_CODE_SEQUENCE_SQL = ("SELECT string_split(segmentsAirlineCode, '||') AS segmentsAirlineCodeArray, "
                                "count(*) AS total_flights FROM itineraries GROUP BY 1")
FLIGHTS_BY_AIRLINE_SEQUENCE_SQL = ("SELECT string_split(segmentsAirlineName, '||') AS segmentsAirlineNameArray, "
                                   "count(*) AS total_flights FROM itineraries GROUP BY 1")
DURATION_BY_AIRLINE_SEQUENCE_SQL = (f"SELECT string_split(segmentsAirlineName, '||') AS segmentsAirlineNameArray, "
                                    f"avg({SECS}) AS avg_travelDuration FROM itineraries "
                                    f"WHERE segmentsAirlineName IS NOT NULL AND {SECS} IS NOT NULL GROUP BY 1")

DURATION_BY_AIRLINE_SQL = (f"SELECT airlineName, CAST(trunc(avg(secs)) AS BIGINT) AS avg_travelDuration "
                           f"FROM ({TIMED_AIRLINES}) WHERE airlineName IS NOT NULL GROUP BY 1")
DISTANCE_BY_AIRLINE_SQL = (f"SELECT airlineName, CAST(sum(totalTravelDistance) AS BIGINT) AS total_travelDistance "
                           f"FROM ({TIMED_AIRLINES}) WHERE airlineName IS NOT NULL GROUP BY 1")
FARES_BY_AIRLINE_SQL = (f"SELECT airlineName, avg(baseFare) AS avg_baseFare, avg(totalFare) AS avg_totalFare "
                        f"FROM ({TIMED_AIRLINES}) WHERE airlineName IS NOT NULL GROUP BY 1")
TOP_AIRLINE_SQL = (f"SELECT airlineName, count(*) AS count FROM ({TIMED_AIRLINES}) WHERE airlineName IS NOT NULL "
                   f"GROUP BY 1 ORDER BY count DESC, airlineName ASC LIMIT 1")

FARE_BY_FLIGHT_DATE_SQL = (f"SELECT {_date('flightDate')} AS flightDate, avg(totalFare) AS avg_totalFare "
                           f"FROM itineraries GROUP BY 1")
BASE_FARE_BY_SEARCH_YEAR_MONTH_SQL = (f"SELECT CAST(month({_date('searchDate')}) AS INTEGER) AS month, "
                                      f"CAST(year({_date('searchDate')}) AS INTEGER) AS year, avg(baseFare) AS avg_baseFare "
                                      f"FROM itineraries GROUP BY 1, 2")
BASE_FARE_BY_SEARCH_MONTH_SQL = (f"SELECT CAST(month({_date('searchDate')}) AS INTEGER) AS searchMonth, "
                                 f"avg(baseFare) AS avg_baseFare FROM itineraries GROUP BY 1")
DISTINCT_SEARCH_MONTHS_SQL = f"SELECT DISTINCT CAST(month({_date('searchDate')}) AS INTEGER) AS searchMonth FROM itineraries"
WEEKLY_FARES_SQL = (f"SELECT CAST(weekofyear({_date('flightDate')}) AS INTEGER) AS week, avg(baseFare) AS avg_baseFare, "
                    f"count(legId) AS count_legId FROM itineraries GROUP BY 1")
FLIGHTS_BY_MONTH_SQL = f"SELECT CAST(month({_date('flightDate')}) AS INTEGER) AS month, count(*) AS count FROM itineraries GROUP BY 1"
FLIGHTS_BY_WEEKDAY_SQL = f"SELECT dayname({_date('flightDate')}) AS dayOfWeek, count(*) AS count FROM itineraries GROUP BY 1"
MONTH_COVERAGE_SQL = (f"SELECT count(DISTINCT month({_date('searchDate')})) AS months_present, "
                      f"count(DISTINCT month({_date('searchDate')})) = 12 AS all_months_present FROM itineraries")

FLIGHTS_BY_FIRST_AIRLINE_SQL = (f"SELECT {_first('segmentsAirlineName')} AS AirlineName, count(*) AS count "
                                f"FROM itineraries GROUP BY 1")
FARE_BY_FIRST_AIRLINE_SQL = (f"SELECT {_first('segmentsAirlineName')} AS AirlineName, avg(totalFare) AS avg_totalFare "
                             f"FROM itineraries GROUP BY 1")
DURATION_BY_FIRST_AIRLINE_SQL = (f"SELECT {_first('segmentsAirlineName')} AS AirlineName, "
                                 f"avg({SECS}) AS avg_travelDurationSeconds FROM itineraries GROUP BY 1")
DISTANCE_BY_CABIN_SQL = ("SELECT nullif(segmentsCabinCode, '') AS segmentsCabinCode, "
                         "avg(totalTravelDistance) AS avg_totalTravelDistance FROM itineraries GROUP BY 1")
FLIGHTS_BY_EQUIPMENT_SQL = ("SELECT nullif(segmentsEquipmentDescription, '') AS segmentsEquipmentDescription, "
                            "count(*) AS count FROM itineraries GROUP BY 1")
FLIGHTS_BY_DURATION_SQL = f"SELECT {SECS} * 60 AS travelDurationSeconds, count(*) AS count FROM itineraries GROUP BY 1"
DISTINCT_ORIGINS_SQL = "SELECT DISTINCT startingAirport FROM itineraries"

LEG_TOTALS_SQL = (f"SELECT legId, avg(baseFare) AS meanBaseFare, sum(baseFare) AS totalBaseFare, "
                  f"avg(totalFare) AS meanTotalFare, sum(totalFare) AS totalTotalFare, "
                  f"avg({SECS}) AS meanTravelDuration, CAST(sum({SECS}) AS BIGINT) AS totalTravelDuration "
                  f"FROM ({COMPLETE}) GROUP BY 1")
LEG_MEDIANS_SQL = (f"SELECT legId, quantile_disc(baseFare, 0.5) AS medianBaseFare, "
                   f"quantile_disc(totalFare, 0.5) AS medianTotalFare, "
                   f"quantile_disc({SECS}, 0.5) AS medianTravelDuration FROM ({COMPLETE}) GROUP BY 1")
FLIGHTS_BY_NONSTOP_SQL = f"SELECT isNonStop, count(*) AS count FROM ({COMPLETE}) GROUP BY 1"
FLIGHTS_BY_AIRLINE_STRING_SQL = f"SELECT segmentsAirlineName, count(*) AS count FROM ({COMPLETE}) GROUP BY 1"
BASE_FARE_BY_CABIN_STRING_SQL = f"SELECT segmentsCabinCode, avg(baseFare) AS avg_baseFare FROM ({COMPLETE}) GROUP BY 1"
FARE_SPREAD_BY_AIRLINE_STRING_SQL = (f"SELECT segmentsAirlineName, avg(totalFare) AS avg_totalFare, "
                                     f"stddev_samp(totalFare) AS stddev_totalFare FROM ({COMPLETE}) GROUP BY 1")
SEGMENT_DURATION_BY_AIRLINE_STRING_SQL = (
    f"SELECT segmentsAirlineName, avg(CASE WHEN list_count(toks) = len(toks) THEN list_sum(toks) END) "
    f"AS avg_segmentsDurationInSeconds FROM (SELECT segmentsAirlineName, "
    f"list_transform(string_split(segmentsDurationInSeconds, '||'), lambda x: try_cast(x AS BIGINT)) AS toks "
    f"FROM ({COMPLETE})) GROUP BY 1")
FARE_BY_WEEKDAY_SQL = f"SELECT dayname({_date('flightDate')}) AS day_of_week, avg(totalFare) AS avg_totalFare FROM ({COMPLETE}) GROUP BY 1"
BUSIEST_DATES_SQL = f"SELECT flightDate, count(*) AS count FROM ({COMPLETE}) GROUP BY 1"
DESCRIBE_DURATION_TEXT_SQL = ("SELECT 'travelDuration' AS \"column\", count(travelDuration) AS count, "
                              f"min(travelDuration) AS min, max(travelDuration) AS max FROM ({COMPLETE})")

ENGAGEMENT_BY_LIKES_BUCKET_SQL = ("SELECT CASE WHEN numbr_likes < 10 THEN '<10' ELSE '>10' END AS likes_buckets, "
                                  "avg(numbr_likes) AS avg_likes, avg(number_comments) AS avg_comments FROM posts GROUP BY 1")
LIKES_COMMENTS_FREQUENCY_SQL = "SELECT numbr_likes, number_comments, count(*) AS count FROM posts GROUP BY 1, 2"
ENGAGEMENT_BY_DATE_SQL = ("SELECT cts, avg(numbr_likes) AS avg_numbr_likes, avg(number_comments) AS avg_number_comments "
                          "FROM posts GROUP BY 1")
TOP_POSTS_SQL = ("SELECT post_id, numbr_likes, number_comments FROM posts "
                 "ORDER BY numbr_likes DESC NULLS LAST, number_comments DESC NULLS LAST, post_id ASC LIMIT 20")
TOP_PROFILES_SQL = ("SELECT profile_id, count(*) AS num_posts, CAST(sum(numbr_likes) AS BIGINT) AS total_likes FROM posts "
                    "GROUP BY 1 ORDER BY num_posts DESC, total_likes DESC NULLS LAST, profile_id ASC NULLS FIRST LIMIT 20")
POST_DESCRIPTIONS_SQL = "SELECT description FROM posts WHERE description IS NOT NULL"
NULL_COUNTS_SQL = ("SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [
    "sid", "sid_profile", "post_id", "profile_id", "location_id", "cts", "post_type", "description",
    "numbr_likes", "number_comments"]) + " FROM posts")
MERGE_POSTS_PROFILES_SQL = ("SELECT p.profile_id, p.sid_profile, p.post_id, p.location_id, p.post_type, p.numbr_likes, "
                            "p.number_comments, f.profile_name, f.firstname_lastname, f.following, f.followers, f.n_posts, "
                            "f.url, f.is_business_account FROM posts p JOIN profiles f ON p.profile_id = f.profile_id")
ENGAGEMENT_BY_PROFILE_SQL = (f"SELECT profile_name, avg(numbr_likes) AS avg_likes, avg(number_comments) AS avg_comments "
                             f"FROM ({MERGE_POSTS_PROFILES_SQL}) GROUP BY 1")
JOIN_LOOKUP_SQL = ("SELECT p.profile_id, p.sid, p.sid_profile, p.post_id, p.location_id, p.cts, p.post_type, p.description, "
                   "p.numbr_likes, p.number_comments, f.sid AS profile_sid FROM posts p JOIN profiles f "
                   "ON p.profile_id = f.profile_id")

_EPOCH = "strftime(make_timestamp(try_cast({c} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"

NORMALIZE_ITINERARIES_SQL = (
    "SELECT legId, split_part(searchDate, 'T', 1) AS searchDate, split_part(flightDate, 'T', 1) AS flightDate, "
    "startingAirport, destinationAirport, travelDuration, elapsedDays, isBasicEconomy, isRefundable, isNonStop, "
    "baseFare, totalFare, seatsRemaining, totalTravelDistance, segmentsAirlineCode, segmentsEquipmentDescription, "
    f"segmentsCabinCode, {_EPOCH.format(c='segmentsDepartureTimeEpochSeconds')} AS segmentsDepartureTime, "
    f"{_EPOCH.format(c='segmentsArrivalTimeEpochSeconds')} AS segmentsArrivalTime, "
    f"split_part(segmentsAirlineName, '||', 1) AS AirlineName, {SECS} AS travelDurationSeconds, "
    "split_part(segmentsDepartureAirportCode, '||', 1) AS DepartureAirportCode, "
    "split_part(segmentsArrivalAirportCode, '||', 1) AS ArrivalAirportCode, "
    "substring(fareBasisCode, 1, 1) AS FareClass, substring(fareBasisCode, 2) AS FareBasis FROM itineraries")

_NORM_COLUMNS = ["legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "travelDuration",
                 "elapsedDays", "isBasicEconomy", "isRefundable", "isNonStop", "baseFare", "totalFare",
                 "seatsRemaining", "totalTravelDistance", "segmentsAirlineCode", "segmentsEquipmentDescription",
                 "segmentsCabinCode", "segmentsDepartureTime", "segmentsArrivalTime", "AirlineName",
                 "travelDurationSeconds", "DepartureAirportCode", "ArrivalAirportCode", "FareClass", "FareBasis"]
_NORM_TEXT = {"legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "travelDuration",
              "segmentsAirlineCode", "segmentsEquipmentDescription", "segmentsCabinCode", "segmentsDepartureTime",
              "segmentsArrivalTime", "AirlineName", "DepartureAirportCode", "ArrivalAirportCode", "FareClass",
              "FareBasis"}
COMPLETE_NORMALIZED = (f"SELECT * FROM ({NORMALIZE_ITINERARIES_SQL}) WHERE "
                       + " AND ".join(f"{c} IS NOT NULL" + (f" AND {c} <> ''" if c in _NORM_TEXT else "")
                                      for c in _NORM_COLUMNS)
                       + " AND lower(CAST(baseFare AS VARCHAR)) <> 'nan' AND lower(CAST(totalFare AS VARCHAR)) <> 'nan'")
CLEAN_FARES_BY_ORIGIN_SQL = (f"SELECT startingAirport, avg(baseFare) AS avgBaseFare, avg(totalFare) AS avgTotalFare "
                             f"FROM ({COMPLETE_NORMALIZED}) GROUP BY 1")


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_pop({x}) * stddev_pop({y}) > 0 "
            f"THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END")


FARE_CORRELATION_SQL = f"SELECT {_corr('baseFare', 'totalFare')} AS corr FROM (SELECT DISTINCT * FROM ({COMPLETE_NORMALIZED}))"
DURATION_FARE_CORRELATION_SQL = f"SELECT {_corr('travelDurationSeconds', 'baseFare')} AS corr FROM ({COMPLETE_NORMALIZED})"
DISTANCE_FARE_CORRELATION_SQL = f"SELECT {_corr('totalTravelDistance', 'totalFare')} AS corr FROM ({COMPLETE})"
ENGAGEMENT_CORRELATION_SQL = (
    f"SELECT (SELECT {_corr('numbr_likes', 'number_comments')} FROM posts "
    f"WHERE numbr_likes IS NOT NULL AND number_comments IS NOT NULL) AS corr_pairwise, "
    f"(SELECT {_corr('coalesce(numbr_likes, 0)', 'coalesce(number_comments, 0)')} FROM posts) AS corr_zero_filled")


def _histogram(c: str) -> str:
    return (f"WITH v AS (SELECT CAST({c} AS DOUBLE) AS x FROM ({COMPLETE_NORMALIZED})), "
            "b AS (SELECT min(x) AS lo, max(x) AS hi FROM v), "
            "bins AS (SELECT CAST(i AS INTEGER) AS bin FROM b, range(0, CASE WHEN hi > lo THEN 10 ELSE 1 END) t(i) "
            "WHERE lo IS NOT NULL), "
            "counts AS (SELECT CAST(CASE WHEN hi > lo THEN least(floor((x - lo) / (hi - lo) * 10), 9) ELSE 0 END AS INTEGER) "
            "AS bin, count(*) AS n FROM v, b GROUP BY 1) "
            "SELECT bins.bin, lo + bins.bin * (hi - lo) / 10 AS lower, lo + (bins.bin + 1) * (hi - lo) / 10 AS upper, "
            "coalesce(n, 0) AS count FROM bins CROSS JOIN b LEFT JOIN counts ON bins.bin = counts.bin")


TOTAL_FARE_HISTOGRAM_SQL = _histogram("totalFare")
SEATS_HISTOGRAM_SQL = _histogram("seatsRemaining")

COMPLETE_ITINERARIES_SQL = f"SELECT *, {SECS} AS travelDurationSeconds FROM ({COMPLETE})"
DURATION_MINUTES_SQL = (f"SELECT * EXCLUDE (travelDuration), {SECS} AS travelDurationSeconds, "
                        f"CAST(trunc({SECS} / 60) AS BIGINT) AS durationMinutes FROM ({COMPLETE})")
DEDUPE_ITINERARIES_SQL = "SELECT DISTINCT * FROM itineraries"
SLOWEST_AIRLINE_SEQUENCES_SQL = (f"SELECT * FROM ({DURATION_BY_AIRLINE_SEQUENCE_SQL}) "
                                 f"ORDER BY avg_travelDuration DESC, segmentsAirlineNameArray ASC LIMIT 5")
TOP_CABIN_SEQUENCE_SQL = ("SELECT string_split(segmentsCabinCode, '||') AS segmentsCabinCodeArray, count(*) AS count "
                          "FROM itineraries GROUP BY 1 ORDER BY count DESC, segmentsCabinCodeArray ASC NULLS FIRST LIMIT 1")
TOP_EQUIPMENT_SEQUENCE_SQL = ("SELECT string_split(segmentsEquipmentDescription, '||') AS segmentsEquipmentDescriptionArray, "
                              "count(*) AS count FROM itineraries GROUP BY 1 "
                              "ORDER BY count DESC, segmentsEquipmentDescriptionArray ASC NULLS FIRST LIMIT 1")
ROLLING_DAILY_FARE_SQL = (f"SELECT flightDate, avg_totalFare, avg(avg_totalFare) OVER (ORDER BY flightDate ASC NULLS FIRST "
                          f"ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS rolling_avg_totalFare FROM ({FARE_BY_FLIGHT_DATE_SQL})")


def _describe(cols: list[str], table: str) -> str:
    parts = [f"SELECT '{c}' AS \"column\", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
             f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
             f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {table}" for c in cols]
    return " UNION ALL ".join(parts)


DESCRIBE_ENGAGEMENT_SQL = _describe(["numbr_likes", "number_comments"], "posts")
SUMMARY_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS p25, CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS p50, "
    f"CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS p75 FROM posts" for c in ["numbr_likes", "number_comments"])
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"column\", count(*) FILTER (WHERE {src} IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {src} IS NULL) / count(*) END AS null_percentage "
    f"FROM itineraries" for name, src in [
        ("legId", "legId"), ("searchDate", "searchDate"), ("flightDate", "flightDate"),
        ("startingAirport", "startingAirport"), ("destinationAirport", "destinationAirport"),
        ("fareBasisCode", "fareBasisCode"), ("travelDuration", "travelDuration"), ("elapsedDays", "elapsedDays"),
        ("isBasicEconomy", "isBasicEconomy"), ("isRefundable", "isRefundable"), ("isNonStop", "isNonStop"),
        ("baseFare", "baseFare"), ("totalFare", "totalFare"), ("seatsRemaining", "seatsRemaining"),
        ("totalTravelDistance", "totalTravelDistance"),
        ("durationInSecondsIntArray", "segmentsDurationInSeconds"), ("distanceIntArray", "segmentsDistance"),
        ("segmentsCabinCodeArray", "segmentsCabinCode"),
        ("segmentsEquipmentDescriptionArray", "segmentsEquipmentDescription"),
        ("segmentsAirlineCodeArray", "segmentsAirlineCode"), ("segmentsAirlineNameArray", "segmentsAirlineName"),
        ("segmentsDepartureAirportCodeArray", "segmentsDepartureAirportCode"),
        ("segmentsArrivalAirportCodeArray", "segmentsArrivalAirportCode"),
        ("segmentsArrivalTimeRawArray", "segmentsArrivalTimeRaw"),
        ("segmentsArrivalTimeEpochSecondsArray", "segmentsArrivalTimeEpochSeconds"),
        ("segmentsDepartureTimeRawArray", "segmentsDepartureTimeRaw"),
        ("segmentsDepartureTimeEpochSecondsArray", "segmentsDepartureTimeEpochSeconds")])
MERGE_POSTS_PROFILES_FULL_SQL = (
    "SELECT p.profile_id, p.cts AS df_cts, p.description AS df_description, p.sid AS df_sid, p.sid_profile, p.post_id, "
    "p.location_id, p.post_type, p.numbr_likes, p.number_comments, f.profile_name, f.firstname_lastname, f.following, "
    "f.followers, f.n_posts, f.url, f.cts AS pf_cts, f.description AS pf_description, f.is_business_account "
    "FROM posts p JOIN profiles f ON p.profile_id = f.profile_id")
ENGAGEMENT_BY_RECORD_SQL = (f"SELECT *, avg(numbr_likes) AS avg_likes, avg(number_comments) AS avg_comments "
                            f"FROM ({MERGE_POSTS_PROFILES_SQL}) GROUP BY ALL")

POSTS_WITH_PROFILE_THEN_SQL = """
SELECT p.sid, p.post_id, p.profile_id, p.cts, p.numbr_likes, p.number_comments, r.sid AS pf_sid, r.cts AS pf_cts,
       r.profile_name, r.following, r.followers, r.n_posts
FROM posts p LEFT JOIN (SELECT * FROM profiles WHERE cts IS NOT NULL
                        QUALIFY row_number() OVER (PARTITION BY profile_id, cts ORDER BY sid DESC) = 1) r
  ON r.profile_id = p.profile_id AND r.cts <= p.cts
QUALIFY row_number() OVER (PARTITION BY p.sid, p.post_id ORDER BY r.cts DESC NULLS LAST) = 1
"""

PROFILE_HISTORY_SQL = """
WITH days AS (
  SELECT *, row(profile_name, firstname_lastname, description, following, followers, n_posts, url, is_business_account) AS held
  FROM profiles WHERE profile_id IS NOT NULL AND cts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profile_id, cts ORDER BY sid DESC) = 1),
starts AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY profile_id ORDER BY cts)
  QUALIFY row_number() OVER w = 1 OR lag(held::VARCHAR) OVER w <> held::VARCHAR)
SELECT profile_id, cts AS valid_from, lead(cts) OVER (PARTITION BY profile_id ORDER BY cts) AS valid_to,
       profile_name, firstname_lastname, description, following, followers, n_posts, url, is_business_account
FROM starts
"""

STREAM_DISTINCT_POSTS_SQL = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY sid DESC) = 1"

PLANES_IN_THE_AIR_SQL = """
WITH flown AS (
  SELECT unnest(string_split(segmentsAirlineCode, '||')) AS airline, unnest(string_split(segmentsDepartureAirportCode, '||')) AS a,
         unnest(string_split(segmentsArrivalAirportCode, '||')) AS b,
         TRY_CAST(unnest(string_split(segmentsDepartureTimeEpochSeconds, '||')) AS BIGINT) AS t0,
         TRY_CAST(unnest(string_split(segmentsArrivalTimeEpochSeconds, '||')) AS BIGINT) AS t1
  FROM itineraries),
flights AS (SELECT DISTINCT * FROM flown WHERE airline <> '' AND t0 < t1),
departures AS (SELECT airline, floor(t0 / 86400.0)::BIGINT AS day, count(*) AS departures FROM flights GROUP BY ALL),
moments AS (
  SELECT airline, day, greatest(t0, day * 86400) AS t FROM departures JOIN flights USING (airline)
  WHERE t0 < (day + 1) * 86400 AND t1 > day * 86400
  UNION SELECT airline, day, day * 86400 FROM departures),
planes AS (
  SELECT m.airline, m.day, m.t, count(f.t0) AS planes
  FROM moments m LEFT JOIN flights f ON f.airline = m.airline AND f.t0 <= m.t AND f.t1 > m.t GROUP BY ALL)
SELECT airline AS airlineCode, DATE '1970-01-01' + day::INTEGER AS day, departures, max(planes) AS peak_planes,
       arg_min(t, (-planes, t)) AS peak_time
FROM planes JOIN departures USING (airline, day) GROUP BY ALL
"""

CHEAPEST_RETURN_TRIPS_SQL = """
WITH offers AS (
  SELECT TRY_CAST(searchDate AS DATE) AS d, startingAirport AS a, destinationAirport AS b, TRY_CAST(flightDate AS DATE) AS f, totalFare AS fare
  FROM itineraries
  WHERE regexp_full_match(searchDate, '\\d{4}-\\d\\d-\\d\\d') AND regexp_full_match(flightDate, '\\d{4}-\\d\\d-\\d\\d')
    AND totalFare::VARCHAR NOT IN ('nan', 'inf', '-inf'))
SELECT o.d AS searchDate, o.a AS startingAirport, o.b AS destinationAirport, o.f AS flightDate,
       arg_min(r.f, (r.fare, r.f)) AS return_flightDate, min(o.fare) AS outbound_totalFare, min(r.fare) AS return_totalFare,
       min(o.fare) + min(r.fare) AS trip_totalFare
FROM offers o JOIN offers r ON o.d = r.d AND o.a = r.b AND o.b = r.a AND r.f - o.f BETWEEN 1 AND 30
GROUP BY o.d, o.a, o.b, o.f
"""

REFERENCE_SQL: dict[str, str] = {
    "fare_by_origin": FARE_BY_ORIGIN_SQL,
    "fare_by_destination": FARE_BY_DESTINATION_SQL,
    "flights_by_origin": FLIGHTS_BY_ORIGIN_SQL,
    "flights_by_destination": FLIGHTS_BY_DESTINATION_SQL,
    "flights_by_route": FLIGHTS_BY_ROUTE_SQL,
    "flights_by_refundable": FLIGHTS_BY_REFUNDABLE_SQL,
    "row_count": ROW_COUNT_SQL,
    "nonstop_count": NONSTOP_COUNT_SQL,
    "refundable_count": REFUNDABLE_COUNT_SQL,
    "basic_economy_share": BASIC_ECONOMY_SHARE_SQL,
    "refundable_share": REFUNDABLE_SHARE_SQL,
    "nonstop_share": NONSTOP_SHARE_SQL,
    "base_fare_range": BASE_FARE_RANGE_SQL,
    "avg_seats": AVG_SEATS_SQL,
    "fares_by_cabin_sequence": FARES_BY_CABIN_SEQUENCE_SQL,
    "base_fare_by_code_sequence": BASE_FARE_BY_CODE_SEQUENCE_SQL,
    "seats_by_code_sequence": SEATS_BY_CODE_SEQUENCE_SQL,
    "elapsed_days_by_code_sequence": ELAPSED_DAYS_BY_CODE_SEQUENCE_SQL,
    "flights_by_code_sequence": FLIGHTS_BY_CODE_SEQUENCE_SQL,
    "flights_by_airline_sequence": FLIGHTS_BY_AIRLINE_SEQUENCE_SQL,
    "duration_by_airline_sequence": DURATION_BY_AIRLINE_SEQUENCE_SQL,
    "duration_by_airline": DURATION_BY_AIRLINE_SQL,
    "distance_by_airline": DISTANCE_BY_AIRLINE_SQL,
    "fares_by_airline": FARES_BY_AIRLINE_SQL,
    "top_airline": TOP_AIRLINE_SQL,
    "fare_by_flight_date": FARE_BY_FLIGHT_DATE_SQL,
    "base_fare_by_search_year_month": BASE_FARE_BY_SEARCH_YEAR_MONTH_SQL,
    "base_fare_by_search_month": BASE_FARE_BY_SEARCH_MONTH_SQL,
    "distinct_search_months": DISTINCT_SEARCH_MONTHS_SQL,
    "weekly_fares": WEEKLY_FARES_SQL,
    "flights_by_month": FLIGHTS_BY_MONTH_SQL,
    "flights_by_weekday": FLIGHTS_BY_WEEKDAY_SQL,
    "month_coverage": MONTH_COVERAGE_SQL,
    "flights_by_first_airline": FLIGHTS_BY_FIRST_AIRLINE_SQL,
    "fare_by_first_airline": FARE_BY_FIRST_AIRLINE_SQL,
    "duration_by_first_airline": DURATION_BY_FIRST_AIRLINE_SQL,
    "distance_by_cabin": DISTANCE_BY_CABIN_SQL,
    "flights_by_equipment": FLIGHTS_BY_EQUIPMENT_SQL,
    "flights_by_duration": FLIGHTS_BY_DURATION_SQL,
    "distinct_origins": DISTINCT_ORIGINS_SQL,
    "leg_totals": LEG_TOTALS_SQL,
    "leg_medians": LEG_MEDIANS_SQL,
    "flights_by_nonstop": FLIGHTS_BY_NONSTOP_SQL,
    "flights_by_airline_string": FLIGHTS_BY_AIRLINE_STRING_SQL,
    "base_fare_by_cabin_string": BASE_FARE_BY_CABIN_STRING_SQL,
    "fare_spread_by_airline_string": FARE_SPREAD_BY_AIRLINE_STRING_SQL,
    "segment_duration_by_airline_string": SEGMENT_DURATION_BY_AIRLINE_STRING_SQL,
    "fare_by_weekday": FARE_BY_WEEKDAY_SQL,
    "busiest_dates": BUSIEST_DATES_SQL,
    "describe_duration_text": DESCRIBE_DURATION_TEXT_SQL,
    "engagement_by_likes_bucket": ENGAGEMENT_BY_LIKES_BUCKET_SQL,
    "likes_comments_frequency": LIKES_COMMENTS_FREQUENCY_SQL,
    "engagement_by_date": ENGAGEMENT_BY_DATE_SQL,
    "top_posts": TOP_POSTS_SQL,
    "top_profiles": TOP_PROFILES_SQL,
    "post_descriptions": POST_DESCRIPTIONS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "merge_posts_profiles": MERGE_POSTS_PROFILES_SQL,
    "engagement_by_profile": ENGAGEMENT_BY_PROFILE_SQL,
    "join_lookup": JOIN_LOOKUP_SQL,
    "normalize_itineraries": NORMALIZE_ITINERARIES_SQL,
    "clean_fares_by_origin": CLEAN_FARES_BY_ORIGIN_SQL,
    "fare_correlation": FARE_CORRELATION_SQL,
    "duration_fare_correlation": DURATION_FARE_CORRELATION_SQL,
    "distance_fare_correlation": DISTANCE_FARE_CORRELATION_SQL,
    "engagement_correlation": ENGAGEMENT_CORRELATION_SQL,
    "total_fare_histogram": TOTAL_FARE_HISTOGRAM_SQL,
    "seats_histogram": SEATS_HISTOGRAM_SQL,
    "complete_itineraries": COMPLETE_ITINERARIES_SQL,
    "duration_minutes": DURATION_MINUTES_SQL,
    "dedupe_itineraries": DEDUPE_ITINERARIES_SQL,
    "slowest_airline_sequences": SLOWEST_AIRLINE_SEQUENCES_SQL,
    "top_cabin_sequence": TOP_CABIN_SEQUENCE_SQL,
    "top_equipment_sequence": TOP_EQUIPMENT_SEQUENCE_SQL,
    "rolling_daily_fare": ROLLING_DAILY_FARE_SQL,
    "describe_engagement": DESCRIBE_ENGAGEMENT_SQL,
    "summary_quartiles": SUMMARY_QUARTILES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "merge_posts_profiles_full": MERGE_POSTS_PROFILES_FULL_SQL,
    "engagement_by_record": ENGAGEMENT_BY_RECORD_SQL,
    "stream_fare_by_flight_date": FARE_BY_FLIGHT_DATE_SQL,
    "stream_flights_by_route": FLIGHTS_BY_ROUTE_SQL,
    "stream_engagement_by_date": ENGAGEMENT_BY_DATE_SQL,
    "stream_merge_posts_profiles": MERGE_POSTS_PROFILES_SQL,
    "posts_with_profile_then": POSTS_WITH_PROFILE_THEN_SQL,
    "profile_history": PROFILE_HISTORY_SQL,
    "stream_distinct_posts": STREAM_DISTINCT_POSTS_SQL,
    "planes_in_the_air": PLANES_IN_THE_AIR_SQL,
    "cheapest_return_trips": CHEAPEST_RETURN_TRIPS_SQL,
}
