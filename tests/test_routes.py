from farelens.operators.fares import fares_by_route


def test_fares_by_route_keeps_direction_and_null_keys(spark):
    rows = [("AAA", "BBB", 10.0, None), ("AAA", "BBB", None, 5.0), ("AAA", "BBB", 20.0, 7.0), ("BBB", "AAA", 1.0, 2.0), (None, "AAA", None, 3.0)]
    raw = spark.createDataFrame(rows, "startingAirport string, destinationAirport string, baseFare double, totalFare double")
    got = {tuple(r) for r in fares_by_route(raw).collect()}
    assert got == {("AAA", "BBB", 15.0, 6.0), ("BBB", "AAA", 1.0, 2.0), (None, "AAA", None, 3.0)}
