"""Report semantics on small hand-built curated rows, including odd and empty inputs."""

from __future__ import annotations

import datetime as dt

from tablecraft.plans import aviation_reports as reports
from tablecraft.plans import rentals

MOVEMENT_SCHEMA = (
    "flight_date date, time_utc string, flight_class string, flight_scope string, movement_type string, "
    "airport string, other_airport string, airline string, aircraft string, passengers int"
)
D = dt.date(2022, 1, 10)

# All rows below are made up for the tests.


def _movements(spark, rows):
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA)


def _row(date=D, time="10:00", kind="Despegue", airport="AEP", other="COR", airline="X", aircraft="A1", pax=10):
    return (date, time, "Regular", "Domestico", kind, airport, other, airline, aircraft, pax)


def test_empty_input_gives_zero_count_null_sum_and_no_groups(spark):
    empty = _movements(spark, [])
    assert reports.departure_count(empty).collect()[0].departures == 0
    assert reports.airline_passengers(empty).collect()[0].total_passengers is None
    assert reports.top_airlines(empty).collect() == []


def test_top_airlines_drops_placeholders_and_ranks_null_totals_last(spark):
    rows = [
        _row(airline=None, pax=500), _row(airline="", pax=500), _row(airline="0", pax=500),
        _row(airline=" ", pax=1), _row(airline="B", pax=None), _row(airline="A", pax=7),
        _row(airline="C", pax=7), _row(airline="D", pax=9), _row(airline="D", pax=None),
        _row(date=dt.date(2022, 7, 1), airline="E", pax=1000), _row(date=None, airline="F", pax=1000),
    ]
    got = [tuple(r) for r in reports.top_airlines(_movements(spark, rows)).collect()]
    assert got == [("D", 9), ("A", 7), ("C", 7), (" ", 1), ("B", None)]


def test_movement_log_routes_codes_by_type(spark):
    rows = [_row(kind="Despegue"), _row(kind="Aterrizaje", airport="COR", other="AEP"), _row(kind="despegue"), _row(kind=None)]
    got = sorted((tuple(r)[2:6] for r in reports.movement_log(_movements(spark, rows)).collect()), key=str)
    assert got == sorted([("AEP", "COR", None, None), (None, None, "COR", "AEP"), (None,) * 4, (None,) * 4], key=str)


def test_hourly_profile_treats_bad_clock_text_as_null_hour(spark):
    rows = [_row(time="24:00"), _row(time="7:5"), _row(time=None), _row(time="07:05"), _row(time="07:59")]
    got = {r.hour: r.movements for r in reports.airport_hourly_profile(_movements(spark, rows)).collect()}
    assert got == {None: 3, 7: 2}


def test_day_balance_counts_only_exact_types(spark):
    rows = [_row(kind="Despegue"), _row(kind="Despegue"), _row(kind="Aterrizaje"), _row(kind="ATERRIZAJE"), _row(kind=None, airport=None)]
    got = {(r.airport, r.departures, r.arrivals, r.net) for r in reports.airport_day_balance(_movements(spark, rows)).collect()}
    assert got == {("AEP", 2, 1, 1), (None, 0, 0, 0)}


RENTAL_SCHEMA = (
    "fuel_type string, rating int, trips_taken int, review_count int, city string, state_name string, "
    "owner_id bigint, daily_rate int, make string, model string, model_year int"
)


def test_eco_counts_match_exact_labels_only(spark):
    rows = [
        ("ELECTRIC", 4, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
        ("ELECTRIC ", 5, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
        ("electric", 5, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
        ("HYBRID", 3, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
        ("HYBRID", 5, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
        (None, 5, 1, 1, "c", "S", 1, 50, "m", "x", 2015),
    ]
    r = spark.createDataFrame(rows, RENTAL_SCHEMA)
    assert rentals.eco_rental_count(r).collect()[0].rentals == 2
    assert rentals.eco_rental_count_as_written(r).collect()[0].rentals == 1
