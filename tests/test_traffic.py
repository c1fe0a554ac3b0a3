"""Forecasts beat last year's figures and ignore later rows; growth shows airports that fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import tables_dir
from tablecraft import jobs
from tablecraft.plans import aviation_reports, traffic


def test_forecast_beats_the_year_earlier_figure(spark):
    m = jobs.curate_movements(spark, tables_dir("sf0.1"))
    big = m.where("flight_date < '2022-05-01' AND airport IS NOT NULL").groupBy("airport").count().where("count >= 1000")
    rows = traffic.airport_movement_forecast(m).join(big, "airport", "left_semi")
    error = rows.agg(
        F.sum(F.abs(F.col("forecast") - F.col("movements"))).alias("model"),
        F.sum(F.abs(F.col("year_earlier") - F.col("movements"))).alias("naive"),
    ).first()
    assert error.model < 0.6 * error.naive, error


def test_forecast_is_complete_and_ignores_later_rows(spark):
    m = jobs.curate_movements(spark, tables_dir("odd"))
    full = traffic.airport_movement_forecast(m).collect()
    past = traffic.airport_movement_forecast(m.where("flight_date < '2022-05-01'")).collect()
    assert full and all(r.forecast >= 0 for r in full)
    assert {(r.airport, r.month, r.forecast) for r in full} == {(r.airport, r.month, r.forecast) for r in past}
    assert len(full) == 3 * len({r.airport for r in full})


def test_growth_keeps_airports_that_stopped_reporting(spark):
    # Made-up movements: BBB reports in 2021 only.
    rows = [("AAA", dt.date(2021, 3, 1), 5), ("BBB", dt.date(2021, 3, 2), 7), ("AAA", dt.date(2022, 3, 1), 6)]
    m = spark.createDataFrame(rows, "airport string, flight_date date, passengers int")
    got = {(r.airport, r.month.year): tuple(r)[2:] for r in aviation_reports.airport_monthly_growth(m).collect()}
    assert got == {
        ("AAA", 2021): (1, 5, None, None, None, None),
        ("BBB", 2021): (1, 7, None, None, None, None),
        ("AAA", 2022): (1, 6, 1, 5, 0, 1),
        ("BBB", 2022): (0, 0, 1, 7, -1, -7),
    }


def test_distance_is_unknown_without_both_positions(spark):
    row = spark.sql("SELECT 0D a, 0D b, 90D c, CAST(NULL AS DOUBLE) d")
    km = row.select(
        traffic.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("b")).alias("known"),
        traffic.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("unknown"),
    ).first()
    assert abs(km.known - 10007.543) < 0.001 and km.unknown is None
