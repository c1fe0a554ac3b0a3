"""Traffic analyses over curated movements: passenger-kilometres, silent airports, forecasts.

Each analysis first reduces movements to days, months or routes; all later steps work on those.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import month_start
from tablecraft.functions.numbers import text_to_float
from tablecraft.operators import drop_placeholders, enrich_with_lookup, filter_equals, node_importance
from tablecraft.plans.aviation import TAKE_OFF, with_curated
from tablecraft.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0

# First month that the forecast covers, and the months it covers.
FORECAST_START = dt.date(2022, 5, 1)
FORECAST_MONTHS = 3


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between two positions in degrees; NULL if one is unknown."""
    lat_half = F.sin(F.radians(lat2 - lat1) / 2)
    lon_half = F.sin(F.radians(lon2 - lon1) / 2)
    chord = lat_half * lat_half + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_half * lon_half
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def _positions(airports: DataFrame) -> DataFrame:
    """One position per airport code with readable degrees, written with a point or a comma."""
    lat, lon = (text_to_float(F.translate(F.col(c), ",", "."), "double") for c in ("latitude", "longitude"))
    read = airports.select("airport", F.struct(lat.alias("lat"), lon.alias("lon")).alias("position"))
    read = read.where(F.col("position.lat").isNotNull() & F.col("position.lon").isNotNull())
    return read.groupBy("airport").agg(F.min("position").alias("position"))


def airline_passenger_km(m: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline and month: take-offs, those between two airfields of known position, and
    the passenger-kilometres flown on these (NULL when there are none).

    Take-offs are summed per route before positions are attached.
    """
    flights = drop_placeholders(filter_equals(m, "movement_type", TAKE_OFF), "airline")
    routes = (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy("airline", month_start("flight_date").alias("month"), "airport", "other_airport")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("passengers").alias("passengers"))
    )
    positions = _positions(airports)
    for end, name in (("airport", "origin"), ("other_airport", "destination")):
        named = positions.select("airport", F.col("position").alias(name))
        routes = enrich_with_lookup(routes, named, end, "airport", [name], how="left")
    km = great_circle_km(*(F.col(c) for c in ("origin.lat", "origin.lon", "destination.lat", "destination.lon")))
    return (
        routes.withColumn("km", km)
        .groupBy("airline", "month")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum(F.when(F.col("km").isNotNull(), F.col("flights")).otherwise(0)).alias("measured_flights"),
            F.sum(F.col("passengers") * F.col("km")).alias("passenger_km"),
        )
    )


def airport_silent_periods(m: DataFrame) -> DataFrame:
    """Longest runs of days without a movement, per airport, from its first day with one up to
    the latest day that any airport reported. ``ongoing`` marks runs that reach that day."""
    days = m.where(F.col("airport").isNotNull() & F.col("flight_date").isNotNull())
    days = days.select("airport", "flight_date").distinct()
    latest = days.agg(F.max("flight_date")).scalar()
    next_day = F.lead("flight_date").over(Window.partitionBy("airport").orderBy("flight_date"))
    gaps = days.withColumn("next_day", next_day).withColumn("latest", latest)
    first_day = F.date_add("flight_date", 1)
    last_day = F.coalesce(F.date_sub("next_day", 1), F.col("latest"))
    return gaps.select(
        "airport",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        (F.datediff(last_day, first_day) + 1).alias("days"),
        F.col("next_day").isNull().alias("ongoing"),
    ).where(F.col("days") > 0)


def _months_before(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def airport_movement_forecast(
    m: DataFrame, start: dt.date = FORECAST_START, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Movements forecast per airport for the ``months`` months from ``start`` (a month's first
    day), next to what happened and to the same month a year earlier. ``months`` is at most 12.

    The forecast is the year-earlier month times the airport's growth: its last three months
    before ``start`` over the same months a year before. An airport without traffic in those
    earlier months gets the mean of its last three months. Only rows before ``start`` are used.
    """
    if not 1 <= months <= 12:
        raise ValueError("months must be from 1 to 12")
    monthly = (
        m.where(F.col("airport").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("airport", month_start("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("movements"))
    )

    def total(first: dt.date, end: dt.date) -> Column:
        inside = (F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(end))
        return F.sum(F.when(inside, F.col("movements")).otherwise(0))

    targets = [_months_before(start, -i) for i in range(months)]
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("month"),
                total(t, _months_before(t, -1)).alias("movements"),
                total(_months_before(t, 12), _months_before(t, 11)).alias("year_earlier"),
            )
            for t in targets
        ]
    )
    airports = monthly.groupBy("airport").agg(
        F.min("month").alias("first_month"),
        total(_months_before(start, 3), start).alias("recent"),
        total(_months_before(start, 15), _months_before(start, 12)).alias("recent_year_earlier"),
        rows.alias("rows"),
    )
    known = airports.where(F.col("first_month") < F.lit(start))
    growth = F.col("recent") / F.nullif(F.col("recent_year_earlier"), F.lit(0))
    return known.select("airport", "recent", "recent_year_earlier", F.inline("rows")).select(
        "airport",
        "month",
        "movements",
        "year_earlier",
        F.coalesce(F.col("year_earlier") * growth, F.col("recent") / 3).alias("forecast"),
    )


# DuckDB reference SQL over the raw tables, used by the tests to check the Spark plans.

def airport_importance(m: DataFrame) -> DataFrame:
    """(code, score): how often one who keeps taking flights, each as likely as any other, is at each airport.

    Take-offs are counted per route first; the rounds work on routes.
    """
    ends = (F.col("airport").isNotNull()) & F.col("other_airport").isNotNull() & (F.col("airport") != F.col("other_airport"))
    flights = filter_equals(m, "movement_type", TAKE_OFF).where(ends)
    routes = flights.groupBy("airport", "other_airport").agg(F.count(F.lit(1)).alias("flights"))
    return node_importance(routes, "airport", "other_airport", "flights")


def nearest_active_airfields(m: DataFrame, airports: DataFrame, count: int = 3) -> DataFrame:
    """For each airfield without movements the ``count`` nearest with some: (airport, rank, nearest, distance_km).

    Positions are points of a sphere in space, which is cut into cubes. A search looks at the cube of an
    airfield and those around it, which hold all points up to a cube's side away. Airfields with too few
    neighbours within that distance search again with cubes of twice the side.
    """
    checkpoint_root(m.sparkSession)
    active = m.select("airport").distinct().withColumn("active", F.lit(True))
    lat, lon = F.radians("position.lat"), F.radians("position.lon")
    points = _positions(airports).join(active, "airport", "left").select(
        "airport", "position", "active", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    points = points.checkpoint()
    waiting = points.where("active is null")
    targets = points.where("active").select(F.col("airport").alias("nearest"), F.col("position").alias("there"), "x", "y", "z")
    by_distance = Window.partitionBy("airport").orderBy("distance_km", "nearest")
    km = great_circle_km(F.col("position.lat"), F.col("position.lon"), F.col("there.lat"), F.col("there.lon"))
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    found, side = None, 1 / 64
    while True:
        cube = lambda c: F.floor(F.col(c) / side)
        cells = targets.select("nearest", "there", cube("x").alias("i"), cube("y").alias("j"), cube("z").alias("k"))
        seeking = waiting
        for c, name in (("x", "i"), ("y", "j"), ("z", "k")):
            seeking = seeking.withColumn("step", F.explode(around)).withColumn(name, cube(c) + F.col("step"))
        ranked = seeking.join(cells, ["i", "j", "k"]).withColumn("distance_km", km).withColumn("rank", F.row_number().over(by_distance))
        # The arc above a chord of one side; a little less, so that rounding can't hide a neighbour.
        sure = 2 * EARTH_RADIUS_KM * math.asin(min(side / 2, 1.0)) * (1 - 1e-9)
        enough = F.lit(True) if side > 2 else F.col("distance_km") <= sure
        near = ranked.where((F.col("rank") <= count) & enough).select("airport", "rank", "nearest", "distance_km")
        done = near.groupBy("airport").count().where(F.col("count") == count)
        settled = (near if side > 2 else near.join(done, "airport", "left_semi")).checkpoint()
        found = settled if found is None else found.unionByName(settled)
        waiting = waiting.join(settled, "airport", "left_anti").checkpoint()
        if side > 2 or waiting.isEmpty():
            return found
        side *= 2


def traffic_subtotals(m: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements and passengers by province, airline and month with all subtotals.

    ``all_provinces``, ``all_airlines`` and ``all_months`` mark the columns that a row sums over. Movements are
    summed per airport, airline and month first, so only these sums are grouped eight ways.
    """
    sums = m.groupBy("airport", "airline", month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("passengers").alias("passengers")
    )
    placed = enrich_with_lookup(sums, airports, "airport", "airport", ["province"], how="left")
    return placed.cube("province", "airline", "month").agg(
        (F.grouping("province") == 1).alias("all_provinces"),
        (F.grouping("airline") == 1).alias("all_airlines"),
        (F.grouping("month") == 1).alias("all_months"),
        F.sum("movements").alias("movements"),
        F.sum("passengers").alias("passengers"),
    )


AIRLINE_PASSENGER_KM_SQL = with_curated("""
, read AS (
    SELECT airport, TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) AS lon
    FROM airports
), positions AS (
    SELECT airport, MIN({'lat': lat, 'lon': lon}) AS p FROM read
    WHERE isfinite(lat) AND isfinite(lon) GROUP BY airport
), flights AS (
    SELECT m.airline, CAST(date_trunc('month', m.flight_date) AS DATE) AS month, m.passengers,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.p.lat - o.p.lat) / 2), 2)
             + cos(radians(o.p.lat)) * cos(radians(d.p.lat)) * pow(sin(radians(d.p.lon - o.p.lon) / 2), 2)
           ))) * CASE WHEN o.p IS NULL OR d.p IS NULL THEN NULL ELSE 1 END AS km
    FROM movements m
    LEFT JOIN positions o ON m.airport = o.airport
    LEFT JOIN positions d ON m.other_airport = d.airport
    WHERE m.movement_type = 'Despegue' AND m.flight_date IS NOT NULL
      AND m.airline IS NOT NULL AND m.airline NOT IN ('', '0')
)
SELECT airline, month, COUNT(*) AS flights, COUNT(km) AS measured_flights, SUM(passengers * km) AS passenger_km
FROM flights GROUP BY ALL
""")

AIRPORT_SILENT_PERIODS_SQL = with_curated("""
, seen AS (
    SELECT DISTINCT airport, flight_date AS day FROM movements
    WHERE airport IS NOT NULL AND flight_date IS NOT NULL
), latest AS (SELECT MAX(day) AS day FROM seen
), calendar AS (
    SELECT airport, CAST(unnest(generate_series(MIN(day), (SELECT day FROM latest), INTERVAL 1 DAY)) AS DATE) AS day
    FROM seen GROUP BY airport
), silent AS (
    SELECT airport, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY airport ORDER BY day) AS INTEGER) AS run
    FROM calendar ANTI JOIN seen USING (airport, day)
)
SELECT airport, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(day) = (SELECT day FROM latest) AS ongoing
FROM silent GROUP BY airport, run
""")

NEAREST_ACTIVE_AIRFIELDS_SQL = with_curated("""
, read AS (
    SELECT airport, TRY_CAST(trim(replace(latitude, ',', '.')) AS DOUBLE) AS lat, TRY_CAST(trim(replace(longitude, ',', '.')) AS DOUBLE) AS lon
    FROM airports
), placed AS (
    SELECT *, airport IN (SELECT airport FROM movements WHERE airport IS NOT NULL) AS active
    FROM read WHERE isfinite(lat) AND isfinite(lon)
), pairs AS (
    SELECT a.airport, b.airport AS nearest, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM placed a JOIN placed b ON NOT a.active AND b.active
)
SELECT airport, CAST(ROW_NUMBER() OVER (PARTITION BY airport ORDER BY distance_km, nearest) AS INTEGER) AS rank, nearest, distance_km
FROM pairs QUALIFY rank <= 3
""")

TRAFFIC_SUBTOTALS_SQL = with_curated("""
, placed AS (
    SELECT a.province, m.airline, CAST(date_trunc('month', m.flight_date) AS DATE) AS month, m.passengers
    FROM movements m LEFT JOIN airports a USING (airport)
)
SELECT province, airline, month, GROUPING(province) = 1 AS all_provinces, GROUPING(airline) = 1 AS all_airlines,
       GROUPING(month) = 1 AS all_months, COUNT(*) AS movements, CAST(SUM(passengers) AS BIGINT) AS passengers
FROM placed GROUP BY CUBE (province, airline, month)
""")
