"""Reports over curated movements (and the curated airports register).

Every report is a lazy DataFrame. Filters reach the scan; aggregations combine partially
before their single shuffle; rankings cut each partition to its top rows before merging.
Spark broadcasts the register while it is small, so movements don't shuffle for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import hour_of_day, month_start, name_key
from tablecraft.operators import (
    approx_distinct_count,
    approx_quantile,
    connected_components,
    count_by,
    count_rows,
    drop_null_rows,
    drop_placeholders,
    enrich_with_lookup,
    filter_date_range,
    filter_equals,
    filter_in,
    first_by_largest,
    hop_distance,
    route_by_case,
    sum_by,
    sum_column,
    top_k,
    top_k_per_group,
    undirected_edges,
)
from tablecraft.operators.filters import PLACEHOLDERS
from tablecraft.plans.aviation import LANDING, MOVEMENT_COLUMNS, TAKE_OFF, with_curated

# Report defaults: the flag carrier and the airports of the Buenos Aires area.
FLAG_CARRIER = "AEROLINEAS ARGENTINAS SA"
BUENOS_AIRES_CODES = ("EZE", "AEP", "EPA", "FDO", "LPG")
HUB_AIRPORT = "AEP"

# Date windows the standard reports cover.
HOLIDAY_SEASON = (dt.date(2021, 12, 1), dt.date(2022, 1, 31))
EIGHTEEN_MONTHS = (dt.date(2021, 1, 1), dt.date(2022, 6, 30))
FIRST_HALF_2022 = (dt.date(2022, 1, 1), dt.date(2022, 6, 30))

_LISTING_COLUMNS = ["flight_date", "time_utc", "movement_type", "airport", "other_airport", "passengers"]


def departure_count(m: DataFrame, start=HOLIDAY_SEASON[0], end=HOLIDAY_SEASON[1]) -> DataFrame:
    """Number of take-offs dated within [start, end]; one row, 0 when none."""
    take_offs = filter_equals(filter_date_range(m, "flight_date", start, end), "movement_type", TAKE_OFF)
    return count_rows(take_offs, "departures")


def airline_passengers(
    m: DataFrame, airline: str = FLAG_CARRIER, start=EIGHTEEN_MONTHS[0], end=EIGHTEEN_MONTHS[1]
) -> DataFrame:
    """Total passengers of one airline (exact spelling) over [start, end], both movement types."""
    rows = filter_equals(filter_date_range(m, "flight_date", start, end), "airline", airline)
    return sum_column(rows, "passengers", "total_passengers")


def movement_log(m: DataFrame, start=FIRST_HALF_2022[0], end=FIRST_HALF_2022[1]) -> DataFrame:
    """Movements within [start, end], newest date first, with codes split by movement type.

    A take-off fills the departure pair (its airport and where it went); a landing fills the
    arrival pair (its airport and where it came from).
    """
    rows = filter_date_range(m, "flight_date", start, end)
    routed = route_by_case(
        rows,
        "movement_type",
        {
            TAKE_OFF: {"departure_airport": "airport", "departure_to": "other_airport"},
            LANDING: {"arrival_airport": "airport", "arrival_from": "other_airport"},
        },
        keep=["flight_date", "time_utc", "passengers"],
    )
    ordered = routed.select(
        "flight_date",
        "time_utc",
        "departure_airport",
        "departure_to",
        "arrival_airport",
        "arrival_from",
        "passengers",
    )
    # A unique row tie-breaker lets the range partitioner split a day (or a run of copies)
    # holding a large share of the rows over several sort tasks.
    return ordered.orderBy(F.col("flight_date").desc_nulls_last(), F.monotonically_increasing_id())


def departures(m: DataFrame) -> DataFrame:
    """Every take-off with its date, time, airports and passengers."""
    return filter_equals(m, "movement_type", TAKE_OFF).select(*_LISTING_COLUMNS)


def arrivals(m: DataFrame) -> DataFrame:
    """Every landing with its date, time, airports and passengers."""
    return filter_equals(m, "movement_type", LANDING).select(*_LISTING_COLUMNS)


def top_airlines(
    m: DataFrame, start=EIGHTEEN_MONTHS[0], end=EIGHTEEN_MONTHS[1], k: int = 10
) -> DataFrame:
    """The k airlines with most passengers over [start, end], placeholder names excluded.

    Names group exactly as spelt; a NULL total ranks last; ties go to the smaller name.
    """
    rows = drop_placeholders(filter_date_range(m, "flight_date", start, end), "airline")
    totals = sum_by(rows, ["airline"], "passengers", "total_passengers")
    return top_k(totals, "total_passengers", k, tie_keys=["airline"])


def top_aircraft(
    m: DataFrame,
    codes: Sequence[str] = BUENOS_AIRES_CODES,
    start=EIGHTEEN_MONTHS[0],
    end=EIGHTEEN_MONTHS[1],
    k: int = 10,
    on: str = "other_airport",
) -> DataFrame:
    """The k aircraft models with most take-offs whose ``on`` code is one of ``codes``.

    With the default ``on='other_airport'`` these are flights bound for those airports;
    ``on='airport'`` counts flights leaving them.
    """
    rows = filter_equals(filter_date_range(m, "flight_date", start, end), "movement_type", TAKE_OFF)
    rows = drop_placeholders(filter_in(rows, on, codes), "aircraft")
    counts = rows.groupBy("aircraft").agg(F.count(F.lit(1)).alias("departures"))
    return top_k(counts, "departures", k, tie_keys=["aircraft"])


def top_aircraft_from_airport(
    m: DataFrame,
    codes: Sequence[str] = BUENOS_AIRES_CODES,
    start=EIGHTEEN_MONTHS[0],
    end=EIGHTEEN_MONTHS[1],
    k: int = 10,
) -> DataFrame:
    """The k aircraft models with most take-offs from the given airports."""
    return top_aircraft(m, codes, start, end, k, on="airport")


def drop_placeholder_aircraft(m: DataFrame) -> DataFrame:
    """Movements whose aircraft label is present and not a placeholder ('' or '0')."""
    return drop_placeholders(m, "aircraft").select(*MOVEMENT_COLUMNS)


def movements_with_airports(m: DataFrame, airports: DataFrame) -> DataFrame:
    """Each movement with its reporting airfield's name, province and traffic class.

    Unmatched airports keep the movement with NULL register columns.
    """
    register = airports.select("airport", F.col("name").alias("airport_name"), "province", "traffic")
    joined = enrich_with_lookup(
        m, register, "airport", "airport", ["airport_name", "province", "traffic"], how="left"
    )
    return joined.select(
        "flight_date",
        "movement_type",
        "airport",
        "other_airport",
        "airline",
        "passengers",
        "airport_name",
        "province",
        "traffic",
    )


def passengers_by_province_month(m: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements and passengers per province of the reporting airfield and month."""
    dated = m.where(F.col("flight_date").isNotNull()).select(
        "airport", month_start("flight_date").alias("month"), "passengers"
    )
    joined = enrich_with_lookup(dated, airports, "airport", "airport", ["province"], how="left")
    return joined.groupBy("province", "month").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("passengers").alias("passengers"),
    )


def airport_day_balance(m: DataFrame) -> DataFrame:
    """Take-offs, landings and their difference per airport and day."""
    dated = m.where(F.col("flight_date").isNotNull())
    counted = dated.groupBy("airport", "flight_date").agg(
        F.count(F.when(F.col("movement_type") == TAKE_OFF, 1)).alias("departures"),
        F.count(F.when(F.col("movement_type") == LANDING, 1)).alias("arrivals"),
    )
    return counted.withColumn("net", F.col("departures") - F.col("arrivals"))


def route_passenger_totals(m: DataFrame) -> DataFrame:
    """Take-offs and passengers per directed route (reporting airfield to the other end)."""
    take_offs = filter_equals(m, "movement_type", TAKE_OFF)
    return take_offs.groupBy("airport", "other_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("passengers").alias("passengers"),
    )


def airline_monthly_rank(m: DataFrame, k: int = 3) -> DataFrame:
    """The leading airlines by passengers in each month, ties sharing a rank."""
    rows = drop_placeholders(m.where(F.col("flight_date").isNotNull()), "airline")
    monthly = rows.groupBy(month_start("flight_date").alias("month"), "airline").agg(
        F.sum(F.coalesce(F.col("passengers"), F.lit(0))).alias("passengers")
    )
    return top_k_per_group(monthly, ["month"], "passengers", k).select(
        "month", "airline", "passengers", "rank"
    )


def airport_hourly_profile(m: DataFrame) -> DataFrame:
    """Movements per airport and UTC hour; an unreadable time is a NULL hour."""
    return m.groupBy("airport", hour_of_day("time_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("movements")
    )


def busiest_day_per_airport(m: DataFrame) -> DataFrame:
    """For each airport, the day with most movements; the earliest such day on a tie."""
    rows = drop_null_rows(m, ["airport", "flight_date"])
    daily = count_by(rows, ["airport", "flight_date"], "movements")
    return first_by_largest(daily, ["airport"], "movements", "flight_date", ["flight_date", "movements"])


def top_aircraft_per_airport(m: DataFrame, k: int = 3) -> DataFrame:
    """The aircraft models with most take-offs at each airport, ties sharing a rank."""
    rows = drop_placeholders(filter_equals(m, "movement_type", TAKE_OFF), "aircraft")
    counts = rows.groupBy("airport", "aircraft").agg(F.count(F.lit(1)).alias("departures"))
    return top_k_per_group(counts, ["airport"], "departures", k).select(
        "airport", "aircraft", "departures", "rank"
    )


def distinct_aircraft_by_airline(m: DataFrame) -> DataFrame:
    """Approximate number of distinct aircraft models per airline, from mergeable sketches."""
    rows = drop_placeholders(m, "airline")
    valid_aircraft = F.when(~F.col("aircraft").isin(*PLACEHOLDERS), F.col("aircraft"))
    return (
        rows.select("airline", valid_aircraft.alias("aircraft"))
        .groupBy("airline")
        .agg(approx_distinct_count("aircraft").alias("aircraft_models"))
    )


def passenger_quantiles_by_airport(m: DataFrame) -> DataFrame:
    """Exact movement count and approximate median and 95th percentile of passengers per airport."""
    return m.groupBy("airport").agg(
        F.count(F.lit(1)).alias("movements"),
        approx_quantile("passengers", 0.5).alias("median_passengers"),
        approx_quantile("passengers", 0.95).alias("p95_passengers"),
    )


def route_edges(m: DataFrame) -> DataFrame:
    """The undirected route graph: both directions of every distinct airport pair flown."""
    return undirected_edges(m, "airport", "other_airport")


def airport_hop_distance(m: DataFrame, start: str = HUB_AIRPORT) -> DataFrame:
    """Fewest route hops from ``start`` to every airport reachable from it."""
    return hop_distance(route_edges(m), start).select("code", "hops")


def airport_route_components(m: DataFrame) -> DataFrame:
    """Connected route networks, each labelled by its smallest airport code, with their sizes."""
    return connected_components(route_edges(m))


def orphan_airport_codes(m: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used at either end of movements that the register does not know, with use counts.

    Codes are counted per movement column first (a partial aggregation), so only distinct
    codes meet the register in the anti-join.
    """
    ends = m.select(
        F.explode(F.array(F.col("airport"), F.col("other_airport"))).alias("code")
    ).where(F.col("code").isNotNull())
    used = ends.groupBy("code").agg(F.count(F.lit(1)).alias("movements"))
    known = airports.select(F.col("airport").alias("code"))
    return used.join(known, "code", "left_anti")


def airline_name_variants(m: DataFrame) -> DataFrame:
    """Airlines spelt several ways: names equal after dropping case, accents and punctuation.

    Spellings are counted first, so the Unicode key is computed once per distinct spelling.
    """
    spellings = (
        m.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    keyed = spellings.withColumn("name_key", name_key("airline"))
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("movements").alias("movements"),
    )
    return grouped.where(F.col("spellings") >= 2)


def flight_class_monthly(m: DataFrame) -> DataFrame:
    """Movements and passengers per flight class (as spelt, NULL a group) and month, dated
    movements only; passengers skip NULLs and are NULL when all are."""
    dated = m.where(F.col("flight_date").isNotNull())
    return dated.groupBy("flight_class", month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("passengers").alias("passengers"),
    )


def route_monthly_balance(m: DataFrame) -> DataFrame:
    """Per directed route (origin, destination) and month: take-offs the origin reported
    towards the destination, landings the destination reported from the origin, and their
    difference. A gap shows two airfields reporting the same traffic inconsistently.
    """
    rows = filter_in(m, "movement_type", [TAKE_OFF, LANDING]).where(
        F.col("flight_date").isNotNull() & F.col("airport").isNotNull() & F.col("other_airport").isNotNull()
    )
    leaves = F.col("movement_type") == TAKE_OFF
    counts = rows.groupBy(
        F.when(leaves, F.col("airport")).otherwise(F.col("other_airport")).alias("origin"),
        F.when(leaves, F.col("other_airport")).otherwise(F.col("airport")).alias("destination"),
        month_start("flight_date").alias("month"),
    ).agg(F.count_if(leaves).alias("departures"), F.count_if(~leaves).alias("arrivals"))
    return counts.withColumn("gap", F.col("departures") - F.col("arrivals"))


def airline_route_share(m: DataFrame) -> DataFrame:
    """Each airline's share of take-offs per directed route and month.

    Over dated take-offs with both ends and a real airline name. Counts are aggregated to
    (route, month, airline) first; the route total is a window over those few rows, so no
    group of movement rows is ever gathered in one place.
    """
    rows = drop_placeholders(
        filter_equals(m, "movement_type", TAKE_OFF).where(
            F.col("flight_date").isNotNull() & F.col("airport").isNotNull() & F.col("other_airport").isNotNull()
        ),
        "airline",
    )
    counts = rows.groupBy(
        F.col("airport").alias("origin"),
        F.col("other_airport").alias("destination"),
        month_start("flight_date").alias("month"),
        "airline",
    ).agg(F.count(F.lit(1)).alias("departures"))
    route = Window.partitionBy("origin", "destination", "month")
    return counts.withColumn("share", F.col("departures") / F.sum("departures").over(route))


def airport_monthly_growth(m: DataFrame) -> DataFrame:
    """Per airport and month: movements and passengers, and the same figures a year
    earlier (NULL when the airport reported nothing that month) with the change.

    An airport that reported a year earlier but not in this month has a row with zero
    movements and passengers, as long as any airport reported in this month. Each monthly
    figure is handed to its own month and to the one a year later, so movements are read once.
    """
    dated = m.where(F.col("flight_date").isNotNull() & F.col("airport").isNotNull())
    monthly = dated.groupBy("airport", month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("passengers").alias("passengers"),
    )
    figures = F.struct("movements", "passengers")
    nothing = F.lit(None)
    uses = F.array(
        F.struct(F.col("month"), figures.alias("now"), nothing.alias("before")),
        F.struct(F.add_months("month", 12).alias("month"), nothing.alias("now"), figures.alias("before")),
    )
    paired = (
        monthly.select("airport", F.inline(uses))
        .groupBy("airport", "month")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    reported = F.count("now").over(Window.partitionBy("month"))
    rows = paired.withColumn("reported", reported).where(F.col("reported") > 0)
    silent = F.col("now").isNull()
    return rows.select(
        "airport",
        "month",
        F.when(silent, F.lit(0)).otherwise(F.col("now.movements")).alias("movements"),
        F.when(silent, F.lit(0)).otherwise(F.col("now.passengers")).alias("passengers"),
        F.col("before.movements").alias("movements_year_before"),
        F.col("before.passengers").alias("passengers_year_before"),
    ).withColumns(
        {
            "movement_change": F.col("movements") - F.col("movements_year_before"),
            "passenger_change": F.col("passengers") - F.col("passengers_year_before"),
        }
    )


# DuckDB reference SQL over the raw tables, used by the tests to check the Spark plans.

DEPARTURE_COUNT_SQL = with_curated("""
SELECT COUNT(*) AS departures FROM movements
WHERE flight_date BETWEEN DATE '2021-12-01' AND DATE '2022-01-31' AND movement_type = 'Despegue'
""")

AIRLINE_PASSENGERS_SQL = with_curated("""
SELECT CAST(SUM(passengers) AS BIGINT) AS total_passengers FROM movements
WHERE flight_date BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
  AND airline = 'AEROLINEAS ARGENTINAS SA'
""")

MOVEMENT_LOG_SQL = with_curated("""
SELECT flight_date, time_utc,
       CASE WHEN movement_type = 'Despegue' THEN airport END AS departure_airport,
       CASE WHEN movement_type = 'Despegue' THEN other_airport END AS departure_to,
       CASE WHEN movement_type = 'Aterrizaje' THEN airport END AS arrival_airport,
       CASE WHEN movement_type = 'Aterrizaje' THEN other_airport END AS arrival_from,
       passengers
FROM movements WHERE flight_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
ORDER BY flight_date DESC
""")

DEPARTURES_SQL = with_curated("""
SELECT flight_date, time_utc, movement_type, airport, other_airport, passengers
FROM movements WHERE movement_type = 'Despegue'
""")

ARRIVALS_SQL = with_curated("""
SELECT flight_date, time_utc, movement_type, airport, other_airport, passengers
FROM movements WHERE movement_type = 'Aterrizaje'
""")

TOP_AIRLINES_SQL = with_curated("""
SELECT airline, CAST(SUM(passengers) AS BIGINT) AS total_passengers FROM movements
WHERE flight_date BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
  AND airline IS NOT NULL AND airline <> '' AND airline <> '0'
GROUP BY airline ORDER BY total_passengers DESC NULLS LAST, airline ASC LIMIT 10
""")

_TOP_AIRCRAFT_SQL = """
SELECT aircraft, COUNT(*) AS departures FROM movements
WHERE flight_date BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
  AND movement_type = 'Despegue' AND {on} IN ('EZE', 'AEP', 'EPA', 'FDO', 'LPG')
  AND aircraft IS NOT NULL AND aircraft <> '' AND aircraft <> '0'
GROUP BY aircraft ORDER BY departures DESC, aircraft ASC LIMIT 10
"""
TOP_AIRCRAFT_SQL = with_curated(_TOP_AIRCRAFT_SQL.format(on="other_airport"))
TOP_AIRCRAFT_FROM_AIRPORT_SQL = with_curated(_TOP_AIRCRAFT_SQL.format(on="airport"))

DROP_PLACEHOLDERS_SQL = with_curated("""
SELECT * FROM movements WHERE aircraft IS NOT NULL AND aircraft <> '' AND aircraft <> '0'
""")

MOVEMENTS_WITH_AIRPORTS_SQL = with_curated("""
SELECT m.flight_date, m.movement_type, m.airport, m.other_airport, m.airline, m.passengers,
       a.name AS airport_name, a.province, a.traffic
FROM movements m LEFT JOIN airports a ON m.airport = a.airport
""")

PASSENGERS_BY_PROVINCE_MONTH_SQL = with_curated("""
SELECT a.province, CAST(date_trunc('month', m.flight_date) AS DATE) AS month,
       COUNT(*) AS movements, CAST(SUM(m.passengers) AS BIGINT) AS passengers
FROM movements m LEFT JOIN airports a ON m.airport = a.airport
WHERE m.flight_date IS NOT NULL
GROUP BY ALL
""")

ORPHAN_AIRPORT_CODES_SQL = with_curated("""
, ends AS (
    SELECT airport AS code FROM movements UNION ALL SELECT other_airport FROM movements
)
SELECT code, COUNT(*) AS movements FROM ends
WHERE code IS NOT NULL AND code NOT IN (SELECT airport FROM airports WHERE airport IS NOT NULL)
GROUP BY code
""")

AIRPORT_DAY_BALANCE_SQL = with_curated("""
SELECT airport, flight_date,
       COUNT(*) FILTER (WHERE movement_type = 'Despegue') AS departures,
       COUNT(*) FILTER (WHERE movement_type = 'Aterrizaje') AS arrivals,
       COUNT(*) FILTER (WHERE movement_type = 'Despegue')
         - COUNT(*) FILTER (WHERE movement_type = 'Aterrizaje') AS net
FROM movements WHERE flight_date IS NOT NULL GROUP BY airport, flight_date
""")

ROUTE_PASSENGER_TOTALS_SQL = with_curated("""
SELECT airport, other_airport, COUNT(*) AS flights, CAST(SUM(passengers) AS BIGINT) AS passengers
FROM movements WHERE movement_type = 'Despegue' GROUP BY airport, other_airport
""")

AIRLINE_MONTHLY_RANK_SQL = with_curated("""
, monthly AS (
    SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, airline,
           CAST(SUM(COALESCE(passengers, 0)) AS BIGINT) AS passengers
    FROM movements
    WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND airline <> '' AND airline <> '0'
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY passengers DESC) AS INTEGER) AS rank
    FROM monthly
)
SELECT month, airline, passengers, rank FROM ranked WHERE rank <= 3
""")

AIRPORT_HOURLY_PROFILE_SQL = with_curated("""
SELECT airport,
       CASE WHEN regexp_full_match(time_utc, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST(substr(time_utc, 1, 2) AS INTEGER) END AS hour,
       COUNT(*) AS movements
FROM movements GROUP BY ALL
""")

BUSIEST_DAY_PER_AIRPORT_SQL = with_curated("""
, daily AS (
    SELECT airport, flight_date, COUNT(*) AS movements FROM movements
    WHERE airport IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL
)
SELECT airport, flight_date, movements FROM (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY movements DESC, flight_date ASC) AS rn
    FROM daily
) WHERE rn = 1
""")

TOP_AIRCRAFT_PER_AIRPORT_SQL = with_curated("""
, counts AS (
    SELECT airport, aircraft, COUNT(*) AS departures FROM movements
    WHERE movement_type = 'Despegue' AND aircraft IS NOT NULL AND aircraft <> '' AND aircraft <> '0'
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY airport ORDER BY departures DESC) AS INTEGER) AS rank
    FROM counts
) WHERE rank <= 3
""")

_EDGES_SQL = """
edges AS (
    SELECT DISTINCT airport AS src, other_airport AS dst FROM movements
    WHERE airport IS NOT NULL AND other_airport IS NOT NULL AND airport <> other_airport
    UNION
    SELECT DISTINCT other_airport, airport FROM movements
    WHERE airport IS NOT NULL AND other_airport IS NOT NULL AND airport <> other_airport
)
"""

AIRPORT_HOP_DISTANCE_SQL = with_curated(f"""
, {_EDGES_SQL.strip()},
bfs AS MATERIALIZED (
    WITH RECURSIVE walk(code, hops) USING KEY (code) AS (
        SELECT 'AEP', 0
        UNION
        SELECT e.dst, MIN(w.hops) + 1 FROM walk w JOIN edges e ON e.src = w.code
        WHERE e.dst NOT IN (SELECT code FROM recurring.walk)
        GROUP BY e.dst
    )
    SELECT * FROM walk
)
SELECT code, CAST(hops AS INTEGER) AS hops FROM bfs
""")

AIRPORT_ROUTE_COMPONENTS_SQL = with_curated(f"""
, {_EDGES_SQL.strip()},
reach AS (
    WITH RECURSIVE r(code, other) AS (
        SELECT src, src FROM edges
        UNION
        SELECT r.code, e.dst FROM r JOIN edges e ON e.src = r.other
    )
    SELECT * FROM r
), labelled AS (
    SELECT code, MIN(other) AS component FROM reach GROUP BY code
)
SELECT code, component,
       CAST(COUNT(*) OVER (PARTITION BY component) AS INTEGER) AS component_size
FROM labelled
""")

AIRLINE_NAME_VARIANTS_SQL = with_curated("""
, spellings AS (
    SELECT airline, COUNT(*) AS movements FROM movements WHERE airline IS NOT NULL GROUP BY airline
), keyed AS (
    SELECT regexp_replace(upper(strip_accents(airline)), '[^A-Z0-9]', '', 'g') AS name_key, movements
    FROM spellings
)
SELECT name_key, CAST(COUNT(*) AS INTEGER) AS spellings, CAST(SUM(movements) AS BIGINT) AS movements
FROM keyed GROUP BY name_key HAVING COUNT(*) >= 2
""")

FLIGHT_CLASS_MONTHLY_SQL = with_curated("""
SELECT flight_class, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       COUNT(*) AS movements, CAST(SUM(passengers) AS BIGINT) AS passengers
FROM movements WHERE flight_date IS NOT NULL GROUP BY ALL
""")

ROUTE_MONTHLY_BALANCE_SQL = with_curated("""
, dated AS (
    SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM movements
    WHERE flight_date IS NOT NULL AND airport IS NOT NULL AND other_airport IS NOT NULL
), take_offs AS (
    SELECT airport AS origin, other_airport AS destination, month, COUNT(*) AS departures
    FROM dated WHERE movement_type = 'Despegue' GROUP BY ALL
), landings AS (
    SELECT other_airport AS origin, airport AS destination, month, COUNT(*) AS arrivals
    FROM dated WHERE movement_type = 'Aterrizaje' GROUP BY ALL
)
SELECT COALESCE(t.origin, l.origin) AS origin, COALESCE(t.destination, l.destination) AS destination,
       COALESCE(t.month, l.month) AS month, COALESCE(departures, 0) AS departures,
       COALESCE(arrivals, 0) AS arrivals, COALESCE(departures, 0) - COALESCE(arrivals, 0) AS gap
FROM take_offs t FULL OUTER JOIN landings l
  ON t.origin = l.origin AND t.destination = l.destination AND t.month = l.month
""")

AIRLINE_ROUTE_SHARE_SQL = with_curated("""
, counts AS (
    SELECT airport AS origin, other_airport AS destination,
           CAST(date_trunc('month', flight_date) AS DATE) AS month, airline, COUNT(*) AS departures
    FROM movements
    WHERE movement_type = 'Despegue' AND flight_date IS NOT NULL AND airport IS NOT NULL
      AND other_airport IS NOT NULL AND airline IS NOT NULL AND airline NOT IN ('', '0')
    GROUP BY ALL
)
SELECT *, departures / SUM(departures) OVER (PARTITION BY origin, destination, month) AS share
FROM counts
""")

AIRPORT_MONTHLY_GROWTH_SQL = with_curated("""
, monthly AS (
    SELECT airport, CAST(date_trunc('month', flight_date) AS DATE) AS month,
           COUNT(*) AS movements, CAST(SUM(passengers) AS BIGINT) AS passengers
    FROM movements WHERE flight_date IS NOT NULL AND airport IS NOT NULL GROUP BY ALL
)
SELECT airport, month,
       CASE WHEN m.movements IS NULL THEN 0 ELSE m.movements END AS movements,
       CASE WHEN m.movements IS NULL THEN 0 ELSE m.passengers END AS passengers,
       p.movements AS movements_year_before, p.passengers AS passengers_year_before,
       COALESCE(m.movements, 0) - p.movements AS movement_change,
       CASE WHEN m.movements IS NULL THEN 0 ELSE m.passengers END - p.passengers AS passenger_change
FROM monthly m FULL OUTER JOIN (
    SELECT airport, CAST(month + INTERVAL 12 MONTH AS DATE) AS month, movements, passengers FROM monthly
) p USING (airport, month)
WHERE month IN (SELECT month FROM monthly)
""")
