"""Aviation pipeline: raw movement report lines and the airfield register to curated tables,
plus audits of the raw lines.

Raw movement lines arrive as text exactly as landed (see ``RAW_MOVEMENT_COLUMNS``). Curation
is a filter and one projection, so it never shuffles and fuses with whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions import (
    count_text_to_int,
    empty_as_null,
    iso_date_text,
    measure_text_to_float,
    parse_day_first_date,
    text_to_float,
    text_to_int,
    utc_date,
)
from tablecraft.operators import Field, conform, count_copies, filter_in, union_by_name

# Columns of a landed movement report line, all text except the landing time.
RAW_MOVEMENT_COLUMNS = [
    "report_file",
    "landed_at",
    "flight_date",
    "time_utc",
    "flight_class",
    "flight_scope",
    "movement_type",
    "airport",
    "other_airport",
    "airline",
    "aircraft",
    "passengers",
    "data_quality",
]

# Flight scope labels that mean a domestic flight, spelt exactly (precomposed accent).
DOMESTIC_SCOPES = ("Domestico", "Doméstico")

# Movement type labels: take-off and landing.
TAKE_OFF = "Despegue"
LANDING = "Aterrizaje"


def _text(source: str, name: str | None = None) -> Field:
    return Field(name or source, source, empty_as_null)


# The curated movements table, in load order.
MOVEMENT_FIELDS = [
    Field("flight_date", "flight_date", lambda c: parse_day_first_date(empty_as_null(c))),
    _text("time_utc"),
    _text("flight_class"),
    _text("flight_scope"),
    _text("movement_type"),
    _text("airport"),
    _text("other_airport"),
    _text("airline"),
    _text("aircraft"),
    Field("passengers", "passengers", count_text_to_int),
]
MOVEMENT_COLUMNS = [f.name for f in MOVEMENT_FIELDS]

# The curated airports table: (curated name, register column); all text unless typed below.
_AIRPORT_SOURCES = [
    ("airport", "local_code"),
    ("icao", "icao_code"),
    ("iata", "iata_code"),
    ("facility_type", "facility_type"),
    ("name", "name"),
    ("coordinates", "coordinates"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("elevation", "elevation"),
    ("elevation_unit", "elevation_unit"),
    ("ref_place", "ref_place"),
    ("ref_distance", "ref_distance"),
    ("ref_direction", "ref_direction"),
    ("status", "status"),
    ("control", "control"),
    ("region", "region"),
    ("usage", "usage"),
    ("traffic", "traffic"),
    ("sna", "sna"),
    ("concession", "concession"),
    ("province", "province"),
]
_AIRPORT_TYPED = {
    "elevation": lambda c: text_to_float(empty_as_null(c)),
    "ref_distance": measure_text_to_float,
}
AIRPORT_FIELDS = [
    Field(name, source, _AIRPORT_TYPED.get(name, empty_as_null)) for name, source in _AIRPORT_SOURCES
]
AIRPORT_COLUMNS = [f.name for f in AIRPORT_FIELDS]

# Register columns that the curated airports table does not carry.
AIRPORT_DROPPED = ("fir", "inhabilitated")
RAW_AIRPORT_COLUMNS = [
    "local_code",
    "icao_code",
    "iata_code",
    "facility_type",
    "name",
    "coordinates",
    "latitude",
    "longitude",
    "elevation",
    "elevation_unit",
    "ref_place",
    "ref_distance",
    "ref_direction",
    "status",
    "control",
    "region",
    "fir",
    "usage",
    "traffic",
    "sna",
    "concession",
    "province",
    "inhabilitated",
]


def is_domestic(scope_col: str = "flight_scope"):
    """True exactly for the domestic scope labels; NULL and other labels give false."""
    return F.coalesce(F.col(scope_col).isin(*DOMESTIC_SCOPES), F.lit(False))


def curate_movements(*raw: DataFrame) -> DataFrame:
    """Typed domestic movements from one or more extracts of raw report lines.

    Several extracts are stacked by column name first (their column orders may differ).
    Keeps lines whose scope is exactly a domestic label, parses day-first dates (impossible
    dates become NULL, the line is kept), turns missing passengers into 0 and junk into NULL,
    reads empty text as NULL and conforms to the ten curated columns. Repeated lines stay.
    """
    lines = union_by_name(*raw)
    return conform(filter_in(lines, "flight_scope", DOMESTIC_SCOPES), MOVEMENT_FIELDS)


def curate_airports(raw: DataFrame) -> DataFrame:
    """The typed 21-column airports table: one row per register row, none removed.

    Elevation is read as a number (junk NULL); a missing reference distance becomes 0.
    Coordinates stay text; ``fir`` and ``inhabilitated`` are not carried.
    """
    return conform(raw, AIRPORT_FIELDS)


def dedupe_movements(movements: DataFrame) -> DataFrame:
    """One row per distinct curated movement with the number of copies (NULL equals NULL)."""
    return count_copies(movements.select(*MOVEMENT_COLUMNS), "copies")


def flight_scope_audit(raw: DataFrame) -> DataFrame:
    """Raw lines per exact flight scope label, and whether curation keeps that label."""
    lines = raw.groupBy("flight_scope").agg(F.count(F.lit(1)).alias("lines"))
    return lines.withColumn("kept", is_domestic())


def late_report_rows(raw: DataFrame, late_after_days: int = 35) -> DataFrame:
    """Per report file: lines, lines with a readable date, lines older than the threshold
    when the file landed, and the largest such lag in days."""
    flight_date = parse_day_first_date(empty_as_null(F.col("flight_date")))
    landed_day = utc_date("landed_at")
    lag = F.datediff(landed_day, flight_date)
    return (
        raw.select("report_file", flight_date.alias("d"), lag.alias("lag"))
        .groupBy("report_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("d").alias("dated_lines"),
            F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_lines"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def cast_passengers(raw: DataFrame) -> DataFrame:
    """How each distinct raw passenger text converts under the curation rule."""
    texts = raw.select(F.col("passengers").alias("passengers_text")).distinct()
    return texts.select("passengers_text", count_text_to_int("passengers_text").alias("passengers"))


def parse_flight_dates(raw: DataFrame) -> DataFrame:
    """How each distinct raw flight date text parses under the curation rule."""
    texts = raw.select(F.col("flight_date").alias("flight_date_text")).distinct()
    return texts.select(
        "flight_date_text",
        parse_day_first_date(empty_as_null("flight_date_text")).alias("flight_date"),
    )


def iso_date_texts(raw: DataFrame) -> DataFrame:
    """Each distinct raw flight date text rebuilt as unpadded year-month-day text."""
    texts = raw.select(F.col("flight_date").alias("flight_date_text")).distinct()
    return texts.select("flight_date_text", iso_date_text("flight_date_text").alias("iso_text"))


# Reasons a domestic line is set aside.
BAD_DATE = "bad_date"
BAD_PASSENGERS = "bad_passengers"
BAD_BOTH = "bad_date_and_passengers"


def quarantine_bad_movements(raw: DataFrame) -> DataFrame:
    """Domestic lines whose date or passenger count cannot be read, with the reason.

    A date is bad when it does not parse (missing included); passengers are bad when the
    text is present but not a number that fits an INT. Missing passengers are not bad:
    curation reads them as 0.
    """
    domestic = filter_in(raw, "flight_scope", DOMESTIC_SCOPES)
    bad_date = parse_day_first_date(empty_as_null("flight_date")).isNull()
    bad_passengers = empty_as_null("passengers").isNotNull() & text_to_int("passengers").isNull()
    reason = (
        F.when(bad_date & bad_passengers, BAD_BOTH)
        .when(bad_date, BAD_DATE)
        .when(bad_passengers, BAD_PASSENGERS)
    )
    flagged = domestic.select("report_file", "flight_date", "passengers", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def write_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Writes the quarantined lines with their reasons as a Parquet table at ``path`` (a new
    folder) and returns the table as written, so reviewers and reruns read the same rows."""
    quarantine_bad_movements(raw).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def movements_quality_by_file(raw: DataFrame) -> DataFrame:
    """Per landed report file: how many lines it holds, how many are domestic, and how many
    domestic lines have an unreadable date or passenger count or a placeholder airline or
    aircraft. Ranks landed files by dirt before their lines reach the reports."""
    domestic = is_domestic()
    bad_date = parse_day_first_date(empty_as_null("flight_date")).isNull()
    bad_passengers = empty_as_null("passengers").isNotNull() & text_to_int("passengers").isNull()

    def placeholder(c: str):
        return F.col(c).isNull() | F.col(c).isin("", "0")

    def domestic_count(cond, name: str):
        return F.count(F.when(domestic & cond, 1)).alias(name)

    return raw.groupBy("report_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(domestic, 1)).alias("domestic_lines"),
        domestic_count(bad_date, "bad_date_lines"),
        domestic_count(bad_passengers, "bad_passenger_lines"),
        domestic_count(placeholder("airline"), "placeholder_airline_lines"),
        domestic_count(placeholder("aircraft"), "placeholder_aircraft_lines"),
    )


# DuckDB reference SQL over the raw tables, used by the tests to check the Spark plans.

# Curated movements: the domestic lines, typed.
CURATED_MOVEMENTS_SQL = """
SELECT
    CASE WHEN regexp_full_match(flight_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(flight_date, '%d/%m/%Y') AS DATE) END AS flight_date,
    NULLIF(time_utc, '') AS time_utc,
    NULLIF(flight_class, '') AS flight_class,
    NULLIF(flight_scope, '') AS flight_scope,
    NULLIF(movement_type, '') AS movement_type,
    NULLIF(airport, '') AS airport,
    NULLIF(other_airport, '') AS other_airport,
    NULLIF(airline, '') AS airline,
    NULLIF(aircraft, '') AS aircraft,
    CASE WHEN NULLIF(passengers, '') IS NULL THEN 0
         ELSE TRY_CAST(trunc(TRY_CAST(trim(passengers, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS INTEGER)
    END AS passengers
FROM flight_movements
WHERE flight_scope IN ('Domestico', 'Doméstico')
"""

# Curated airports: the register, typed.
CURATED_AIRPORTS_SQL = """
SELECT
    NULLIF(local_code, '') AS airport, NULLIF(icao_code, '') AS icao, NULLIF(iata_code, '') AS iata,
    NULLIF(facility_type, '') AS facility_type, NULLIF(name, '') AS name,
    NULLIF(coordinates, '') AS coordinates, NULLIF(latitude, '') AS latitude,
    NULLIF(longitude, '') AS longitude,
    TRY_CAST(trim(NULLIF(elevation, ''), ' ' || chr(9) || chr(10) || chr(13)) AS FLOAT) AS elevation,
    NULLIF(elevation_unit, '') AS elevation_unit, NULLIF(ref_place, '') AS ref_place,
    CASE WHEN NULLIF(ref_distance, '') IS NULL THEN CAST(0 AS FLOAT)
         ELSE TRY_CAST(trim(ref_distance, ' ' || chr(9) || chr(10) || chr(13)) AS FLOAT) END AS ref_distance,
    NULLIF(ref_direction, '') AS ref_direction, NULLIF(status, '') AS status,
    NULLIF(control, '') AS control, NULLIF(region, '') AS region, NULLIF(usage, '') AS usage,
    NULLIF(traffic, '') AS traffic, NULLIF(sna, '') AS sna, NULLIF(concession, '') AS concession,
    NULLIF(province, '') AS province
FROM airport_details
"""


def with_curated(select: str) -> str:
    """Reference SQL with ``movements`` and ``airports`` bound to the curated tables."""
    return (
        f"WITH movements AS ({CURATED_MOVEMENTS_SQL}),\n"
        f"airports AS ({CURATED_AIRPORTS_SQL})\n{select}"
    )


_DATE_RULE_SQL = (
    "CASE WHEN regexp_full_match(flight_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(flight_date, '%d/%m/%Y') AS DATE) END"
)
_PASSENGER_RULE_SQL = (
    "TRY_CAST(trunc(TRY_CAST(trim(passengers, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER)"
)

DEDUPE_MOVEMENTS_SQL = with_curated(
    "SELECT *, COUNT(*) AS copies FROM movements GROUP BY ALL"
)

FLIGHT_SCOPE_AUDIT_SQL = """
SELECT flight_scope, COUNT(*) AS lines,
       COALESCE(flight_scope IN ('Domestico', 'Doméstico'), false) AS kept
FROM flight_movements GROUP BY flight_scope
"""

LATE_REPORT_ROWS_SQL = f"""
WITH dated AS (
    SELECT report_file, {_DATE_RULE_SQL} AS d,
           CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
    FROM flight_movements
)
SELECT report_file, COUNT(*) AS lines, COUNT(d) AS dated_lines,
       COUNT(*) FILTER (WHERE landed_day - d > 35) AS late_lines,
       CAST(MAX(landed_day - d) AS INTEGER) AS max_lag_days
FROM dated GROUP BY report_file
"""

CAST_PASSENGERS_SQL = f"""
SELECT passengers AS passengers_text,
       CASE WHEN NULLIF(passengers, '') IS NULL THEN 0 ELSE {_PASSENGER_RULE_SQL} END AS passengers
FROM (SELECT DISTINCT passengers FROM flight_movements)
"""

PARSE_FLIGHT_DATES_SQL = f"""
SELECT flight_date AS flight_date_text, {_DATE_RULE_SQL} AS flight_date
FROM (SELECT DISTINCT flight_date FROM flight_movements)
"""

ISO_DATE_TEXT_SQL = """
SELECT flight_date AS flight_date_text,
       concat_ws('-', parts[3], parts[2], parts[1]) AS iso_text
FROM (SELECT flight_date, string_split(flight_date, '/') AS parts
      FROM (SELECT DISTINCT flight_date FROM flight_movements))
"""

QUARANTINE_BAD_MOVEMENTS_SQL = f"""
WITH checked AS (
    SELECT report_file, flight_date, passengers,
           ({_DATE_RULE_SQL}) IS NULL AS bad_date,
           (NULLIF(passengers, '') IS NOT NULL AND {_PASSENGER_RULE_SQL} IS NULL) AS bad_passengers
    FROM flight_movements
    WHERE flight_scope IN ('Domestico', 'Doméstico')
)
SELECT report_file, flight_date, passengers,
       CASE WHEN bad_date AND bad_passengers THEN 'bad_date_and_passengers'
            WHEN bad_date THEN 'bad_date' ELSE 'bad_passengers' END AS reason
FROM checked WHERE bad_date OR bad_passengers
"""

MOVEMENTS_QUALITY_BY_FILE_SQL = f"""
WITH checked AS (
    SELECT report_file,
           COALESCE(flight_scope IN ('Domestico', 'Doméstico'), false) AS domestic,
           ({_DATE_RULE_SQL}) IS NULL AS bad_date,
           (NULLIF(passengers, '') IS NOT NULL AND {_PASSENGER_RULE_SQL} IS NULL) AS bad_passengers,
           (airline IS NULL OR airline IN ('', '0')) AS placeholder_airline,
           (aircraft IS NULL OR aircraft IN ('', '0')) AS placeholder_aircraft
    FROM flight_movements
)
SELECT report_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE domestic) AS domestic_lines,
       COUNT(*) FILTER (WHERE domestic AND bad_date) AS bad_date_lines,
       COUNT(*) FILTER (WHERE domestic AND bad_passengers) AS bad_passenger_lines,
       COUNT(*) FILTER (WHERE domestic AND placeholder_airline) AS placeholder_airline_lines,
       COUNT(*) FILTER (WHERE domestic AND placeholder_aircraft) AS placeholder_aircraft_lines
FROM checked GROUP BY report_file
"""
