"""Rentals pipeline: vehicle listings and the state register to the curated rentals table,
and the reports over it.

Spark broadcasts the state register while it is below its size limit, so listings don't shuffle for
the join. The excluded state is filtered on the listing side
before the join, so the filter reaches the listing scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import empty_as_null, lowercase, round_to_int
from tablecraft.operators import (
    Field,
    approx_quantile,
    avg_by,
    bottom_k,
    conform,
    count_by,
    count_rows,
    distinct_values,
    enrich_with_lookup,
    exclude_value,
    filter_in,
    filter_numeric_range,
    full_outer_join,
    sort_rows,
    top_k,
)

# States whose listings the rentals table leaves out.
EXCLUDED_STATES = ("TX",)

# Fuel labels counted as eco-friendly.
ECO_FUELS = ("HYBRID", "ELECTRIC")
# The eco fuel list with electric misspelt ('ELEECTRIC'); it matches no electric car.
ECO_FUELS_AS_WRITTEN = ("HYBRID", "ELEECTRIC")

ELECTRIC = "ELECTRIC"

_STATE_NAME = "__state_name"


def _text(source: str, name: str) -> Field:
    return Field(name, source, empty_as_null)


def _typed(source: str, name: str, type_name: str) -> Field:
    return Field(name, source, lambda c: c.try_cast(type_name))


# The curated rentals table, in load order.
RENTAL_FIELDS = [
    _text("fuel_type", "fuel_type"),
    Field("rating", "rating", round_to_int),
    _typed("renter_trips_taken", "trips_taken", "int"),
    _typed("review_count", "review_count", "int"),
    _text("location_city", "city"),
    _text(_STATE_NAME, "state_name"),
    _typed("owner_id", "owner_id", "bigint"),
    _typed("rate_daily", "daily_rate", "int"),
    _text("vehicle_make", "make"),
    _text("vehicle_model", "model"),
    _typed("vehicle_year", "model_year", "int"),
]
RENTAL_COLUMNS = [f.name for f in RENTAL_FIELDS]


def curate_rentals(
    listings: DataFrame, states: DataFrame, excluded: Sequence[str] = EXCLUDED_STATES
) -> DataFrame:
    """The rentals table: rated listings in a known state other than the excluded ones.

    Ratings round half away from zero; the state name comes from the register by exact
    code; repeated listings stay repeated.
    """
    rated = listings.where(F.col("rating").isNotNull())
    for code in excluded:
        rated = exclude_value(rated, ["location_state"], code)
    register = states.select("state_code", F.col("official_name").alias(_STATE_NAME))
    joined = enrich_with_lookup(rated, register, "location_state", "state_code", [_STATE_NAME])
    return conform(joined, RENTAL_FIELDS)


def enrich_listings_with_states(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Every listing whose state code is in the register, with the state's name."""
    register = states.select("state_code", F.col("official_name").alias("state_name"))
    joined = enrich_with_lookup(listings, register, "location_state", "state_code", ["state_name"])
    return joined.select("owner_id", "location_state", "rating", "state_name")


def rentals_states_outer_join(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listings and states matched by code, keeping unmatched rows of both sides."""
    left = listings.select("owner_id", "location_state", "rating")
    right = states.select("state_code", F.col("official_name").alias("state_name"))
    joined = full_outer_join(left, right, "location_state", "state_code")
    return joined.select("owner_id", "location_state", "rating", "state_code", "state_name")


def unmatched_listing_states(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Rated listings per state code that matches no register state (NULL included)."""
    rated = listings.where(F.col("rating").isNotNull())
    per_code = rated.groupBy("location_state").agg(F.count(F.lit(1)).alias("listings"))
    known = states.select(F.col("state_code").alias("location_state"))
    return per_code.join(known, "location_state", "left_anti")


def round_ratings(listings: DataFrame) -> DataFrame:
    """How each distinct raw rating rounds to an integer."""
    ratings = listings.select("rating").distinct()
    return ratings.select("rating", round_to_int("rating").alias("rating_int"))


def lowercase_fuel_types(listings: DataFrame) -> DataFrame:
    """Each distinct raw fuel label with its lower-case form."""
    fuels = listings.select("fuel_type").distinct()
    return fuels.select("fuel_type", lowercase("fuel_type").alias("fuel_type_lower"))


def fuel_types(r: DataFrame) -> DataFrame:
    """Distinct fuel types among rentals, exactly as spelt, NULL included."""
    return distinct_values(r, ["fuel_type"])


def eco_rental_count(
    r: DataFrame, fuels: Sequence[str] = ECO_FUELS, min_rating: int = 4
) -> DataFrame:
    """Rentals with one of the fuels and a rounded rating of at least ``min_rating``."""
    rows = filter_numeric_range(filter_in(r, "fuel_type", fuels), "rating", low=min_rating)
    return count_rows(rows, "rentals")


def eco_rental_count_as_written(r: DataFrame) -> DataFrame:
    """The eco count with the misspelt fuel list, which leaves electric cars out."""
    return eco_rental_count(r, ECO_FUELS_AS_WRITTEN)


def least_rented_states(r: DataFrame, k: int = 5) -> DataFrame:
    """The k states with fewest rentals, ties by state name."""
    return bottom_k(count_by(r, ["state_name"], "rentals"), "rentals", k, tie_keys=["state_name"])


def top_models(r: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent (make, model) pairs, ties by make then model, NULLs last."""
    counts = count_by(r, ["make", "model"], "rentals")
    return top_k(counts, "rentals", k, tie_keys=["make", "model"])


def model_counts(r: DataFrame) -> DataFrame:
    """Rentals per (make, model) pair, most frequent first, then by make and model."""
    counts = count_by(r, ["make", "model"], "rentals")
    return sort_rows(counts, ["rentals", "make", "model"], descending=["rentals"])


def rentals_by_model_year(r: DataFrame, low: int = 2010, high: int = 2015) -> DataFrame:
    """Rentals per model year within [low, high]."""
    return count_by(filter_numeric_range(r, "model_year", low, high), ["model_year"], "rentals")


def top_eco_cities(r: DataFrame, fuels: Sequence[str] = ECO_FUELS, k: int = 5) -> DataFrame:
    """The k cities (by name alone) with most rentals of the given fuels."""
    counts = count_by(filter_in(r, "fuel_type", fuels), ["city"], "rentals")
    return top_k(counts, "rentals", k, tie_keys=["city"])


def avg_reviews_by_fuel(r: DataFrame) -> DataFrame:
    """Mean review count per fuel type, NULL fuel included as a group."""
    return avg_by(r, ["fuel_type"], "review_count", "avg_reviews")


def state_rental_summary(r: DataFrame) -> DataFrame:
    """Per state: rentals, mean daily rate, mean rounded rating and share of electric rows."""
    return r.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg("daily_rate").alias("avg_daily_rate"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.when(F.col("fuel_type") == ELECTRIC, 1.0).otherwise(0.0)).alias("electric_share"),
    )


def owner_fleet_sizes(r: DataFrame) -> DataFrame:
    """Per owner: vehicles listed, distinct states covered and mean daily rate."""
    return r.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_distinct("state_name").cast("int").alias("states"),
        F.avg("daily_rate").alias("avg_daily_rate"),
    )


def city_namesakes(r: DataFrame) -> DataFrame:
    """City names found in two or more states, with the number of states and rentals."""
    cities = r.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count_distinct("state_name").cast("int").alias("states"),
        F.count(F.lit(1)).alias("rentals"),
    )
    return cities.where(F.col("states") >= 2)


def rating_distribution(r: DataFrame) -> DataFrame:
    """Rentals per fuel type and rounded rating."""
    return count_by(r, ["fuel_type", "rating"], "rentals")


def daily_rate_quantiles_by_state(r: DataFrame) -> DataFrame:
    """Exact rentals and approximate median and 90th percentile daily rate per state."""
    return r.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rentals"),
        approx_quantile("daily_rate", 0.5).alias("median_rate"),
        approx_quantile("daily_rate", 0.9).alias("p90_rate"),
    )


def fleet_age_by_state(r: DataFrame, register_year: int = 2022, old_after_years: int = 10) -> DataFrame:
    """Per state: rentals, mean and approximate median model year, and the share of vehicles
    more than ``old_after_years`` older than the state register. Unknown model years count
    only as rentals."""
    is_old = F.col("model_year") < register_year - old_after_years
    return r.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg("model_year").alias("avg_model_year"),
        approx_quantile("model_year", 0.5).alias("median_model_year"),
        F.avg(is_old.cast("double")).alias("share_over_ten_years"),
    )


def owner_state_concentration(r: DataFrame) -> DataFrame:
    """Per owner: vehicles, states covered, the state holding most of them (smallest name on
    a tie) and its share, telling fleets spread over the country from local owners.

    Counts per (owner, state) come first, combined map-side, so a large fleet owner costs
    one partial row per state and partition; the second step works on those counts only.
    """
    per_state = r.where(F.col("state_name").isNotNull()).groupBy("owner_id", "state_name").agg(
        F.count(F.lit(1)).alias("vehicles")
    )
    per_owner = per_state.groupBy("owner_id").agg(
        F.sum("vehicles").alias("vehicles"),
        F.count(F.lit(1)).cast("int").alias("states"),
        F.max("vehicles").alias("top_vehicles"),
        F.min_by("state_name", F.struct(-F.col("vehicles"), F.col("state_name"))).alias("top_state"),
    )
    return per_owner.select(
        "owner_id",
        "vehicles",
        "states",
        "top_state",
        (F.col("top_vehicles") / F.col("vehicles")).alias("top_state_share"),
    )


def model_rate_spread_by_state(r: DataFrame) -> DataFrame:
    """Per (make, model): how differently it is priced across states.

    Over rentals with a daily rate: the mean rate per state first, then per pair the number
    of states and rentals, the lowest and highest state mean and their spread. Both steps
    aggregate partially, so a pair listed everywhere costs one partial row per state.
    """
    priced = r.where(F.col("daily_rate").isNotNull())
    per_state = priced.groupBy("make", "model", "state_name").agg(
        F.count(F.lit(1)).alias("rentals"), F.avg("daily_rate").alias("avg_rate")
    )
    spread = per_state.groupBy("make", "model").agg(
        F.count(F.lit(1)).cast("int").alias("states"),
        F.sum("rentals").alias("rentals"),
        F.min("avg_rate").alias("lowest_state_avg_rate"),
        F.max("avg_rate").alias("highest_state_avg_rate"),
    )
    return spread.withColumn(
        "rate_spread", F.col("highest_state_avg_rate") - F.col("lowest_state_avg_rate")
    )


def city_rate_index(r: DataFrame) -> DataFrame:
    """Per (state, city): rentals with a daily rate, their mean rate, the state's mean rate
    and the city's index (city mean over state mean), ranking the dearest and cheapest
    rental cities within their state. Cities are taken as spelt, NULL city a group.

    Rates are summed per city first; the state mean comes from a window over those city
    rows, so no state's listings are gathered in one place.
    """
    priced = r.where(F.col("daily_rate").isNotNull())
    cities = priced.groupBy("state_name", "city").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("daily_rate").alias("rate_total"),
    )
    state = Window.partitionBy("state_name")
    state_mean = F.sum("rate_total").over(state) / F.sum("rentals").over(state)
    city_mean = F.col("rate_total") / F.col("rentals")
    return cities.select(
        "state_name",
        "city",
        "rentals",
        city_mean.alias("avg_daily_rate"),
        state_mean.alias("state_avg_daily_rate"),
        (city_mean / state_mean).alias("rate_index"),
    )


# DuckDB reference SQL over the raw tables, used by the tests to check the Spark plans.

# Curated rentals: rated listings in a known state other than Texas.
CURATED_RENTALS_SQL = """
SELECT NULLIF(l.fuel_type, '') AS fuel_type, CAST(round(l.rating) AS INTEGER) AS rating,
       l.renter_trips_taken AS trips_taken, l.review_count, NULLIF(l.location_city, '') AS city,
       NULLIF(s.official_name, '') AS state_name, CAST(l.owner_id AS BIGINT) AS owner_id,
       l.rate_daily AS daily_rate, NULLIF(l.vehicle_make, '') AS make,
       NULLIF(l.vehicle_model, '') AS model, l.vehicle_year AS model_year
FROM car_listings l JOIN state_geo s ON l.location_state = s.state_code
WHERE l.rating IS NOT NULL AND l.location_state <> 'TX'
"""


def with_rentals(select: str) -> str:
    """Reference SQL with ``rentals`` bound to the curated rentals table."""
    return f"WITH rentals AS ({CURATED_RENTALS_SQL})\n{select}"


ENRICH_LISTINGS_WITH_STATES_SQL = """
SELECT l.owner_id, l.location_state, l.rating, s.official_name AS state_name
FROM car_listings l JOIN state_geo s ON l.location_state = s.state_code
"""

RENTALS_STATES_OUTER_JOIN_SQL = """
SELECT l.owner_id, l.location_state, l.rating, s.state_code, s.official_name AS state_name
FROM car_listings l FULL OUTER JOIN state_geo s ON l.location_state = s.state_code
"""

UNMATCHED_LISTING_STATES_SQL = """
SELECT location_state, COUNT(*) AS listings FROM car_listings l
WHERE rating IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_geo s WHERE s.state_code = l.location_state)
GROUP BY location_state
"""

ROUND_RATINGS_SQL = """
SELECT rating, CAST(round(rating) AS INTEGER) AS rating_int FROM (SELECT DISTINCT rating FROM car_listings)
"""

LOWERCASE_FUEL_TYPES_SQL = """
SELECT fuel_type, lower(fuel_type) AS fuel_type_lower FROM (SELECT DISTINCT fuel_type FROM car_listings)
"""

FUEL_TYPES_SQL = with_rentals("SELECT DISTINCT fuel_type FROM rentals")

ECO_RENTAL_COUNT_SQL = with_rentals(
    "SELECT COUNT(*) AS rentals FROM rentals WHERE fuel_type IN ('HYBRID', 'ELECTRIC') AND rating >= 4"
)

ECO_RENTAL_COUNT_AS_WRITTEN_SQL = with_rentals(
    "SELECT COUNT(*) AS rentals FROM rentals WHERE fuel_type IN ('HYBRID', 'ELEECTRIC') AND rating >= 4"
)

LEAST_RENTED_STATES_SQL = with_rentals("""
SELECT state_name, COUNT(*) AS rentals FROM rentals GROUP BY state_name
ORDER BY rentals ASC, state_name ASC NULLS LAST LIMIT 5
""")

TOP_MODELS_SQL = with_rentals("""
SELECT make, model, COUNT(*) AS rentals FROM rentals GROUP BY make, model
ORDER BY rentals DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 10
""")

MODEL_COUNTS_SQL = with_rentals("""
SELECT make, model, COUNT(*) AS rentals FROM rentals GROUP BY make, model
ORDER BY rentals DESC, make ASC NULLS LAST, model ASC NULLS LAST
""")

RENTALS_BY_MODEL_YEAR_SQL = with_rentals("""
SELECT model_year, COUNT(*) AS rentals FROM rentals WHERE model_year BETWEEN 2010 AND 2015
GROUP BY model_year
""")

TOP_ECO_CITIES_SQL = with_rentals("""
SELECT city, COUNT(*) AS rentals FROM rentals WHERE fuel_type IN ('HYBRID', 'ELECTRIC')
GROUP BY city ORDER BY rentals DESC, city ASC NULLS LAST LIMIT 5
""")

AVG_REVIEWS_BY_FUEL_SQL = with_rentals(
    "SELECT fuel_type, AVG(review_count) AS avg_reviews FROM rentals GROUP BY fuel_type"
)

STATE_RENTAL_SUMMARY_SQL = with_rentals("""
SELECT state_name, COUNT(*) AS rentals, AVG(daily_rate) AS avg_daily_rate,
       AVG(rating) AS avg_rating,
       AVG(CASE WHEN fuel_type = 'ELECTRIC' THEN 1.0 ELSE 0.0 END)::DOUBLE AS electric_share
FROM rentals GROUP BY state_name
""")

OWNER_FLEET_SIZES_SQL = with_rentals("""
SELECT owner_id, COUNT(*) AS vehicles, CAST(COUNT(DISTINCT state_name) AS INTEGER) AS states,
       AVG(daily_rate) AS avg_daily_rate
FROM rentals GROUP BY owner_id
""")

CITY_NAMESAKES_SQL = with_rentals("""
SELECT city, CAST(COUNT(DISTINCT state_name) AS INTEGER) AS states, COUNT(*) AS rentals
FROM rentals WHERE city IS NOT NULL GROUP BY city HAVING COUNT(DISTINCT state_name) >= 2
""")

RATING_DISTRIBUTION_SQL = with_rentals(
    "SELECT fuel_type, rating, COUNT(*) AS rentals FROM rentals GROUP BY fuel_type, rating"
)

OWNER_STATE_CONCENTRATION_SQL = with_rentals("""
, per_state AS (
    SELECT owner_id, state_name, COUNT(*) AS vehicles FROM rentals
    WHERE state_name IS NOT NULL GROUP BY ALL
)
SELECT owner_id, SUM(vehicles)::BIGINT AS vehicles, CAST(COUNT(*) AS INTEGER) AS states,
       arg_min(state_name, (-vehicles, state_name)) AS top_state,
       MAX(vehicles) / SUM(vehicles) AS top_state_share
FROM per_state GROUP BY owner_id
""")

MODEL_RATE_SPREAD_BY_STATE_SQL = with_rentals("""
, per_state AS (
    SELECT make, model, state_name, COUNT(*) AS rentals, AVG(daily_rate) AS avg_rate
    FROM rentals WHERE daily_rate IS NOT NULL GROUP BY ALL
)
SELECT make, model, CAST(COUNT(*) AS INTEGER) AS states, SUM(rentals)::BIGINT AS rentals,
       MIN(avg_rate) AS lowest_state_avg_rate, MAX(avg_rate) AS highest_state_avg_rate,
       MAX(avg_rate) - MIN(avg_rate) AS rate_spread
FROM per_state GROUP BY make, model
""")

CITY_RATE_INDEX_SQL = with_rentals("""
, cities AS (
    SELECT state_name, city, COUNT(*) AS rentals, SUM(daily_rate) AS rate_total
    FROM rentals WHERE daily_rate IS NOT NULL GROUP BY ALL
)
SELECT state_name, city, rentals, rate_total / rentals AS avg_daily_rate,
       SUM(rate_total) OVER (PARTITION BY state_name) / SUM(rentals) OVER (PARTITION BY state_name)
           AS state_avg_daily_rate,
       (rate_total / rentals)
           / (SUM(rate_total) OVER (PARTITION BY state_name) / SUM(rentals) OVER (PARTITION BY state_name))
           AS rate_index
FROM cities
""")

# The median is exact here and approximate in the plan; the two agree on small states.
FLEET_AGE_BY_STATE_SQL = with_rentals("""
SELECT state_name, COUNT(*) AS rentals, AVG(model_year) AS avg_model_year,
       quantile_disc(model_year, 0.5) AS median_model_year,
       AVG(CASE WHEN model_year < 2012 THEN 1.0 WHEN model_year >= 2012 THEN 0.0 END) AS share_over_ten_years
FROM rentals GROUP BY state_name
""")
