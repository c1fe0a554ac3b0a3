"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the input Parquet tables
(``flight_movements``, ``airport_details``, ``car_listings``, ``state_geo``, ``tower_log``), reads the whole
tables and returns a lazy DataFrame. Curation is part of every plan, so Catalyst prunes the
columns and pushes the filters of each report down to the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import airlines, aviation, aviation_reports, fleets, flights, positions, rate_model, rentals, traffic
from tablecraft.session import scratch_path
from tablecraft.sources import read_table

MOVEMENTS = "flight_movements"
AIRPORTS = "airport_details"
LISTINGS = "car_listings"
STATES = "state_geo"
TOWERS = "tower_log"


def raw_movements(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, MOVEMENTS)


def raw_airports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, AIRPORTS)


def raw_listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTINGS)


def raw_states(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, STATES)


def curate_movements(spark: SparkSession, tables: str) -> DataFrame:
    """Typed domestic movements (ten columns) from the raw report lines."""
    return aviation.curate_movements(raw_movements(spark, tables))


def curate_airports(spark: SparkSession, tables: str) -> DataFrame:
    """The typed 21-column airports table from the airfield register."""
    return aviation.curate_airports(raw_airports(spark, tables))


def curate_rentals(spark: SparkSession, tables: str) -> DataFrame:
    """The eleven-column rentals table from listings and the state register."""
    return rentals.curate_rentals(raw_listings(spark, tables), raw_states(spark, tables))


# Aviation: audits of raw lines.


def flight_scope_audit(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.flight_scope_audit(raw_movements(spark, tables))


def late_report_rows(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.late_report_rows(raw_movements(spark, tables))


def cast_passengers(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.cast_passengers(raw_movements(spark, tables))


def parse_flight_dates(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.parse_flight_dates(raw_movements(spark, tables))


def iso_date_text(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.iso_date_texts(raw_movements(spark, tables))


def quarantine_bad_movements(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes the unreadable domestic lines, with reasons, to ``out`` (by default a new
    folder under the shared checkpoint root) and returns the written table."""
    target = out or scratch_path(spark, "quarantine")
    return aviation.write_quarantine(raw_movements(spark, tables), target)


def movements_quality_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.movements_quality_by_file(raw_movements(spark, tables))


def dedupe_movements(spark: SparkSession, tables: str) -> DataFrame:
    return aviation.dedupe_movements(curate_movements(spark, tables))


# Aviation reports.


def departure_count(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.departure_count(curate_movements(spark, tables))


def airline_passengers(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airline_passengers(curate_movements(spark, tables))


def movement_log(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.movement_log(curate_movements(spark, tables))


def departures(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.departures(curate_movements(spark, tables))


def arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.arrivals(curate_movements(spark, tables))


def top_airlines(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.top_airlines(curate_movements(spark, tables))


def top_aircraft(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.top_aircraft(curate_movements(spark, tables))


def top_aircraft_from_airport(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.top_aircraft_from_airport(curate_movements(spark, tables))


def drop_placeholders(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.drop_placeholder_aircraft(curate_movements(spark, tables))


def movements_with_airports(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.movements_with_airports(
        curate_movements(spark, tables), curate_airports(spark, tables)
    )


def passengers_by_province_month(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.passengers_by_province_month(
        curate_movements(spark, tables), curate_airports(spark, tables)
    )


def orphan_airport_codes(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.orphan_airport_codes(
        curate_movements(spark, tables), curate_airports(spark, tables)
    )


def airport_day_balance(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airport_day_balance(curate_movements(spark, tables))


def route_passenger_totals(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.route_passenger_totals(curate_movements(spark, tables))


def airline_monthly_rank(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airline_monthly_rank(curate_movements(spark, tables))


def airport_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airport_hourly_profile(curate_movements(spark, tables))


def busiest_day_per_airport(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.busiest_day_per_airport(curate_movements(spark, tables))


def top_aircraft_per_airport(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.top_aircraft_per_airport(curate_movements(spark, tables))


def distinct_aircraft_by_airline(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.distinct_aircraft_by_airline(curate_movements(spark, tables))


def passenger_quantiles_by_airport(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.passenger_quantiles_by_airport(curate_movements(spark, tables))


def airport_hop_distance(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airport_hop_distance(curate_movements(spark, tables))


def airport_route_components(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airport_route_components(curate_movements(spark, tables))


def airline_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airline_name_variants(curate_movements(spark, tables))


def flight_class_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.flight_class_monthly(curate_movements(spark, tables))


def route_monthly_balance(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.route_monthly_balance(curate_movements(spark, tables))


def airline_route_share(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airline_route_share(curate_movements(spark, tables))


def airport_monthly_growth(spark: SparkSession, tables: str) -> DataFrame:
    return aviation_reports.airport_monthly_growth(curate_movements(spark, tables))


def airline_passenger_km(spark: SparkSession, tables: str) -> DataFrame:
    return traffic.airline_passenger_km(curate_movements(spark, tables), curate_airports(spark, tables))


def airport_silent_periods(spark: SparkSession, tables: str) -> DataFrame:
    return traffic.airport_silent_periods(curate_movements(spark, tables))


def airport_movement_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return traffic.airport_movement_forecast(curate_movements(spark, tables))


# Rentals: joins and audits of raw listings.


def enrich_listings_with_states(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.enrich_listings_with_states(raw_listings(spark, tables), raw_states(spark, tables))


def locate_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The state whose mapped outline holds each listing, next to the one that it claims."""
    return positions.locate_listings(raw_listings(spark, tables), raw_states(spark, tables))


def rentals_states_outer_join(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.rentals_states_outer_join(raw_listings(spark, tables), raw_states(spark, tables))


def unmatched_listing_states(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.unmatched_listing_states(raw_listings(spark, tables), raw_states(spark, tables))


def round_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.round_ratings(raw_listings(spark, tables))


def lowercase_fuel_types(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.lowercase_fuel_types(raw_listings(spark, tables))


# Rental reports.


def fuel_types(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.fuel_types(curate_rentals(spark, tables))


def eco_rental_count(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.eco_rental_count(curate_rentals(spark, tables))


def eco_rental_count_as_written(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.eco_rental_count_as_written(curate_rentals(spark, tables))


def least_rented_states(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.least_rented_states(curate_rentals(spark, tables))


def top_models(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.top_models(curate_rentals(spark, tables))


def model_counts(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.model_counts(curate_rentals(spark, tables))


def rentals_by_model_year(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.rentals_by_model_year(curate_rentals(spark, tables))


def top_eco_cities(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.top_eco_cities(curate_rentals(spark, tables))


def avg_reviews_by_fuel(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.avg_reviews_by_fuel(curate_rentals(spark, tables))


def state_rental_summary(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.state_rental_summary(curate_rentals(spark, tables))


def owner_fleet_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.owner_fleet_sizes(curate_rentals(spark, tables))


def owner_state_concentration(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.owner_state_concentration(curate_rentals(spark, tables))


def model_rate_spread_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.model_rate_spread_by_state(curate_rentals(spark, tables))


def city_rate_index(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.city_rate_index(curate_rentals(spark, tables))


def city_namesakes(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.city_namesakes(curate_rentals(spark, tables))


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.rating_distribution(curate_rentals(spark, tables))


def daily_rate_quantiles_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.daily_rate_quantiles_by_state(curate_rentals(spark, tables))


def fleet_age_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return rentals.fleet_age_by_state(curate_rentals(spark, tables))


def daily_rate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Trains the daily-rate model on most listings and scores every curated rental."""
    return rate_model.train_and_score(curate_rentals(spark, tables))


def daily_rate_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out mean absolute error of the daily-rate model next to a median baseline."""
    return rate_model.held_out_error(rate_model.train_and_score(curate_rentals(spark, tables)))


def airport_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Airports by their importance in the route network."""
    return traffic.airport_importance(curate_movements(spark, tables))


def nearest_active_airfields(spark: SparkSession, tables: str) -> DataFrame:
    """The three nearest airfields with traffic for each airfield without."""
    return traffic.nearest_active_airfields(curate_movements(spark, tables), curate_airports(spark, tables))


def traffic_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Movements and passengers by province, airline and month, with all subtotals and the grand total."""
    return traffic.traffic_subtotals(curate_movements(spark, tables), curate_airports(spark, tables))


def models_listed_together(spark: SparkSession, tables: str) -> DataFrame:
    """Sets of vehicle models that many owners list together."""
    return fleets.models_listed_together(curate_rentals(spark, tables))


# Messages of control towers.


def match_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Take-offs with their landing at the other end, and how late both were."""
    return flights.match_flights(read_table(spark, tables, TOWERS))


def route_punctuality(spark: SparkSession, tables: str) -> DataFrame:
    """How late the flights of each route leave and arrive, per month."""
    return flights.route_punctuality(match_flights(spark, tables))


def fastest_connections(spark: SparkSession, tables: str) -> DataFrame:
    """The fastest journey with one change between any two airports, next to the fastest direct flight."""
    matched = scratch_path(spark, "flights")
    match_flights(spark, tables).write.parquet(matched)
    return flights.fastest_connections(spark.read.parquet(matched))


def correct_airline_names(spark: SparkSession, tables: str) -> DataFrame:
    """Mistyped airline names, and the name that was probably meant."""
    return airlines.correct_airline_names(curate_movements(spark, tables), read_table(spark, tables, TOWERS))


def aircraft_models_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct aircraft models per airline in the twelve months up to each month, from stored summaries."""
    summaries = scratch_path(spark, "fleet-summaries")
    airlines.store_fleet_summaries(curate_movements(spark, tables), summaries)
    return airlines.aircraft_models_by_year(spark, summaries)
