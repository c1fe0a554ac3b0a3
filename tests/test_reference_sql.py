"""Every job with an exact answer equals its DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from helpers import bag_difference, tables_dir
from tablecraft import jobs
from tablecraft.plans import airlines, aviation, aviation_reports, flights, rentals, traffic

CASES = [
    (jobs.curate_movements, aviation.CURATED_MOVEMENTS_SQL),
    (jobs.curate_airports, aviation.CURATED_AIRPORTS_SQL),
    (jobs.curate_rentals, rentals.CURATED_RENTALS_SQL),
    (jobs.flight_scope_audit, aviation.FLIGHT_SCOPE_AUDIT_SQL),
    (jobs.late_report_rows, aviation.LATE_REPORT_ROWS_SQL),
    (jobs.cast_passengers, aviation.CAST_PASSENGERS_SQL),
    (jobs.parse_flight_dates, aviation.PARSE_FLIGHT_DATES_SQL),
    (jobs.iso_date_text, aviation.ISO_DATE_TEXT_SQL),
    (jobs.quarantine_bad_movements, aviation.QUARANTINE_BAD_MOVEMENTS_SQL),
    (jobs.dedupe_movements, aviation.DEDUPE_MOVEMENTS_SQL),
    (jobs.movements_quality_by_file, aviation.MOVEMENTS_QUALITY_BY_FILE_SQL),
    (jobs.departure_count, aviation_reports.DEPARTURE_COUNT_SQL),
    (jobs.airline_passengers, aviation_reports.AIRLINE_PASSENGERS_SQL),
    (jobs.movement_log, aviation_reports.MOVEMENT_LOG_SQL),
    (jobs.departures, aviation_reports.DEPARTURES_SQL),
    (jobs.arrivals, aviation_reports.ARRIVALS_SQL),
    (jobs.top_airlines, aviation_reports.TOP_AIRLINES_SQL),
    (jobs.top_aircraft, aviation_reports.TOP_AIRCRAFT_SQL),
    (jobs.top_aircraft_from_airport, aviation_reports.TOP_AIRCRAFT_FROM_AIRPORT_SQL),
    (jobs.drop_placeholders, aviation_reports.DROP_PLACEHOLDERS_SQL),
    (jobs.movements_with_airports, aviation_reports.MOVEMENTS_WITH_AIRPORTS_SQL),
    (jobs.passengers_by_province_month, aviation_reports.PASSENGERS_BY_PROVINCE_MONTH_SQL),
    (jobs.orphan_airport_codes, aviation_reports.ORPHAN_AIRPORT_CODES_SQL),
    (jobs.airport_day_balance, aviation_reports.AIRPORT_DAY_BALANCE_SQL),
    (jobs.route_passenger_totals, aviation_reports.ROUTE_PASSENGER_TOTALS_SQL),
    (jobs.airline_monthly_rank, aviation_reports.AIRLINE_MONTHLY_RANK_SQL),
    (jobs.airport_hourly_profile, aviation_reports.AIRPORT_HOURLY_PROFILE_SQL),
    (jobs.busiest_day_per_airport, aviation_reports.BUSIEST_DAY_PER_AIRPORT_SQL),
    (jobs.top_aircraft_per_airport, aviation_reports.TOP_AIRCRAFT_PER_AIRPORT_SQL),
    (jobs.airport_hop_distance, aviation_reports.AIRPORT_HOP_DISTANCE_SQL),
    (jobs.airport_route_components, aviation_reports.AIRPORT_ROUTE_COMPONENTS_SQL),
    (jobs.airline_name_variants, aviation_reports.AIRLINE_NAME_VARIANTS_SQL),
    (jobs.flight_class_monthly, aviation_reports.FLIGHT_CLASS_MONTHLY_SQL),
    (jobs.route_monthly_balance, aviation_reports.ROUTE_MONTHLY_BALANCE_SQL),
    (jobs.airline_route_share, aviation_reports.AIRLINE_ROUTE_SHARE_SQL),
    (jobs.airport_monthly_growth, aviation_reports.AIRPORT_MONTHLY_GROWTH_SQL),
    (jobs.airline_passenger_km, traffic.AIRLINE_PASSENGER_KM_SQL),
    (jobs.airport_silent_periods, traffic.AIRPORT_SILENT_PERIODS_SQL),
    (jobs.nearest_active_airfields, traffic.NEAREST_ACTIVE_AIRFIELDS_SQL),
    (jobs.traffic_subtotals, traffic.TRAFFIC_SUBTOTALS_SQL),
    (jobs.correct_airline_names, airlines.CORRECT_AIRLINE_NAMES_SQL),
    (jobs.match_flights, flights.MATCH_FLIGHTS_SQL),
    (jobs.route_punctuality, flights.ROUTE_PUNCTUALITY_SQL),
    (jobs.fastest_connections, flights.FASTEST_CONNECTIONS_SQL),
    (jobs.fleet_age_by_state, rentals.FLEET_AGE_BY_STATE_SQL),
    (jobs.enrich_listings_with_states, rentals.ENRICH_LISTINGS_WITH_STATES_SQL),
    (jobs.rentals_states_outer_join, rentals.RENTALS_STATES_OUTER_JOIN_SQL),
    (jobs.unmatched_listing_states, rentals.UNMATCHED_LISTING_STATES_SQL),
    (jobs.round_ratings, rentals.ROUND_RATINGS_SQL),
    (jobs.lowercase_fuel_types, rentals.LOWERCASE_FUEL_TYPES_SQL),
    (jobs.fuel_types, rentals.FUEL_TYPES_SQL),
    (jobs.eco_rental_count, rentals.ECO_RENTAL_COUNT_SQL),
    (jobs.eco_rental_count_as_written, rentals.ECO_RENTAL_COUNT_AS_WRITTEN_SQL),
    (jobs.least_rented_states, rentals.LEAST_RENTED_STATES_SQL),
    (jobs.top_models, rentals.TOP_MODELS_SQL),
    (jobs.model_counts, rentals.MODEL_COUNTS_SQL),
    (jobs.rentals_by_model_year, rentals.RENTALS_BY_MODEL_YEAR_SQL),
    (jobs.top_eco_cities, rentals.TOP_ECO_CITIES_SQL),
    (jobs.avg_reviews_by_fuel, rentals.AVG_REVIEWS_BY_FUEL_SQL),
    (jobs.state_rental_summary, rentals.STATE_RENTAL_SUMMARY_SQL),
    (jobs.owner_fleet_sizes, rentals.OWNER_FLEET_SIZES_SQL),
    (jobs.owner_state_concentration, rentals.OWNER_STATE_CONCENTRATION_SQL),
    (jobs.model_rate_spread_by_state, rentals.MODEL_RATE_SPREAD_BY_STATE_SQL),
    (jobs.city_rate_index, rentals.CITY_RATE_INDEX_SQL),
    (jobs.city_namesakes, rentals.CITY_NAMESAKES_SQL),
    (jobs.rating_distribution, rentals.RATING_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    where = tables_dir(folder)
    problem = bag_difference(job(spark, where), sql, where)
    assert problem is None, problem


ANSI_SENSITIVE = [
    (jobs.curate_movements, aviation.CURATED_MOVEMENTS_SQL),
    (jobs.curate_airports, aviation.CURATED_AIRPORTS_SQL),
    (jobs.curate_rentals, rentals.CURATED_RENTALS_SQL),
    (jobs.cast_passengers, aviation.CAST_PASSENGERS_SQL),
    (jobs.parse_flight_dates, aviation.PARSE_FLIGHT_DATES_SQL),
    (jobs.airport_hourly_profile, aviation_reports.AIRPORT_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", ANSI_SENSITIVE, ids=[job.__name__ for job, _ in ANSI_SENSITIVE])
def test_job_matches_reference_sql_with_ansi_off(spark, job, sql):
    where = tables_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        problem = bag_difference(job(spark, where), sql, where)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert problem is None, problem
