"""Landed files under the column names that their publishers use.

The publishers of movement reports, of the airfield register, of listings and of states name
columns in their own way, and have changed the order of columns and the case of names over time.
Each file is matched by name here, whatever its order and case, and gets the column names that
curation reads. A file that lacks a column fails the load, and the tables stay as they were. Lines
with missing or extra fields are set aside in ``<table>_rejected``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import drop_columns, fill_nulls, rename_columns, select_columns, union_by_name
from tablecraft.plans.aviation import curate_airports
from tablecraft.plans.refresh import movements_by_day, publish_lines, typed_listings
from tablecraft.plans.rentals import curate_rentals
from tablecraft.sources import read_csv_lines, read_csv_strings, scan_table, whole_lines
from tablecraft.sources.csv import BROKEN_LINE, LANDED_FILE

# Publisher's column name: name in this library.
MOVEMENT_NAMES = {
    "Fecha": "flight_date",
    "Hora UTC": "time_utc",
    "Clase de Vuelo (todos los vuelos)": "flight_class",
    "Clasificación Vuelo": "flight_scope",
    "Tipo de Movimiento": "movement_type",
    "Aeropuerto": "airport",
    "Origen / Destino": "other_airport",
    "Aerolinea Nombre": "airline",
    "Aeronave": "aircraft",
    "Pasajeros": "passengers",
    "Calidad dato": "data_quality",
}
AIRPORT_NAMES = {
    "local": "local_code",
    "oaci": "icao_code",
    "iata": "iata_code",
    "tipo": "facility_type",
    "denominacion": "name",
    "coordenadas": "coordinates",
    "latitud": "latitude",
    "longitud": "longitude",
    "elev": "elevation",
    "uom_elev": "elevation_unit",
    "ref": "ref_place",
    "distancia_ref": "ref_distance",
    "direccion_ref": "ref_direction",
    "condicion": "status",
    "control": "control",
    "region": "region",
    "fir": "fir",
    "uso": "usage",
    "trafico": "traffic",
    "sna": "sna",
    "concesionado": "concession",
    "provincia": "province",
    "inhab": "inhabilitated",
}
LISTING_NAMES = {
    "fuelType": "fuel_type",
    "rating": "rating",
    "renterTripsTaken": "renter_trips_taken",
    "reviewCount": "review_count",
    "location.city": "location_city",
    "location.country": "location_country",
    "location.latitude": "location_latitude",
    "location.longitude": "location_longitude",
    "location.state": "location_state",
    "owner.id": "owner_id",
    "rate.daily": "rate_daily",
    "vehicle.make": "vehicle_make",
    "vehicle.model": "vehicle_model",
    "vehicle.type": "vehicle_type",
    "vehicle.year": "vehicle_year",
}
STATE_NAMES = {
    "United States Postal Service state abbreviation": "state_code",
    "Geo Point": "geo_point",
    "Geo Shape": "geo_shape",
    "Year": "year",
    "Official Code State": "official_code",
    "Official Name State": "official_name",
    "Iso 3166-3 Area Code": "iso_area_code",
    "Type": "type",
    "State FIPS Code": "fips_code",
    "State GNIS Code": "gnis_code",
}


def read_named(spark: SparkSession, path: str, names: Mapping[str, str], sep: str) -> DataFrame:
    """The text columns of the files at ``path``, renamed by ``names`` and in its order.

    Names match in upper or lower case; columns that ``names`` lacks are left out. Fails with the
    names of missing columns. Files below one path must share one layout, which is checked. Broken lines
    are marked as by ``read_csv_lines``.
    """
    header = read_csv_strings(spark, path, sep).columns
    found = {column.lower(): column for column in header}
    missing = [name for name in names if name.lower() not in found]
    if missing:
        raise ValueError(f"{path}: header lacks expected columns {missing}")
    lines = read_csv_lines(spark, path, header, sep)
    renamed = rename_columns(lines, {found[name.lower()]: own for name, own in names.items()})
    return select_columns(renamed, [*names.values(), BROKEN_LINE, LANDED_FILE])


def load_source_movements(
    spark: SparkSession,
    airport_file: str,
    root: str,
    *movement_files: str,
    movements_table: str = "movements",
    airports_table: str = "airports",
    sep: str = ";",
) -> DataFrame:
    """Replaces the movements and airports tables from the publisher's files; returns the movements.

    Each of ``movement_files`` is a file or folder with a layout of its own.
    """
    register = read_named(spark, airport_file, AIRPORT_NAMES, sep)
    extracts = [read_named(spark, path, MOVEMENT_NAMES, sep) for path in movement_files]
    lines = drop_columns(union_by_name(*extracts), ["data_quality"])
    # The publisher leaves the count of a flight without passengers empty.
    curate = lambda whole: movements_by_day(fill_nulls(whole, {"passengers": "0"}))
    publish_lines(lines, curate, movements_table, root)
    publish_lines(register, curate_airports, airports_table, root)
    return scan_table(spark, movements_table)


def load_source_rentals(
    spark: SparkSession,
    listing_files: str,
    state_file: str,
    root: str,
    rentals_table: str = "rentals",
    listing_sep: str = ",",
    state_sep: str = ";",
) -> DataFrame:
    """Replaces the rentals table from the publishers' files and returns it."""
    listings = read_named(spark, listing_files, LISTING_NAMES, listing_sep)
    states = read_named(spark, state_file, STATE_NAMES, state_sep)
    curate = lambda whole: curate_rentals(typed_listings(whole), whole_lines(states))
    publish_lines(listings, curate, rentals_table, root, register=states)
    return scan_table(spark, rentals_table)
