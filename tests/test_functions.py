"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import (
    count_text_to_int,
    empty_as_null,
    hour_of_day,
    iso_date_text,
    lowercase,
    measure_text_to_float,
    name_key,
    parse_day_first_date,
    round_to_int,
    split_field,
    join_fields,
)
from tablecraft.plans.aviation import DOMESTIC_SCOPES


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


@pytest.fixture(scope="module", params=["true", "false"])
def ansi(request, spark):
    """Runs each test with ANSI mode on and off; results must not depend on it."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


DATES = {
    "05/01/2021": dt.date(2021, 1, 5),
    "5/1/2021": dt.date(2021, 1, 5),
    "1/12/2021": dt.date(2021, 12, 1),
    "31/02/2021": None,
    "29/02/2022": None,
    "29/02/2024": dt.date(2024, 2, 29),
    "2021-13-01": None,
    "15/7/22": None,
    "005/01/2021": None,
    " 5/1/2021": None,
    "n/a": None,
    "": None,
    None: None,
}


def test_parse_day_first_date(spark, ansi):
    df = _one_column(spark, list(DATES))
    got = dict(df.select("v", parse_day_first_date("v")).collect())
    assert got == DATES


PASSENGERS = {
    None: 0,
    "": 0,
    " 45": 45,
    "12.7": 12,
    "-12.7": -12,
    "1e2": 100,
    "-1": -1,
    "99999": 99999,
    "3000000000": None,
    "n/a": None,
    "3,5": None,
    " ": None,
    "\t7\n": 7,
}


def test_count_text_to_int(spark, ansi):
    df = _one_column(spark, list(PASSENGERS))
    got = dict(df.select("v", count_text_to_int("v")).collect())
    assert got == PASSENGERS


def test_measure_text_to_float(spark, ansi):
    df = _one_column(spark, [None, "", "12.25", " 7 ", "n/a", "3,5"])
    got = dict(df.select("v", measure_text_to_float("v")).collect())
    assert got == {None: 0.0, "": 0.0, "12.25": 12.25, " 7 ": 7.0, "n/a": None, "3,5": None}


def test_round_to_int_rounds_halves_away_from_zero(spark, ansi):
    df = _one_column(spark, [3.49, 3.5, 4.5, 2.5, -2.5, 1.0, None], "double")
    got = dict(df.select("v", round_to_int("v")).collect())
    assert got == {3.49: 3, 3.5: 4, 4.5: 5, 2.5: 3, -2.5: -3, 1.0: 1, None: None}


def test_iso_date_text_rejoins_parts_unpadded(spark, ansi):
    df = _one_column(spark, ["14/02/2022", "5/1/2021", "n/a", "2021-13-01", "", None])
    got = dict(df.select("v", iso_date_text("v")).collect())
    assert got == {
        "14/02/2022": "2022-02-14",
        "5/1/2021": "2021-1-5",
        "n/a": "a-n",
        "2021-13-01": "2021-13-01",
        "": "",
        None: "",
    }


def test_split_and_join_fields(spark, ansi):
    df = _one_column(spark, ["a.b.c", "a", None])
    rows = df.select("v", split_field("v", ".", 1).alias("second"), join_fields("|", "v", F.lit(None)).alias("j")).collect()
    assert {r.v: (r.second, r.j) for r in rows} == {"a.b.c": ("b", "a.b.c"), "a": (None, "a"), None: (None, "")}


def test_hour_of_day(spark, ansi):
    df = _one_column(spark, ["00:00", "23:59", "24:00", "7:5", "12:60", "", None, "09:30"])
    got = dict(df.select("v", hour_of_day("v")).collect())
    assert got == {"00:00": 0, "23:59": 23, "24:00": None, "7:5": None, "12:60": None, "": None, None: None, "09:30": 9}


def test_empty_as_null_keeps_spaces(spark):
    df = _one_column(spark, ["", " ", "x", None])
    got = dict(df.select("v", empty_as_null("v")).collect())
    assert got == {"": None, " ": " ", "x": "x", None: None}


def test_lowercase_keeps_spaces(spark):
    df = _one_column(spark, ["ELECTRIC ", "Hybrid", None])
    got = dict(df.select("v", lowercase("v")).collect())
    assert got == {"ELECTRIC ": "electric ", "Hybrid": "hybrid", None: None}


def test_name_key_ignores_case_accents_and_punctuation(spark):
    # Made-up airline spellings.
    decomposed = unicodedata.normalize("NFD", "LÍNEAS AÉREAS")
    values = ["L.A.D.S.", "LADS", "lads ", "LÍNEAS AÉREAS", decomposed, "Líneas-Aéreas", None]
    got = dict(_one_column(spark, values).select("v", name_key("v")).collect())
    assert got["L.A.D.S."] == got["LADS"] == got["lads "] == "LADS"
    assert got["LÍNEAS AÉREAS"] == got[decomposed] == got["Líneas-Aéreas"] == "LINEASAEREAS"
    assert got[None] is None


def test_domestic_labels_are_precomposed():
    assert all(unicodedata.is_normalized("NFC", label) for label in DOMESTIC_SCOPES)
    assert "Doméstico" in DOMESTIC_SCOPES


def test_utc_date_ignores_session_time_zone(spark):
    from tablecraft.functions import utc_date

    df = spark.createDataFrame([("2022-01-01 23:30:00+00:00",), ("2022-01-02 00:30:00+00:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Argentina/Buenos_Aires", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(utc_date("t")).collect()] == [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
