"""Landed files load whole or fail, and only decimal text becomes a number."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tablecraft.functions.dates import hour_of_day
from tablecraft.functions.numbers import text_to_float, text_to_int
from tablecraft.operators.projections import cast_columns, drop_null_rows
from tablecraft.operators.sets import union_by_name
from tablecraft.plans.aviation import RAW_MOVEMENT_COLUMNS


def write_report(path: Path, columns, value: str) -> None:
    path.write_text(";".join(columns) + "\n" + ";".join([value] * len(columns)) + "\n")


@pytest.fixture
def folder():
    return Path(tempfile.mkdtemp(prefix="tablecraft-strict-"))


def test_numbers_only_from_decimal_text(spark):
    texts = ["NaN", "Infinity", "12f", "12d", "0x1p3", " 1.5 ", "1e2", ".5", "-3.", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(text_to_float("t")).collect()] == [None] * 5 + [1.5, 100.0, 0.5, -3.0, None]
    long = spark.createDataFrame([("1." + "9" * 25,)], "t string")
    assert long.select(text_to_int("t")).first()[0] == 1
    cast = cast_columns(spark.createDataFrame([("12.7", "12.7", "12f")], "a string, b string, c string"), {"a": "bigint", "b": "smallint", "c": "double"})
    assert tuple(cast.first()) == (12, 12, None)


def test_small_rules(spark):
    assert spark.createDataFrame([("10:30\n",)], "t string").select(hour_of_day("t")).first()[0] is None
    frame = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "fecha double")
    assert drop_null_rows(frame, ["fecha"]).count() == 1
    assert union_by_name(frame, frame.withColumnRenamed("fecha", "Fecha")).columns == ["fecha"]
