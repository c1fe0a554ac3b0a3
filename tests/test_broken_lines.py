"""Lines with missing or extra fields are set aside with their file and never loaded."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

import pytest

from tablecraft.functions.numbers import text_to_int
from tablecraft.plans.aviation import RAW_AIRPORT_COLUMNS, RAW_MOVEMENT_COLUMNS
from tablecraft.plans.source_files import AIRPORT_NAMES, MOVEMENT_NAMES, load_source_movements

ROW = dict.fromkeys(RAW_MOVEMENT_COLUMNS, "x") | {"flight_scope": "Domestico", "flight_date": "1/2/2022", "passengers": "7"}


def damaged_file(path: Path, columns, row) -> tuple[str, str]:
    """A made-up file of one whole line, one cut off after its third field and one with a field more."""
    whole = ";".join(row[c] for c in columns)
    short, long = ";".join(row[c] for c in columns[:3]), f"{whole};more"
    path.write_text("\n".join([";".join(columns), whole, short, long]) + "\n")
    return short, long


@pytest.fixture
def folder():
    path = Path(tempfile.mkdtemp(prefix="tablecraft-broken-"))
    (path / "in").mkdir()
    return path


def rejected(spark, table):
    return sorted(tuple(row) for row in spark.table(table).collect())


def test_publishers_files_set_broken_lines_aside(spark, folder):
    row = {theirs: ROW[own] for theirs, own in MOVEMENT_NAMES.items()}
    lines = damaged_file(folder / "in" / "a.csv", list(MOVEMENT_NAMES), row)
    (folder / "airports.csv").write_text(";".join(AIRPORT_NAMES) + "\n" + ";".join("1" for _ in AIRPORT_NAMES) + "\n")
    names = {f"{kind}_table": f"broken_{kind}_{uuid.uuid4().hex[:8]}" for kind in ("movements", "airports")}
    loaded = load_source_movements(spark, str(folder / "airports.csv"), str(folder / "tables"), str(folder / "in"), **names)
    assert [row.passengers for row in loaded.collect()] == [7]
    assert rejected(spark, f"{names['movements_table']}_rejected") == sorted(("a.csv", line) for line in lines)


def test_integers_from_exact_decimal_text(spark):
    expected = {
        "12\x01": None, "１２": None, "١": None, "1.99999999999999999999e0": 1, "1.23456e3": 1234, "-12.9e-1": -1, "1e2": 100,
        "12345678901": None, "0e99": 0, "1e99": None, "1e-99999999999": 0, "1e99999999999": None, ".5": 0, "7.": 7, "+3": 3, "e5": None,
        "-2147483648": -2147483648, "2147483648": None, "000000000012": 12, "": None, " 45\n": 45, "0.00012e4": 1, "99.5e-2": 0,
    }
    frame = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {row.t: row.n for row in frame.select("t", text_to_int("t").alias("n")).collect()} == expected
