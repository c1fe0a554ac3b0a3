"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("flight_movements", "airport_details", "car_listings", "state_geo", "tower_log", "register_changes")


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` with each input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag_difference(df: DataFrame, sql: str, folder: str) -> str | None:
    """None when the Spark result equals the SQL result as a bag of rows, else a description."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, folder)
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return f"columns differ: spark {s_names} vs sql {d_names}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return None
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return (
        f"rows differ ({sum(a.values())} spark, {sum(b.values())} sql); "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
