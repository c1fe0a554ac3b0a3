"""Parquet tables: reading input folders, and curated catalog tables.

A published table is a view of its latest version, which is a table with a folder of its own.
It is replaced by writing a complete new version and only then redefining the view, in one
statement. Readers always find a whole table, also while a run writes or after it failed. Earlier
versions stay in the catalog and on storage for rollback until a retention process drops them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Property of a published view that names the table behind it.
_STORED_IN = "tablecraft.stored_in"
# Property of a view published in parts: which version holds which parts.
_PARTS = "tablecraft.parts"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored at ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Returns a whole catalog table by (optionally qualified) name."""
    return spark.table(name)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _check_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?", name):
        raise ValueError(f"not a table name: {name!r}")


def _stored_table(spark: SparkSession, name: str) -> str:
    """The table that holds the rows of ``name``: the latest version if it was published, else itself."""
    if spark.catalog.getTable(name).tableType != "VIEW":
        return name
    return _properties(spark, name).get(_STORED_IN, name)


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()}


def append_table(df: DataFrame, name: str, by_name: bool = True) -> None:
    """Appends rows to an existing table, keeping what it holds.

    ``by_name`` (the default) matches columns by name and fails on a missing column; with
    ``by_name=False`` columns are matched by position, as ``INSERT INTO`` does.
    """
    spark = df.sparkSession
    columns = spark.table(name).columns
    if by_name:
        missing = [c for c in columns if c not in df.columns]
        extra = [c for c in df.columns if c not in columns]
        if missing or extra:
            raise ValueError(f"{name}: missing columns {missing}, unknown columns {extra}")
    else:
        df = df.toDF(*columns)
    stored = _stored_table(spark, name)
    df.select(*spark.table(stored).columns).write.insertInto(stored, overwrite=False)


def publish_table(df: DataFrame, name: str, root: str, partition_by: Sequence[str] = ()) -> str:
    """Replaces table ``name`` with the rows of ``df``, written as a new version under ``root``.

    Returns the folder of the new version. With ``partition_by`` the version is laid out in
    folders by those columns, so filters on them skip whole folders. The rows are
    rebalanced by those columns first: adaptive execution splits a partition value holding
    a large share of the rows over several write tasks and merges small ones, so files
    come out near the advisory partition size at any scale. A table of that name which was not
    published here is left alone, and the call fails.
    """
    _check_name(name)
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is not a published table; drop or rename it first")
    version = uuid.uuid4().hex
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(location)

    stored = f"{name}_{version}"
    columns = ", ".join(f"{_quoted(field.name)} {field.dataType.simpleString()}" for field in df.schema)
    partitioned = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    # Types are declared, because those of partition columns can't be told from folder names.
    spark.sql(f"CREATE TABLE {_quoted(stored)} ({columns}) USING parquet {partitioned} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(stored)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quoted(name)} TBLPROPERTIES ('{_STORED_IN}' = '{stored}') "
        f"AS SELECT {', '.join(_quoted(c) for c in df.columns)} FROM {_quoted(stored)}"
    )
    return location


def publish_parts(df: DataFrame, name: str, part: str, location: str | None = None) -> None:
    """Replaces those parts of table ``name`` that ``df`` has rows for, and leaves all others as they are.

    ``part`` is a column of few dates or numbers, such as the month; its NULLs are a part too. The first
    call creates the table and names its ``location``. Rows are written beside the current ones, then
    the view changes over to them in one statement, so readers find either the old or the new parts.
    """
    _check_name(name)
    spark, stored = df.sparkSession, f"{name}_parts"
    known = spark.catalog.tableExists(name)
    if known == (location is not None):
        raise ValueError(f"{name}: name a location for a new table, and only then")
    version = uuid.uuid4().hex
    columns = [c for c in df.columns if c != part]
    if not known:
        fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.select(*columns, part).schema)
        spark.sql(
            f"CREATE TABLE {_quoted(stored)} ({fields}, version STRING) USING parquet "
            f"PARTITIONED BY (version, {_quoted(part)}) LOCATION '{location}'"
        )
        held: dict[str, list[str]] = {}
    else:
        properties = _properties(spark, name)
        held, location = json.loads(properties[_PARTS]), properties[f"{_PARTS}.location"]
    written = f"{location}/version={version}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(written)
    spark.catalog.recoverPartitions(stored)
    found = [row["partition"] for row in spark.sql(f"SHOW PARTITIONS {_quoted(stored)}").collect()]
    new = [text.split(f"/{part}=", 1)[1] for text in found if text.startswith(f"version={version}/")]
    held = {v: [p for p in parts if p not in new] for v, parts in held.items()} | {version: new}
    held = {v: parts for v, parts in held.items() if parts}

    value = f"coalesce(CAST({_quoted(part)} AS STRING), '__HIVE_DEFAULT_PARTITION__')"
    current = [f"(version = '{v}' AND {value} IN ({', '.join(map(repr, parts))}))" for v, parts in held.items()]
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quoted(name)} TBLPROPERTIES ('{_PARTS}' = '{json.dumps(held)}', '{_PARTS}.location' = '{location}') "
        f"AS SELECT {', '.join(_quoted(c) for c in df.columns)} FROM {_quoted(stored)} WHERE {' OR '.join(current) or 'false'}"
    )
