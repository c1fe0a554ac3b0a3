"""The airfield register with its history: what was valid when, and movements with the data of their day.

An entry holds from its first day until the next one of the same airfield begins. New changes may
arrive in any order and more than once; the periods are always those of all changes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions import empty_as_null
from tablecraft.plans.aviation import with_curated
from tablecraft.sources import publish_table

_VALUES = ("name", "province", "traffic")


def _with_periods(entries: DataFrame) -> DataFrame:
    """One entry per airfield and first day, that of the latest change, valid until the next begins."""
    latest = F.max_by(F.struct(*_VALUES, "change_id"), F.coalesce("change_id", F.lit(-1))).alias("entry")
    one_each = entries.groupBy("airport", "valid_from").agg(latest)
    following = F.lead("valid_from").over(Window.partitionBy("airport").orderBy(F.asc_nulls_first("valid_from")))
    return one_each.select("airport", "valid_from", following.alias("valid_until"), "entry.*")


def first_entries(register: DataFrame) -> DataFrame:
    """The history of a register without changes: entries without a first day and without an end."""
    values = [empty_as_null(c).alias(c) for c in _VALUES]
    start = register.select(F.col("local_code").alias("airport"), F.lit(None).cast("date").alias("valid_from"), *values)
    return _with_periods(start.withColumn("change_id", F.lit(None).cast("long")))


def with_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with ``changes`` added: each closes the period before it; known changes alter nothing."""
    values = [empty_as_null(c).alias(c) for c in _VALUES]
    new = changes.select(F.col("local_code").alias("airport"), "valid_from", *values, "change_id")
    return _with_periods(history.drop("valid_until").unionByName(new))


def apply_changes(changes: DataFrame, name: str, root: str) -> None:
    """Replaces the published history ``name`` by one that includes ``changes``."""
    publish_table(with_changes(changes.sparkSession.table(name), changes), name, root)


def movements_with_register_history(m: DataFrame, history: DataFrame) -> DataFrame:
    """Every movement with the airfield's name, province and traffic class on the day of the movement.

    NULL where the airport or the date is missing or the airfield had no entry on that day.
    """
    values = [F.col(c).alias(f"entry_{c}") for c in ("airport", *_VALUES, "valid_from", "valid_until")]
    begun = F.col("entry_valid_from").isNull() | (F.col("entry_valid_from") <= F.col("flight_date"))
    not_over = F.col("entry_valid_until").isNull() | (F.col("flight_date") < F.col("entry_valid_until"))
    valid = (F.col("airport") == F.col("entry_airport")) & F.col("flight_date").isNotNull() & begun & not_over
    return m.join(history.select(*values), valid, "left").select(
        "flight_date",
        "movement_type",
        "airport",
        "passengers",
        F.col("entry_name").alias("airport_name"),
        F.col("entry_province").alias("province"),
        F.col("entry_traffic").alias("traffic"),
        F.col("entry_valid_from").alias("valid_from"),
    )


MOVEMENTS_WITH_REGISTER_HISTORY_SQL = with_curated("""
, entries AS (
    SELECT local_code, NULL::DATE AS valid_from, name, province, traffic, -1 AS change_id FROM airport_details
    UNION ALL SELECT local_code, valid_from, name, province, traffic, change_id FROM register_changes
), latest AS (
    SELECT * FROM entries QUALIFY ROW_NUMBER() OVER (PARTITION BY local_code, valid_from ORDER BY change_id DESC) = 1
), numbered AS (SELECT *, ROW_NUMBER() OVER () AS id FROM movements
), valid AS (
    SELECT m.id, l.* FROM numbered m
    JOIN latest l ON l.local_code = m.airport AND m.flight_date IS NOT NULL AND COALESCE(l.valid_from <= m.flight_date, TRUE)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY m.id ORDER BY l.valid_from DESC NULLS LAST) = 1
)
SELECT m.flight_date, m.movement_type, m.airport, m.passengers, NULLIF(v.name, '') AS airport_name,
       NULLIF(v.province, '') AS province, NULLIF(v.traffic, '') AS traffic, v.valid_from
FROM numbered m LEFT JOIN valid v USING (id)
""")
