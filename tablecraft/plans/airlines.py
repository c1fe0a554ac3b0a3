"""Airlines over time and as spelt: mistyped names, and fleets from stored monthly summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import month_start
from tablecraft.functions.text import name_key
from tablecraft.operators import drop_placeholders
from tablecraft.operators.similar_text import within_two_edits
from tablecraft.plans.aviation import with_curated

# How many times as often a name must be used for another to count as a slip of the keyboard.
USES_RATIO = 10
# Size of the sketches: a standard error of 0.8%, and exact for small fleets.
SKETCH_LG_K = 14


def correct_airline_names(*tables: DataFrame) -> DataFrame:
    """Mistyped airline names and the name that was probably meant, from all rows with an ``airline``.

    Names are compared without case, accents, punctuation and spaces. One is mistyped if another, at
    most two edits away, is used ten times as often or more. The nearest is suggested, then the
    most used, then the first by code point.
    """
    named = [t.where(F.col("airline").isNotNull()).groupBy("airline").agg(F.count(F.lit(1)).alias("n")) for t in tables]
    spellings = named[0]
    for more in named[1:]:
        spellings = spellings.unionByName(more)
    spellings = spellings.groupBy("airline").agg(F.sum("n").alias("n"))
    keys = spellings.groupBy(name_key("airline").alias("name_key")).agg(F.sum("n").alias("uses")).where("name_key <> ''")
    often = keys.withColumnRenamed("uses", "suggested_uses").where(F.col("suggested_uses") >= USES_RATIO)
    near = within_two_edits(keys, often, "name_key", F.col("suggested_uses") >= USES_RATIO * F.col("uses"))
    best = F.min(F.struct("distance", (-F.col("suggested_uses")).alias("order"), "right_text", "suggested_uses")).alias("best")
    return near.groupBy(F.col("left_text").alias("name_key"), "uses").agg(best).select(
        "name_key", "uses", F.col("best.right_text").alias("suggested_key"), "best.suggested_uses", "best.distance"
    )


def store_fleet_summaries(m: DataFrame, location: str) -> None:
    """Stores one sketch of aircraft models per airline and month of ``m`` under ``location``.

    The months of ``m`` replace what was stored for them and leave all others alone, so a daily run
    passes only the months that changed. Rows without a date or a real airline don't count.
    """
    flown = drop_placeholders(m, "airline").where(F.col("flight_date").isNotNull())
    model = F.when(~F.col("aircraft").isin("", "0"), F.col("aircraft"))
    summaries = flown.groupBy(month_start("flight_date").alias("month"), "airline").agg(
        F.hll_sketch_agg(model, SKETCH_LG_K).alias("models")
    )
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(location)


def _stored(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("airline string, models binary, month date").parquet(location)


def aircraft_models_between(spark: SparkSession, location: str, first: dt.date, last: dt.date) -> DataFrame:
    """(airline, aircraft_models): distinct models per airline in the months from ``first`` to ``last``, from the summaries."""
    months = _stored(spark, location).where(F.col("month").between(first, last))
    return months.groupBy("airline").agg(F.hll_sketch_estimate(F.hll_union_agg("models")).alias("aircraft_models"))


def aircraft_models_by_year(spark: SparkSession, location: str, months: int = 12) -> DataFrame:
    """(airline, month, aircraft_models): distinct models in the ``months`` months that end with each month.

    Reads the stored summaries only. Each one is merged into the months up to a year later.
    """
    stored = _stored(spark, location)
    latest = stored.agg(F.max("month").alias("latest"))
    until = F.least(F.add_months("month", months - 1), F.col("latest"))
    covered = stored.join(F.broadcast(latest)).withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    return covered.groupBy("airline", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("models")).alias("aircraft_models"))


CORRECT_AIRLINE_NAMES_SQL = with_curated("""
, keys AS (
    SELECT regexp_replace(upper(strip_accents(airline)), '[^A-Z0-9]', '', 'g') AS name_key, COUNT(*) AS uses
    FROM (SELECT airline FROM movements UNION ALL SELECT airline FROM tower_log) WHERE airline IS NOT NULL GROUP BY 1
), near AS (
    SELECT a.name_key, a.uses, b.name_key AS suggested_key, b.uses AS suggested_uses, levenshtein(a.name_key, b.name_key) AS distance
    FROM keys a JOIN keys b ON b.uses >= 10 * a.uses AND abs(length(a.name_key) - length(b.name_key)) <= 2
    WHERE a.name_key <> '' AND b.name_key <> ''
)
SELECT name_key, uses, suggested_key, suggested_uses, CAST(distance AS INTEGER) AS distance
FROM near WHERE distance BETWEEN 1 AND 2
QUALIFY ROW_NUMBER() OVER (PARTITION BY name_key ORDER BY distance, suggested_uses DESC, suggested_key) = 1
""")
