"""The daily-rate model learns a known relationship, and scores every rental.

The invented listings carry almost no relation between rate and the listing's attributes,
so on them the model can only be held to the level of a constant median; the learning
itself is checked on rows built here with a known price rule.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import tables_dir
from tablecraft import jobs
from tablecraft.plans import rate_model


def _built_rentals(spark, n=6000):
    """Made-up rentals whose rate follows the make, the year and the state, with noise."""
    ids = spark.range(n)
    make = F.concat(F.lit("Make"), (F.col("id") % 5).cast("string"))
    state = F.when(F.col("id") % 7 == 0, "Nevada").otherwise("Ohio")
    year = (2005 + F.col("id") % 15).cast("int")
    noise = (F.rand(7) - 0.5) * 10
    rate = 40 + (F.col("id") % 5) * 25 + (year - 2005) * 3 + F.when(state == "Nevada", 30).otherwise(0) + noise
    return ids.select(
        F.when(F.col("id") % 3 == 0, "ELECTRIC").otherwise("GASOLINE").alias("fuel_type"),
        (F.col("id") % 5 + 1).cast("int").alias("rating"),
        (F.col("id") % 50).cast("int").alias("trips_taken"),
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") % 20).cast("int")).alias("review_count"),
        F.lit("Town").alias("city"),
        state.alias("state_name"),
        F.col("id").alias("owner_id"),
        rate.cast("int").alias("daily_rate"),
        make.alias("make"),
        F.concat(make, F.lit("-m")).alias("model"),
        F.when(F.col("id") % 13 == 0, None).otherwise(year).alias("model_year"),
    )


def test_model_learns_a_known_price_rule(spark):
    scored = rate_model.train_and_score(_built_rentals(spark)).cache()
    error = rate_model.held_out_error(scored).first()
    assert error.test_rows > 800
    assert error.model_mae < 0.25 * error.median_mae, error
    scored.unpersist()


def test_model_scores_every_rental_and_holds_out_a_fifth(spark):
    rentals = jobs.curate_rentals(spark, tables_dir("sf0.01"))
    scored = rate_model.train_and_score(rentals).cache()
    assert scored.count() == rentals.count()
    assert scored.where("predicted_rate IS NULL").count() == 0
    assert scored.select(*rentals.columns).exceptAll(rentals).count() == 0
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert 0.7 < splits["train"] / sum(splits.values()) < 0.9
    error = rate_model.held_out_error(scored).first()
    assert error.model_mae < 1.1 * error.median_mae, error
    scored.unpersist()


def test_split_is_reproducible(spark):
    rentals = jobs.curate_rentals(spark, tables_dir("sf0.001"))
    first = sorted(r.split for r in rate_model.prepare_features(rentals).collect())
    second = sorted(r.split for r in rate_model.prepare_features(rentals).collect())
    assert first == second


def test_accuracy_job_reports_one_row(spark):
    rows = jobs.daily_rate_model_accuracy(spark, tables_dir("sf0.001")).collect()
    assert len(rows) == 1 and rows[0].test_rows > 0
    assert rows[0].model_mae >= 0 and rows[0].median_mae >= 0
