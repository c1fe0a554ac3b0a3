"""Whole-table invariants and result order on the regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from tablecraft import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_add_up_to_the_curated_tables(spark, folder):
    movements = jobs.curate_movements(spark, folder).count()
    rentals = jobs.curate_rentals(spark, folder).count()
    assert _total(jobs.dedupe_movements(spark, folder), "copies") == movements
    assert _total(jobs.model_counts(spark, folder), "rentals") == rentals
    audit = jobs.flight_scope_audit(spark, folder)
    assert _total(audit.where("kept"), "lines") == movements
    assert _total(audit, "lines") == jobs.raw_movements(spark, folder).count()
    assert _total(jobs.rating_distribution(spark, folder), "rentals") == rentals


def test_quarantine_and_curation_agree(spark, folder):
    curated = jobs.curate_movements(spark, folder)
    clean = curated.where("flight_date IS NOT NULL AND passengers IS NOT NULL").count()
    quarantined = jobs.quarantine_bad_movements(spark, folder).count()
    assert clean + quarantined == curated.count()


def test_outer_join_covers_every_listing_and_state(spark, folder):
    joined = jobs.rentals_states_outer_join(spark, folder)
    listings = jobs.raw_listings(spark, folder).count()
    assert joined.where("owner_id IS NOT NULL").count() == listings
    states = jobs.raw_states(spark, folder).select("state_code").distinct().count()
    assert joined.where("state_code IS NOT NULL").select("state_code").distinct().count() == states


def test_movement_log_is_newest_first(spark, folder):
    dates = [r.flight_date for r in jobs.movement_log(spark, folder).collect()]
    assert dates == sorted(dates, reverse=True)


def test_model_counts_are_ordered(spark, folder):
    rows = [(r.rentals, r.make, r.model) for r in jobs.model_counts(spark, folder).collect()]
    key = [(-n, make is None, make or "", model is None, model or "") for n, make, model in rows]
    assert key == sorted(key)


def test_top_lists_are_the_head_of_the_full_ranking(spark, folder):
    top = [tuple(r) for r in jobs.top_models(spark, folder).collect()]
    full = [tuple(r) for r in jobs.model_counts(spark, folder).limit(10).collect()]
    assert top == full
