"""Importance of airports, model sets and fleet summaries against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from helpers import tables_dir
from tablecraft import jobs
from tablecraft.operators import node_importance
from tablecraft.plans import airlines
from tablecraft.plans.fleets import models_listed_together
from tablecraft.session import scratch_path


def solved(weights, damping=0.85):
    """The scores as the solution of their linear equations."""
    codes = sorted({c for pair in weights for c in pair})
    place, n = {c: k for k, c in enumerate(codes)}, len(codes)
    passed = np.zeros((n, n))
    for (a, b), w in weights.items():
        passed[place[b], place[a]] = w
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(codes, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n)), strict=True))


def test_importance_solves_its_equations(spark):
    """Made-up routes with a dead end, a ring of four and an airport that only departs."""
    weights = {("a", "b"): 3, ("b", "c"): 1, ("c", "d"): 2, ("d", "a"): 5, ("b", "end"): 4, ("new", "a"): 1, ("a", "hub"): 9, ("hub", "a"): 9}
    edges = spark.createDataFrame([(*pair, w) for pair, w in weights.items()], "a string, b string, w long")
    found = {r.code: r.score for r in node_importance(edges, "a", "b", "w").collect()}
    assert found == pytest.approx(solved(weights), rel=1e-4)
    assert node_importance(edges.limit(0), "a", "b", "w").collect() == []


def test_importance_of_reported_airports(spark):
    folder = tables_dir("sf0.01")
    rows = jobs.curate_movements(spark, folder).where("movement_type = 'Despegue' and airport <> other_airport").collect()
    found = {r.code: r.score for r in jobs.airport_importance(spark, folder).collect()}
    assert found == pytest.approx(solved(Counter((r.airport, r.other_airport) for r in rows)), rel=1e-4)


def test_model_sets_equal_counting_every_set(spark):
    """Made-up fleets: many small ones and one owner with every model."""
    rng = random.Random(7)
    fleets = {owner: rng.sample("ABCDEFGH", rng.choice([1, 2, 3, 4])) for owner in range(60)} | {99: list("ABCDEFGHIJKLMNOP")}
    rows = [(owner, "make", model) for owner, models in fleets.items() for model in models * 2] + [(100, None, "A"), (101, "make", None)]
    found = models_listed_together(spark.createDataFrame(rows, "owner_id long, make string, model string")).collect()
    counted = defaultdict(int)
    for models in fleets.values():
        for size in range(2, min(len(models), 8) + 1):
            for chosen in combinations(sorted(models), size):
                counted[" + ".join(f"make|{m}" for m in chosen)] += 1
    assert {r.models: r.owners for r in found} == {m: n for m, n in counted.items() if n >= 2 and 20 * n >= len(fleets)}
    assert all(r["size"] == r.models.count("|") and r.share == r.owners / len(fleets) for r in found)
    two = spark.createDataFrame([(1, "m", "a"), (2, "m", "a"), (1, "m", "b"), (2, "m", "b"), (2, "m", "c")], "owner_id long, make string, model string")
    assert [tuple(r) for r in models_listed_together(two).collect()] == [("m|a + m|b", 2, 2, 1.0)]
    assert models_listed_together(two.limit(0)).collect() == []


def fleets_between(rows, first, last):
    models = defaultdict(set)
    for r in rows:
        if r.flight_date and first <= r.flight_date.replace(day=1) <= last and r.airline not in (None, "", "0"):
            models[r.airline] |= {r.aircraft} - {None, "", "0"}
    return {airline: len(found) for airline, found in models.items()}


def close(found, exact):
    return found.keys() == exact.keys() and all(
        found[k] == n if n < 20 else abs(found[k] - n) <= 0.05 * n for k, n in exact.items()
    )


def test_fleets_from_summaries(spark):
    m = jobs.curate_movements(spark, tables_dir("sf0.01")).persist()
    rows = m.select("flight_date", "airline", "aircraft").collect()
    location, june = scratch_path(spark, "summaries"), dt.date(2022, 6, 1)
    airlines.store_fleet_summaries(m.where("flight_date < '2022-07-01'"), location)
    airlines.store_fleet_summaries(m.where("flight_date >= '2022-06-01'"), location)
    found = defaultdict(dict)
    for r in airlines.aircraft_models_by_year(spark, location).collect():
        found[r.month][r.airline] = r.aircraft_models
    months = sorted({r.flight_date.replace(day=1) for r in rows if r.flight_date})
    assert sorted(found) == months
    for k, month in enumerate(months):
        assert close(found[month], fleets_between(rows, months[max(0, k - 11)], month))
    between = {r.airline: r.aircraft_models for r in airlines.aircraft_models_between(spark, location, months[2], june).collect()}
    assert close(between, fleets_between(rows, months[2], june))


def test_a_new_month_leaves_other_summaries_alone(spark):
    location = scratch_path(spark, "summaries")
    rows = [(dt.date(2022, month, 3), "Sur", f"M{month}") for month in (1, 2)]
    m = spark.createDataFrame([*rows, (dt.date(2022, 2, 1), "Norte", "0")], "flight_date date, airline string, aircraft string")
    airlines.store_fleet_summaries(m, location)
    before = {r.f for r in spark.read.parquet(location).selectExpr("input_file_name() f", "month").where("month = '2022-01-01'").collect()}
    airlines.store_fleet_summaries(m.where("flight_date >= '2022-02-01'"), location)
    after = {r.f for r in spark.read.parquet(location).selectExpr("input_file_name() f", "month").where("month = '2022-01-01'").collect()}
    assert before == after
    found = sorted(tuple(r) for r in airlines.aircraft_models_by_year(spark, location).collect())
    assert found == [("Norte", dt.date(2022, 2, 1), 0), ("Sur", dt.date(2022, 1, 1), 1), ("Sur", dt.date(2022, 2, 1), 2)]
