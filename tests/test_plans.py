"""Physical plan properties that keep the jobs cheap at large scale."""

from __future__ import annotations

import pytest

from helpers import tables_dir
from tablecraft import jobs

# Jobs whose plans must contain no Python evaluation at all.
JVM_ONLY = [
    jobs.curate_movements,
    jobs.curate_airports,
    jobs.curate_rentals,
    jobs.top_airlines,
    jobs.movement_log,
    jobs.passengers_by_province_month,
    jobs.distinct_aircraft_by_airline,
    jobs.passenger_quantiles_by_airport,
    jobs.owner_fleet_sizes,
    jobs.rentals_states_outer_join,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, folder, capsys, job):
    plan = _plan(job(spark, folder), capsys)
    assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [jobs.curate_movements, jobs.curate_airports])
def test_curation_does_not_shuffle(spark, folder, capsys, job):
    assert "Exchange" not in _plan(job(spark, folder), capsys)


def test_curation_filter_reaches_the_scan(spark, folder, capsys):
    plan = _plan(jobs.curate_movements(spark, folder), capsys)
    assert "PushedFilters: [In(flight_scope" in plan


def test_rentals_join_broadcasts_the_register(spark, folder, capsys):
    plan = _plan(jobs.curate_rentals(spark, folder), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_outer_join_never_shuffles_listings(spark, folder, capsys):
    plan = _plan(jobs.rentals_states_outer_join(spark, folder), capsys)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_top_k_avoids_a_full_sort(spark, folder, capsys):
    assert "TakeOrderedAndProject" in _plan(jobs.top_airlines(spark, folder), capsys)


def test_per_group_ranking_limits_before_the_shuffle(spark, folder, capsys):
    plan = _plan(jobs.top_aircraft_per_airport(spark, folder), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_partially(spark, folder, capsys):
    for job in (jobs.route_passenger_totals, jobs.distinct_aircraft_by_airline, jobs.passenger_quantiles_by_airport):
        plan = _plan(job(spark, folder), capsys)
        assert "partial_" in plan, job.__name__


def test_name_keys_are_computed_on_distinct_spellings(spark, folder, capsys):
    plan = _plan(jobs.airline_name_variants(spark, folder), capsys)
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate(keys=[airline" in plan[python_at:]


@pytest.mark.parametrize(
    "job,operator",
    [
        (jobs.airport_monthly_growth, "Window"),
        (jobs.airline_route_share, "Window"),
        (jobs.owner_state_concentration, "HashAggregate(keys=[owner_id"),
    ],
    ids=["airport_monthly_growth", "airline_route_share", "owner_state_concentration"],
)
def test_second_steps_work_on_aggregated_rows(spark, folder, capsys, job, operator):
    plan = _plan(job(spark, folder), capsys)
    physical = plan[plan.index("== Physical Plan =="):] if "== Physical Plan ==" in plan else plan
    step = physical.index(operator)
    assert "HashAggregate" in physical[step + len(operator):], "the step must sit above an aggregation"


@pytest.mark.parametrize("job", [jobs.route_monthly_balance, jobs.airport_monthly_growth, jobs.airport_movement_forecast])
def test_monthly_comparisons_read_movements_once(spark, folder, capsys, job):
    job(spark, folder).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_connections_join_merged_flights(spark, folder, capsys):
    """Both sides are merged by part of time before they meet; arrivals aren't copied and sorted for each destination."""
    plan = _plan(jobs.fastest_connections(spark, folder), capsys)
    assert "max(start" in plan and "min(end" in plan
    assert "Window" not in plan
