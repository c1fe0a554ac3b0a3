"""Graph searches against brute force, and sketch-based reports against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pytest

from helpers import duckdb_rows, tables_dir
from tablecraft import jobs
from tablecraft.operators import connected_components, hop_distance, undirected_edges
from tablecraft.plans.aviation import CURATED_MOVEMENTS_SQL, with_curated
from tablecraft.plans.rentals import with_rentals

# Made-up movements between codes, with repeats, a self loop, NULL ends and a separate network.
PAIRS = [
    ("AEP", "COR"), ("COR", "AEP"), ("AEP", "COR"), ("COR", "MDZ"), ("MDZ", "BRC"),
    ("BRC", "BRC"), ("AEP", None), (None, "XXX"), ("USH", "FTE"), ("FTE", "RGL"),
    ("aep", "AEP "), ("EZE", "AEP"), ("SLA", "JUJ"),
]


def _adjacency(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def _bfs(adj, start):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in adj[node]:
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    return dist


def _components(adj):
    label = {}
    for node in adj:
        if node in label:
            continue
        members = set(_bfs(adj, node))
        smallest = min(members)
        for m in members:
            label[m] = (smallest, len(members))
    return label


@pytest.fixture(scope="module")
def pairs_df(spark):
    return spark.createDataFrame(PAIRS, "airport string, other_airport string")


def test_hop_distance_matches_breadth_first_search(pairs_df):
    edges = undirected_edges(pairs_df, "airport", "other_airport")
    got = {r.code: r.hops for r in hop_distance(edges, "AEP").collect()}
    assert got == _bfs(_adjacency(PAIRS), "AEP")


def test_connected_components_match_brute_force(pairs_df):
    edges = undirected_edges(pairs_df, "airport", "other_airport")
    got = {r.code: (r.component, r.component_size) for r in connected_components(edges).collect()}
    assert got == _components(_adjacency(PAIRS))


def _movement_pairs(folder):
    _, rows = duckdb_rows(with_curated("SELECT airport, other_airport FROM movements"), folder)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_route_graph_jobs_match_brute_force(spark, folder):
    where = tables_dir(folder)
    adj = _adjacency(_movement_pairs(where))
    hops = {r.code: r.hops for r in jobs.airport_hop_distance(spark, where).collect()}
    assert hops == _bfs(adj, "AEP")
    comps = {r.code: (r.component, r.component_size) for r in jobs.airport_route_components(spark, where).collect()}
    assert comps == _components(adj)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_aircraft_within_tolerance(spark, folder):
    where = tables_dir(folder)
    _, exact_rows = duckdb_rows(
        with_curated("""
        SELECT airline, COUNT(DISTINCT CASE WHEN aircraft NOT IN ('', '0') THEN aircraft END)
        FROM movements WHERE airline IS NOT NULL AND airline NOT IN ('', '0') GROUP BY airline
        """),
        where,
    )
    exact = dict(exact_rows)
    got = {r.airline: r.aircraft_models for r in jobs.distinct_aircraft_by_airline(spark, where).collect()}
    assert set(got) == set(exact)
    for airline, n in exact.items():
        if n < 20:
            assert got[airline] == n, airline
        else:
            assert abs(got[airline] - n) <= 0.05 * n, airline


def _check_quantile(values, q, got):
    n = len(values)
    if n == 0:
        assert got is None
        return
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions, f"{got} is not a value of the group"
    assert min(positions) - 0.01 * n <= target <= max(positions) + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_quantiles_within_rank_tolerance(spark, folder):
    where = tables_dir(folder)
    _, rows = duckdb_rows(
        f"WITH movements AS ({CURATED_MOVEMENTS_SQL}) "
        "SELECT airport, COUNT(*), list(passengers ORDER BY passengers) FILTER (WHERE passengers IS NOT NULL) "
        "FROM movements GROUP BY airport",
        where,
    )
    exact = {a: (n, vals or []) for a, n, vals in rows}
    got = jobs.passenger_quantiles_by_airport(spark, where).collect()
    assert len(got) == len(exact)
    for r in got:
        n, values = exact[r.airport]
        assert r.movements == n
        _check_quantile(values, 0.5, r.median_passengers)
        _check_quantile(values, 0.95, r.p95_passengers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_rate_quantiles_within_rank_tolerance(spark, folder):
    where = tables_dir(folder)
    _, rows = duckdb_rows(
        with_rentals(
            "SELECT state_name, COUNT(*), list(daily_rate ORDER BY daily_rate) FILTER (WHERE daily_rate IS NOT NULL) "
            "FROM rentals GROUP BY state_name"
        ),
        where,
    )
    exact = {s: (n, vals or []) for s, n, vals in rows}
    got = jobs.daily_rate_quantiles_by_state(spark, where).collect()
    assert len(got) == len(exact)
    for r in got:
        n, values = exact[r.state_name]
        assert r.rentals == n
        _check_quantile(values, 0.5, r.median_rate)
        _check_quantile(values, 0.9, r.p90_rate)
