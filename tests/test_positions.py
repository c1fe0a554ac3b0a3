"""Listings are placed in states as a plain point-in-polygon search places them."""

from __future__ import annotations

import json

from helpers import tables_dir
from tablecraft import jobs
from tablecraft.plans.positions import locate_listings


def _inside(x, y, rings):
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
                odd = not odd
    return odd


def test_same_as_brute_force(spark):
    folder = tables_dir("sf0.001")
    shapes = []
    for row in jobs.raw_states(spark, folder).collect():
        shape = json.loads(row.geo_shape)
        parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        shapes.append((row.state_code, [ring for part in parts for ring in part]))
    located = jobs.locate_listings(spark, folder).collect()
    assert len(located) == jobs.raw_listings(spark, folder).count()
    for row in located:
        x, y = row.location_longitude, row.location_latitude
        states = [] if x is None or y is None else [code for code, rings in shapes if _inside(x, y, rings)]
        assert row.located_state == min(states, default=None)
    assert any(row.located_state for row in located)


def test_holes_overlaps_and_unreadable_shapes(spark):
    # Made-up states: a square with a hole, an open ring over its corner, two parts, and two without an outline.
    square = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
    hole = [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]
    corner = [[8, 8], [12, 8], [12, 12], [8, 12]]
    far = [[[[20, 0], [21, 0], [21, 1]]], [[[30, 0], [32, 0], [32, 2], [30, 2]]]]
    states = [
        ("B", json.dumps({"type": "Polygon", "coordinates": [square, hole]})),
        ("A", json.dumps({"type": "Polygon", "coordinates": [corner]})),
        ("C", json.dumps({"type": "MultiPolygon", "coordinates": far})),
        ("D", None),
        ("E", "no shape"),
    ]
    places = {1: (1.0, 1.0), 2: (5.0, 5.0), 3: (9.0, 9.0), 4: (31.0, 1.0), 5: (None, 1.0), 6: (1.0, None), 7: (1.0, 200.0), 8: (float("nan"), 1.0)}
    listings = spark.createDataFrame(
        [(owner, "TX", y, x) for owner, (x, y) in places.items()] * 2,
        "owner_id long, location_state string, location_latitude double, location_longitude double",
    )
    got = [(r.owner_id, r.located_state) for r in locate_listings(listings, spark.createDataFrame(states, "state_code string, geo_shape string")).collect()]
    expected = {1: "B", 2: None, 3: "A", 4: "C", 5: None, 6: None, 7: None, 8: None}
    assert sorted(got, key=str) == sorted(list(expected.items()) * 2, key=str)
