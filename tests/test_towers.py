"""Flights, similar names, the register's history and the streams of tower messages."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablecraft.operators.similar_text import within_two_edits
from tablecraft.plans import register_history
from tablecraft.plans.flights import fastest_connections, match_flights
from tablecraft.session import scratch_path
from tablecraft.streaming import read_silences, start_silence_alerts, start_unrepeated_messages
from tablecraft.streaming.towers import MESSAGE_SCHEMA

START = dt.datetime(2022, 3, 1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_pairs_within_two_edits(spark):
    """Made-up names: short, repetitive and one that is very long."""
    rng = random.Random(3)
    names = {"".join(rng.choice("AB") for _ in range(rng.randrange(1, 9))) for _ in range(120)} | {"", "X" * 300, "X" * 299 + "Y"}
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    found = [tuple(r) for r in within_two_edits(frame, frame, "name").select("left_text", "right_text", "distance").collect()]
    assert sorted(found) == sorted((a, b, edits(a, b)) for a in names for b in names if a != b and abs(len(a) - len(b)) < 3 and edits(a, b) <= 2)


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_flights_from_messages(spark):
    """Made-up messages: sent twice, over midnight, too late, without a landing, and two events at one time."""
    rows = [("Despegue", "1", "A", "B", at(23), at(22)), ("Despegue", "1", "A", "B", at(23), at(21)), ("Aterrizaje", "1", "B", "A", at(25), None)]
    rows += [("Aterrizaje", "1", "B", "A", at(26), at(26)), ("Despegue", "1", "A", "B", at(26), None), ("Aterrizaje", "1", "B", "A", at(50), at(51))]
    rows += [("Despegue", "1", "A", "B", at(60), None), ("Despegue", "1", "A", "B", at(61), None), ("Aterrizaje", "1", "B", "A", at(85.1), None)]
    rows += [("Despegue", "LOCAL", "A", "A", at(1), None), ("Aterrizaje", "LOCAL", "A", "A", at(2), None), ("despegue", "1", "A", "B", at(1), None)]
    log = spark.createDataFrame(rows, "movement_type string, flight_number string, airport string, other_airport string, occurred_at timestamp, scheduled_at timestamp")
    found = match_flights(log).drop("destination").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("1", "A", at(23), at(25), 120.0, None), ("1", "A", at(26), at(50), None, -60.0), ("1", "A", at(60), None, None, None),
        ("1", "A", at(61), None, None, None), ("LOCAL", "A", at(1), at(2), None, None),
    ], key=str)


def test_connections_equal_trying_every_pair(spark):
    rng = random.Random(9)
    flights = []
    for number in range(300):
        a, b = rng.sample("ABCDE", 2)
        off = rng.randrange(24 * 12 * 6) / 12
        flights.append((str(number), a, b, at(off), at(off + rng.randrange(1, 40) / 12)))
    best = {}
    for _, a, via, off, on in flights:
        for _, start, c, later, end in flights:
            if via == start and a != c and later - on >= dt.timedelta(minutes=45):
                best[a, c] = min(best.get((a, c), (dt.timedelta(99), "")), (end - off, via))
    frame = spark.createDataFrame(flights, "flight_number string, origin string, destination string, took_off_at timestamp, landed_at timestamp")
    found = {(r.origin, r.destination): (r.minutes, r.via) for r in fastest_connections(frame).collect()}
    assert found == {k: (pytest.approx(length.total_seconds() / 60), via) for k, (length, via) in best.items()}


def test_changes_of_any_length(spark):
    """Made-up flights: changes of exactly 45 minutes or a microsecond less, over hours, days, years and 1970, and rows with gaps."""
    second, micro = dt.timedelta(seconds=1), dt.timedelta(microseconds=1)
    gaps = [("A", None, START, START + second), (None, "B", START, START + second), ("A", "B", None, START), ("A", "B", START, None)]
    waits = [0.75, 1, 7, 8, 9, 63, 65, 511, 600, 4000, 5000, 33000, 300000]
    rows = list(gaps)
    for start in (START, START + 59 * 60 * second, dt.datetime(1969, 12, 31, 22, 30), dt.datetime(1950, 1, 1)):
        for i, wait in enumerate(waits):
            a, b, c = (f"{x}{start.year}{start.minute}-{i}" for x in "ABC")
            landed = start + dt.timedelta(hours=1)
            leaves = landed + dt.timedelta(hours=wait)
            rows += [(a, b, start, landed), (b, c, leaves, leaves + second), (b, c, landed + 2700 * second - micro, landed + 2701 * second)]
    frame = spark.createDataFrame(rows, "origin string, destination string, took_off_at timestamp, landed_at timestamp")
    found = {(r.origin, r.destination): r.minutes for r in fastest_connections(frame).collect()}
    assert found == {
        (f"A{key}-{i}", f"C{key}-{i}"): pytest.approx(60 + wait * 60 + 1 / 60, rel=1e-12)
        for key in ("20220", "202259", "196930", "19500") for i, wait in enumerate(waits)
    }


def test_history_is_the_same_in_any_order(spark):
    register = spark.createDataFrame([("A", "first", "", "x")], "local_code string, name string, province string, traffic string")
    day = lambda n: dt.date(2022, 1, n)
    rows = [(1, "A", day(5), "second", None, "x"), (2, "A", day(5), "third", "p", None), (3, "A", day(9), "third", "p", None), (4, "B", day(2), "new", "p", "y")]
    changes = spark.createDataFrame(rows, "change_id long, local_code string, valid_from date, name string, province string, traffic string")
    once = register_history.with_changes(register_history.first_entries(register), changes)
    parts = register_history.first_entries(register)
    for part in ("change_id >= 2", "change_id = 1", "true"):
        parts = register_history.with_changes(parts, changes.where(part))
    expected = [("A", None, day(5), "first", None, "x", None), ("A", day(5), day(9), "third", "p", None, 2), ("A", day(9), None, "third", "p", None, 3), ("B", day(2), None, "new", "p", "y", 4)]
    for history in (once, parts):
        assert sorted(map(tuple, history.collect()), key=str) == sorted(expected, key=str)


def land(spark, folder, number, rows):
    """Adds made-up messages (id, received, airport, occurred), times in hours, as the next file."""
    frame = spark.createDataFrame(
        [(i, at(received), airport, None, None if occurred is None else at(occurred), None, None, None, None) for i, received, airport, occurred in rows],
        MESSAGE_SCHEMA,
    )
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def test_silences_follow_late_messages(spark):
    folder = scratch_path(spark, "silences")

    def after(number, rows):
        land(spark, folder, number, rows)
        start_silence_alerts(spark, f"{folder}/landing", f"{folder}/periods", f"{folder}/checkpoint").awaitTermination()
        return sorted((r.airport, r.silent_since, r.heard_again_at) for r in read_silences(spark, f"{folder}/periods").collect())

    assert after(0, [(1, 1, "A", 0), (2, 1, "B", 0), (3, 1, None, 500), (4, 1, "A", None)]) == []
    assert after(1, [(5, 60, "B", 60), (5, 60, "B", 60)]) == [("A", at(0), None), ("B", at(0), at(60))]
    assert after(2, [(6, 61, "A", 61), (7, 62, "B", 24)]) == [("A", at(0), at(61)), ("B", at(24), at(60))]
    assert after(3, [(8, 99, "A", 30), (9, 99, "B", 40)]) == [("A", at(0), at(30)), ("A", at(30), at(61))]


def test_repeats_are_dropped_for_three_days(spark):
    folder = scratch_path(spark, "messages")
    received = []
    for number, rows in enumerate([[(1, 0, "A", 0), (2, 0, "A", 0), (1, 0, "A", 0), (1, 48, "A", 0)], [(2, 72, "A", 0), (1, 96, "A", 0)], [(2, 200, "A", 0), (1, 100, "A", None)]]):
        land(spark, folder, number, rows)
        start_unrepeated_messages(spark, f"{folder}/landing", f"{folder}/kept", f"{folder}/checkpoint").awaitTermination()
        received = sorted((r.message_id, r.received_at) for r in spark.read.parquet(f"{folder}/kept").collect())
    assert received == [(1, at(0)), (1, at(96)), (1, at(100)), (2, at(0)), (2, at(200))]


def test_remembered_messages_share_their_state(spark):
    """Made-up messages: many different ones, of which each is sent again after a day and after four."""
    folder = scratch_path(spark, "many-messages")
    ids = range(3000)
    for number, hours in enumerate((0, 24, 96)):
        land(spark, folder, number, [(i, hours, None if i % 2 else "A", i // 2) for i in ids])
        query = start_unrepeated_messages(spark, f"{folder}/landing", f"{folder}/kept", f"{folder}/checkpoint")
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert 0 < max(states) <= 1024
    kept = spark.read.parquet(f"{folder}/kept")
    assert sorted((r.message_id, r.received_at) for r in kept.collect()) == [(i, at(hours)) for i in ids for hours in (0, 96)]
