"""Fingerprints and groups equal those of a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tablecraft.llm.components import connected
from tablecraft.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def groups(values, distance):
    """Smallest reachable index of each value, by comparing all pairs until nothing changes."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.fixture(scope="module")
def texts():
    """Invented texts with edited copies and odd white space."""
    rng = random.Random(3)
    made = [None, "", " \t\n", "One", "one\x0btwo", "ONE two\x85x three", "é A É", "  b"]
    for _ in range(25):
        base = [rng.choice(["the", "Of", "año", "sea", "tion"]) + str(rng.randrange(60)) for _ in range(rng.choice([4, 150, 400]))]
        made.append(" ".join(base))
        for _ in range(3):
            base[rng.randrange(len(base))] = "new"
            made.append("\n".join(base))
    return made


def test_fingerprint(texts):
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups(spark, texts):
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    rows.sort()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    label = groups(prints, 2)
    expected = [(d, f"{p:016x}", rows[k][0]) for (d, _, _), p, k in zip(rows, prints, label, strict=True)]
    assert sorted(map(tuple, near_duplicates(frame).collect())) == expected
    kept = one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({rows[k][0] for k in label})


def test_links_connect_close_fingerprints(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << rng.randrange(64)
            value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values, key=lambda v: v - (v >> 63 << 64))
    signed = [v - (v >> 63 << 64) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2)
    found = {r.node: r.root for r in connected(links).collect()}
    assert [found.get(v, v) for v in signed] == [signed[k] for k in groups(values, 2)]


def test_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(5, 5), (100, 101), (101, 100)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_odd_rows(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(frame).collect()), key=repr)
    assert found == sorted([(None, 4), (4, 4), (4, 4), (None, None), (None, None)], key=repr)
    assert sorted(map(tuple, one_of_each(frame).collect()), key=repr) == [(4, "a b c"), (None, "")]
    empty = frame.limit(0)
    assert near_duplicates(empty).count() == one_of_each(empty).count() == 0
