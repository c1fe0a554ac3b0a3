"""Passages found with suffix arrays equal those of a plain scan."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tablecraft.llm.decontaminate import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def scanned(docs, items):
    """Every window of every item against every place of every document."""
    result = []
    for doc_id, text in docs:
        mine, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            w = min(10, len(theirs))
            windows = {tuple(theirs[i : i + w]) for i in range(len(theirs) - w + 1)} if w else set()
            for i in range(len(mine) - w + 1):
                if tuple(mine[i : i + w]) in windows:
                    hit.update(range(i, i + w))
                    found.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result.append((doc_id, len(mine), len(hit), len(found), digest, bool(hit)))
    return result


@pytest.fixture(scope="module")
def made_up():
    """Invented texts over few words, so that passages repeat, overlap and nest."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["ab", "Ab", "c1", "d", "é", "x-y"]) for _ in range(n))
    items = [(i, say(rng.choice([9, 12, 30]))) for i in range(12)] + [(12, "zz"), (13, ""), (None, None), (3, "qq rr ss")]
    docs = [(i, say(rng.choice([0, 5, 60]))) for i in range(80)]
    docs += [(80 + i, say(15) + " " + items[i][1] + "!" + say(4)) for i in range(12)]
    docs += [(95, "a ZZ b"), (96, None), (97, ""), (98, "... --"), (98, "zz zz"), (None, "QQ, rr; ss"), (99, say(30_000))]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_equals_plain_scan(spark, made_up, block_bytes):
    docs, items = made_up
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, passages int")
    found = contamination(frame, spark.createDataFrame(items, "item_id long, text string"), item_block_bytes=block_bytes)
    got = sorted((tuple(r)[:6] for r in found.collect()), key=repr)
    assert got == sorted(scanned(docs, items), key=repr)


def test_longest_match(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"a b {' '.join(item.split()[5:30])} c")], "doc_id int, text string")
    row = contamination(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).first()
    assert (row.longest_match_words, row.longest_match_start) == (25, 2)


def test_filter_keeps_rows_whole(spark, made_up):
    docs, items = made_up
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, passages string")
    left = without_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    clean = [(*d, "x") for d, s in zip(docs, scanned(docs, items), strict=True) if not s[5]]
    assert left.columns == frame.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(clean, key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(docs, items).count() == 0
    assert contamination(one, items).first().contaminated is False
