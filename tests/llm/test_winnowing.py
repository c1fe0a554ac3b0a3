"""Texts that share enough words in a row share a selected hash."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tablecraft.llm.winnowing import fingerprint, likeness, written


def hashed(*values):
    """A 64-bit hash of the values that are not None, each seeded by the one before."""
    seed = 42
    for value in values:
        if value is not None:
            data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
            seed = xxhash.xxh64_intdigest(data, seed=seed)
    return seed


def plain_fingerprint(text, window):
    """hash@position of the least 4-word hash in each window, the rightmost one of equals."""
    words = [hashed(word) for word in (text or "").split()]
    at = lambda values, k: values[k] if k < len(values) else None
    pairs = [hashed(words[k], at(words, k + 1)) for k in range(len(words))]
    grams = [hashed(pairs[k], at(pairs, k + 2)) >> 31 for k in range(max(len(words) - 3, min(len(words), 1)))]
    selected = []
    for start in range(max(len(grams) - window + 1, min(len(grams), 1))):
        seen = range(start, min(start + window, len(grams)))
        best = min(seen, key=lambda k: (grams[k], -k))
        if best not in selected:
            selected.append(best)
    return " ".join(f"{grams[k]:x}@{k}" for k in selected)


@pytest.mark.parametrize("window", [4, 8])
def test_same_selection_as_a_plain_version(spark, window):
    """Made-up texts: null, empty, short, repeated words that tie, and a very long one."""
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "one two three", "a b c d", "same " * 40, "x y " * 30, " ".join(str(k % 777) for k in range(30_000))]
    texts += [" ".join(rng.choice("abcde") for _ in range(rng.randrange(3, 60))) for _ in range(80)]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, hash string")
    found = {r.id: r.f for r in frame.select("id", written(fingerprint(F.col("text"), window=window)).alias("f")).collect()}
    assert found == {k: plain_fingerprint(t, window) for k, t in enumerate(texts)}
    assert frame.limit(0).select(fingerprint(F.col("text"))).collect() == []


def test_eleven_shared_words_match(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(f"{words(f'a{i}x', 9)} {words(f's{i}x', 11)}", f"{words(f's{i}x', 11)} {words(f'b{i}x', 9)}") for i in range(200)]
    pairs = spark.createDataFrame(rows, "one string, other string")
    near = likeness(fingerprint(F.col("one")), fingerprint(F.col("other")))
    assert pairs.where(near == 0).count() == 0
