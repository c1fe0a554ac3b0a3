"""Components of similar texts equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablecraft.llm.minhash import bits_of, linked, minima, near_duplicates, packed, unpacked


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(texts, words, percent):
    """{id: (number of shingles, smallest id reached)} by comparing all pairs until nothing changes."""
    sets, root = {i: shingles(text, words) for i, text in texts.items()}, {i: i for i in texts}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]]
    links = [(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: chains of ever more edited copies, exact copies, short, empty and long ones."""
    rng = random.Random(4)
    made = [None, "", " \t\n", "One", "one", "one\x0btwo", "ONE two", "é A É", "É a É", "word", "w " * 9]
    for _ in range(8):
        words = [f"{rng.choice(['the', 'Of', 'año'])}{rng.randrange(40)}" for _ in range(rng.choice([6, 60, 300]))]
        for _ in range(12):
            made.append(" ".join(words))
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    made += [made[20]] * 5 + [" ".join(str(k) for k in range(60_000))]
    order = rng.sample(range(1000), len(made))
    return dict(zip(order, made, strict=True))


@pytest.mark.parametrize("words,percent,most", [(2, 80, None), (5, 80, None), (2, 80, 300), (2, 90, None)])
def test_same_components_as_all_pairs(spark, texts, words, percent, most):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, id string, node int")
    limits = {"most_shingles": most} if most else {}
    found = near_duplicates(docs, words=words, percent=percent, **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_null_ids_and_no_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(7, text), (7, text), (7, "other words stand here"), (None, text), (None, None)], "doc_id long, text string")
    found = near_duplicates(docs, words=2).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, False), (0, 6, 7, False), (7, 3, 7, True), (7, 6, 7, True), (7, 6, 7, True)
    ]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_sets_with_one_label_still_lead_to_others():
    """Two sets known to be connected: only the second is similar to the third."""
    sets = [np.arange(start, start + 100, dtype=np.uint64) << np.uint64(40) for start in (0, 50, 55)]
    bits = np.array([bits_of(minima(s)) for s in sets])
    assert linked(np.array([1, 1, 3]), bits, sets, 80) == [(1, 2)]
    assert all((unpacked(packed(s)) == s).all() for s in sets)
