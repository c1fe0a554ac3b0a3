"""Spelling variants equal those found by trying every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablecraft.llm.spelling import near_pairs, near_words, variants

LETTERS = "abcdefghijklmnopqrstuvwxyzñéÄ"


def edits(word):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    gone = {a + b[1:] for a, b in cuts if b}
    return (gone | {a + x + b[1:] for a, b in cuts if b for x in LETTERS} | {a + x + b for a, b in cuts for x in LETTERS}) - {word}


def plain(texts, min_length, ratio):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: c for w, c in n.items() if len(w) >= min_length and c >= 2}
    near = {w: edits(w) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in best.items() if n[f] >= ratio * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.fixture(scope="module")
def texts():
    """Made-up words with typing errors, among them anagrams, repeated letters and a very long one."""
    rng = random.Random(8)
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(4, 9))) for _ in range(60)] + ["aaaaaa", "ababab", "bababa", "x" * 5000]
    said = []
    for word in words:
        wrong = rng.sample(sorted(edits(word)), 3) if len(word) < 99 else ["x" * 5001, "x" * 4999 + "y"]
        again = [w for e in wrong for w in [e] * rng.choice([1, 2, 3])] + [sorted(edits(wrong[0]))[5]] * 2 if len(word) < 99 else wrong * 2
        said += [word] * rng.choice([2, 30, 300]) + again
    rng.shuffle(said)
    return [None, "", "1 2 _", *(rng.choice(" -,\n").join(said[k : k + 50]).replace("an", "An") for k in range(0, len(said), 50))]


def test_same_variants_as_with_all_edits(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = variants(docs, min_length=5, ratio=10)
    assert {tuple(row) for row in found.collect()} == plain(texts, 5, 10)
    assert variants(docs.limit(0)).collect() == []


def test_cut_blocks_find_the_same_pairs(spark, texts):
    said = {w for t in texts for w in re.split("[ ,\n-]", t or "")}
    words = {word: k for k, word in enumerate(sorted(w for w in said if 0 < len(w) < 20 and set(w) <= set(LETTERS)))}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    expected = {(w, near, words[near]) for w in words for near in edits(w) & words.keys()}
    found = near_words(frame, most_words=2).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_near_pairs_are_one_edit_apart():
    low, high = ["abcdef", "aaaaa", "listen"], ["abcdef", "abcdfe", "abcdeg", "abcde", "aaaaaa", "silent", "xabcdef"]
    i, j = near_pairs(low, high)
    assert sorted((low[a], high[b]) for a, b in zip(i, j, strict=True)) == [
        ("aaaaa", "aaaaaa"), ("abcdef", "abcde"), ("abcdef", "abcdeg"), ("abcdef", "xabcdef")
    ]
