"""Parsing equals a search for longest matches; held-out texts get their language."""

from __future__ import annotations

import os
import random

import numpy as np

from tablecraft.llm import language
from tablecraft.llm.language import Languages, _automaton, _symbols, _table, identify, in_known_language, parse, train


def phrases(text, known):
    """Cuts ``text`` into longest pieces that occur in ``known``; an unknown symbol is a piece."""
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and tuple(text[at : end + 1]) in known:
            end += 1
        n, at = n + 1, end
    return n


def test_parse_equals_search():
    rng = random.Random(4)
    letters = np.array(sorted(map(ord, "abc")), np.uint32)
    sample = "".join(rng.choice("aabbc d") for _ in range(300))
    model = Languages(["x"], letters, [_table(_automaton(_symbols(sample, letters).tolist()), 6)], 6)
    own = _symbols(sample, letters).tolist()
    known = {tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(len(own), i + 40) + 1)}
    texts = ["".join(rng.choice("aAbBcdé1 ") for _ in range(n)) for n in (1, 5, 60, 400, 1700)]
    for text, rate in zip(texts, parse(texts, model)[:, 0], strict=True):
        symbols = _symbols(text, letters).tolist()
        cut = [symbols[i : i + language.SEGMENT] for i in range(0, len(symbols), language.SEGMENT)]
        if any(s > 1 for s in symbols):
            assert round(rate * len(symbols)) == sum(phrases(part, known) for part in cut)


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 100
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(1, "the sea and the hill", "en"), (2, "la mer et la colline", "fr"), (3, None, "en"), (4, "", None), (5, "12 !?", "fr")]
    rows += [(None, "the hill", None), (None, "語", None), (7, "la mer" * 2000, None), (7, "la mer", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").selectExpr("*", "1 as score", "2 as lang_pred")
    found = {(r.doc_id, r.lang_pred) for r in identify(docs).collect()}
    assert {(3, "und"), (4, "und"), (5, "und"), (7, "fr"), (None, "en")} <= found
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2, 7, 7]
    assert identify(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify(docs.where("lang is null")).collect()} == {"und"}


def test_copies_take_one_place(spark):
    rows = [("a word of many copies", "en")] * 500 + [(f"another text {k}", "en") for k in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    alone = train(docs.distinct(), texts_per_language=31)
    model = train(docs, texts_per_language=31)
    assert [x.tolist() for x in model.tables] == [x.tolist() for x in alone.tables]


def test_unlabelled_texts_stay(spark):
    for label in (None, "und"):
        rows = [(1, "the sea", label), (2, "語", label), (3, "12 !?", label), (4, None, label)]
        docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
        assert sorted(r.doc_id for r in in_known_language(docs).collect()) == [1, 2]


def test_every_label_is_learned(spark):
    """Each of 70 made-up languages has one word of its own."""
    word = lambda k: chr(ord("a") + k // 10) * 3 + chr(ord("k") + k % 10) * 3
    rows = [(k, f"{word(k)} " * n, f"x{k:02}") for k in range(70) for n in (3, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = train(docs)
    found = language.with_language(docs, model, "lang_pred", "score").collect()
    assert all(r.lang_pred == r.lang for r in found)
    small = train(docs, texts_per_language=2, characters_per_text=10, full_samples=7)
    assert small.names == model.names
    assert sum(len(x) for x in small.tables) < sum(len(x) for x in model.tables) / 2
