"""Ids and texts equal those of the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecraft.llm.bpe import decode, default_vocabulary, encode
from tablecraft.llm.pretokens import split


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random strings of signs that the split rules treat differently."""
    rng = random.Random(1)
    signs = ["'", "'s", "'ll", "'re", "'v", "'D", "a", "sea", "É", "ß", "7", "½", "²", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0"]
    signs += ["　", "​", " ", "\x1c", "\x00", "!", "_", "-", "語", "é", "😀", "<|endoftext|>", "<|endof", "text|>", " "]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    return [*made, "", "don't 'tis '' ''s 're' l'l", "x" * 70_000, "ab " * 20_000, " " * 5000 + "a"]


def test_split_keeps_all_characters(texts):
    pieces = split(texts, ("<|endoftext|>",))
    for k in random.Random(2).sample(range(len(texts)), 500):
        own = [pieces.words[n] for n in pieces.number[pieces.offsets[k] : pieces.offsets[k + 1]]]
        assert "".join(own) == texts[k]


def test_equals_library(spark, texts, tokenizer):
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None])], "doc_id int, text string, ids string")
    frame.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/texts-{random.random()}")
    encoded = encode(spark.read.parquet(path), default_vocabulary())
    rows = sorted(decode(encoded, default_vocabulary()).collect())
    expected = tokenizer.encode_batch([*texts, ""], add_special_tokens=False)
    assert [r.doc_id for r in rows] == list(range(len(texts) + 1))
    for row, one, text in zip(rows, expected, [*texts, ""], strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == one.ids, repr(text[:80])
        assert row.text == tokenizer.decode(one.ids, skip_special_tokens=False)


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string")
    assert sorted(len(r.ids) for r in encode(frame, default_vocabulary()).collect()) == [0, 8, 8, 8]
    assert encode(frame.limit(0), default_vocabulary()).count() == 0
    broken = spark.createDataFrame([(1, bytearray(np.array([121], "<u4").tobytes())), (2, None)], "doc_id int, ids binary")
    assert [r.text for r in decode(broken, default_vocabulary()).collect()] == ["�", ""]
