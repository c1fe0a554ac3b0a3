"""Counts after edits equal those of the tokenizers library on the edited text."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tablecraft.llm.bpe import default_vocabulary
from tablecraft.llm.token_trees import recount, with_trees


def test_equals_full_count(spark):
    rng = random.Random(7)
    signs = ["sea", "the ", " ", "  ", "\n", "'", "'re", "l", "!", "12", "é", "<|endof", "text|>", "<|endoftext|>", "mother-in-law "]
    say = lambda n: "".join(rng.choice(signs) for _ in range(n))
    rows = []
    for k in range(400):
        edits = [(rng.randrange(-2, 900), rng.choice([0, 1, 7, 300]), rng.choice(["", "x", say(3), say(200)])) for _ in range(rng.randrange(5))]
        rows.append((k, say(rng.choice([0, 3, 90, 700])), edits))
    rows += [(400, None, [(0, 0, "new")]), (401, "one two", None), (401, "one two", [(None, None, None)]), (None, "x" * 50_000, [(9, 1, " ")])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start:int,deleted:int,inserted:string>>")
    tokenizer = Tokenizer.from_file(default_vocabulary())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    found = recount(with_trees(docs, default_vocabulary()), default_vocabulary()).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, edits) in zip(found, rows, strict=True):
        now = text or ""
        for start, deleted, inserted in edits or []:
            start = min(max(start or 0, 0), len(now))
            now = now[:start] + (inserted or "") + now[start + (deleted or 0) :]
        assert (row.doc_id, row.text, row.n_chars) == (doc_id, now, len(now))
        assert (row.n_tokens_before, row.n_tokens) == (count(text or ""), count(now)), (text, edits)
        assert row.tree.chars[1] == len(now) and row.tree.tokens[1] == row.n_tokens


def test_encodes_only_around_the_edit(spark):
    docs = spark.createDataFrame([(1, "one two three " * 5000, [(30_000, 3, "four")])], "doc_id int, text string, edits array<struct<start:int,deleted:int,inserted:string>>")
    row = recount(with_trees(docs, default_vocabulary()), default_vocabulary()).first()
    assert row.n_chars_encoded < 1500
    assert recount(with_trees(docs.limit(0), default_vocabulary()), default_vocabulary()).count() == 0


def test_grown_text_is_still_encoded_in_parts(spark):
    """A text that was built by insertions, in a table that already has a column named tree."""
    edits = [(k * 40_000, 0, "one two three " * 3000) for k in range(5)]
    docs = spark.createDataFrame([(1, "", edits, "x")], "doc_id int, text string, edits array<struct<start:int,deleted:int,inserted:string>>, Tree string")
    path = default_vocabulary()
    grown = recount(with_trees(docs, path), path)
    again = spark.createDataFrame([(1, [(100_000, 1, "x")])], "doc_id int, edits array<struct<start:int,deleted:int,inserted:string>>")
    row = recount(grown.select("doc_id", "text", "tree").join(again, "doc_id"), path).first()
    tokenizer = Tokenizer.from_file(path)
    assert row.n_tokens == len(tokenizer.encode(row.text, add_special_tokens=False).ids)
    assert row.n_chars > 200_000 and row.n_chars_encoded < 3000
