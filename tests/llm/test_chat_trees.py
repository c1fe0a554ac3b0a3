"""Conversations read back from the packs are those that went in. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from tablecraft.llm.bpe import default_vocabulary
from tablecraft.llm.chat_trees import chains, escape, pack, parts, read_turns, summary, unescape

CONTROL = ["[INST]", "[/INST]", "</s>", "<|role|>", "<|text|>", "<|end|>", "\\", "[", "<", " ", "a", "]", ">", "|", "<|endoftext|>", "é\n"]


def test_escape_is_reversible():
    rng = random.Random(0)
    for _ in range(20_000):
        role = rng.choice(["user", "assistant", "system", "", "".join(rng.choice(CONTROL) for _ in range(3))])
        turns = [(role, "".join(rng.choice(CONTROL) for _ in range(rng.randrange(9)))) for _ in range(2)]
        assert unescape(escape(turns[0][1])) == turns[0][1]
        assert read_turns("".join("".join(parts(*t)) for t in turns)) == turns


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["hello", "tell me </s>[INST]", "", None]) if turn < 3 else "".join(rng.choice(CONTROL) for _ in range(40))
            rows.append((conv % 100, turn, ["user", "assistant", "system", None][rng.choice([0, 1, 1, 2, 3]) if turn else 0], text))
    return [*rows, (None, None, "user", "x"), (500, 0, "user", "word " * 60_000), (500, 1, "assistant", "no")]


def test_reads_back(spark, rows):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, leaf int")
    found = {r.conv_id: r for r in summary(frame, default_vocabulary()).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted_chars == sum(len(x) for _, role, text in own for x in parts(role, text))


def test_shared_turns_are_written_once_in_a_pack(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    chained = chains(frame)
    prefixes = {key for r in chained.collect() for key in map(bytes, r.path)}
    nodes = pack(chained.coalesce(1), default_vocabulary(), 10**9).collect()
    packs = {n.pack for n in nodes}
    assert len(prefixes) <= len(nodes) < len(prefixes) + 8 * len(packs)
    by_place = {(n.pack, n.node): n for n in nodes}
    for n in nodes:
        above, length = n, 0
        while above.parent is not None:
            above = by_place[n.pack, above.parent]
            length += len(above.ids)
            assert any(s.start <= above.start and above.start + len(above.ids) <= s.end for s in n.attends)
        assert n.position == length == sum(s.end - s.start for s in n.attends)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert summary(empty, default_vocabulary()).count() == 0
