"""The tree of common beginnings equals one built with dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from tablecraft.llm.list_ranking import ranked
from tablecraft.llm.prefix_trie import prefixes, summary, trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(conversations):
    """Every node as a tuple of COLUMNS, from {conv_id: [(role, text), ...]}."""
    members, children, nodes = defaultdict(list), defaultdict(list), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals(child) for child in children[node]]
        leaves, saved = (sum(t) for t in zip(*below)) if below else (1, 0)
        saved += (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest))
        return leaves, saved

    totals(())
    return sorted(nodes, key=str)


def test_same_nodes_as_with_dictionaries(spark):
    """Made-up chats: shared first turns, copies, nulls, empty and long texts, and ids without turns."""
    rng = random.Random(5)
    chats = {c: [("user", rng.choice(["hi", "hello  there", ""]))] * (c % 3) for c in range(40)}
    for c in chats:
        chats[c] = chats[c] + [(rng.choice(["user", "assistant", ""]), " ".join("abcde"[: rng.randrange(6)])) for _ in range(c % 5)]
    chats[50], chats[51] = [("user", "word " * 50_000)], [("user", "hi")] * 300
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = summary(turns, ids).select(*COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == plain(chats)
    begun = prefixes(turns, ids).checkpoint()
    rounds = trie(begun, most_at_once=20).select(*COLUMNS[:-1])
    assert sorted(map(tuple, rounds.collect()), key=str) == sorted((node[:-1] for node in plain(chats)), key=str)


def test_no_conversations_and_null_ids(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert summary(spark.createDataFrame([], schema)).collect() == []
    rows = summary(spark.createDataFrame([(None, 1, "user", "a b"), (3, 1, "user", "a b"), (3, 1, "user", "a b")], schema))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_tokens) for r in rows.collect()) == [(0, 3, 2, 1, 2), (1, 3, 2, 1, 2), (2, 3, 1, 1, 0)]


def test_ranking_of_several_lists(spark):
    items = list(range(300))
    random.Random(2).shuffle(items)
    lists = [items[:200], items[200:299], items[299:]]
    links = [(item, following) for one in lists for item, following in zip(one, [*one[1:], None], strict=True)]
    places = ranked(spark.createDataFrame(links, "item long, next long"), most=10)
    assert {r.item: r.place for r in places.collect()} == {item: k for one in lists for k, item in enumerate(one)}
    assert ranked(spark.createDataFrame([], "item long, next long")).collect() == []
