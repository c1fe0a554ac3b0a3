"""Chat formatting as prefix trees: conversations that begin alike share their first tokens.

Conversations are sorted by their chain of turns, so that those with common beginnings stand
together, and packed one after the other, depth first. A turn that the conversation before
already has is not written again. Each turn has position ids as if its conversation stood
alone, and the intervals of the pack that it may attend to: the turns before it.

A very popular first turn is in many packs, once in each, so no task holds a whole tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: What stands before and after the text of a turn; other roles are written out.
_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
_OTHER = ("<|role|>", "<|text|>", "<|end|>")
_REST = r"(?:/?INST\]|/s>|\|role\|>|\|text\|>|\|end\|>)"
_TURN = re.compile(r"(?s)\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|<\|role\|>(?P<role>.*?)<\|text\|>(?P<text>.*?)<\|end\|>")


def escape(text: str) -> str:
    """Puts a backslash into every control string of the template, behind its first character."""
    return re.sub(rf"([\[<])(?=\\*{_REST})", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(rf"([\[<])\\(?=\\*{_REST})", r"\1", text)


def parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn as the template writes it: what stands before the text, the text, what stands after."""
    if role in _MARKS:
        return _MARKS[role][0], escape(text), _MARKS[role][1]
    return f"{_OTHER[0]}{escape(role)}{_OTHER[1]}", escape(text), _OTHER[2]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"not a turn: {formatted[at : at + 40]!r}")
        at, role = found.end(), found.lastgroup
        role, text = (found["role"], found["text"]) if role == "text" else (role, found[role])
        turns.append((unescape(role), unescape(text)))
    return turns


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # written out in a text, they are text
    return tokenizer


def chains(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, leaf, path, turns) for each conversation.

    Turns are ordered by number, then role and text; null numbers come first, null roles and texts
    are empty. ``path`` has a digest of the conversation up to each turn; ``leaf`` is the last one.
    """
    fields = [F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")]
    grouped = conversations.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"))

    @F.udf("array<binary>", useArrow=True)
    def path(turns):
        digest, digests = xxhash.xxh3_128(), []
        for one in turns:
            for value in (one["role"].encode(), one["text"].encode()):
                digest.update(len(value).to_bytes(8, "little") + value)
            digests.append(digest.digest())
        return digests

    return grouped.withColumn("path", path("turns")).withColumn("leaf", F.element_at("path", -1))


_PACKED = (
    "pack string, node int, parent int, role string, ids array<int>, loss_start int, loss_end int, start long, position long, "
    "attends array<struct<start:long,end:long>>, leaf binary"
)


def pack(chained: DataFrame, tokenizer: str, max_tokens: int = 32_768) -> DataFrame:
    """One row for each turn of each pack, depth first, from distinct conversations as ``chains`` returns them.

    ``ids`` are the turn's tokens, those from ``loss_start`` to ``loss_end`` are an assistant's text.
    ``start`` is the place of the first one in the pack and ``position`` its position id; further
    tokens follow on both. ``attends`` lists the intervals of the pack that all of them see, besides
    those before them in their own turn. ``leaf`` is set where a conversation ends. A pack is closed
    at ``max_tokens``, but takes at least one conversation.
    """
    distinct = chained.groupBy("leaf").agg(F.any_value("path").alias("path"), F.any_value("turns").alias("turns"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size, n_nodes = "", max_tokens, 0
        branch: list[dict] = []  # the nodes of the last conversation
        for batch in batches:
            rows: list[dict] = []
            waiting = 0
            for leaf, path, turns in zip(*(batch.column(c).to_pylist() for c in ("leaf", "path", "turns")), strict=True):
                if size >= max_tokens:
                    name, size, n_nodes, branch = leaf.hex(), 0, 0, []
                shared = 0
                while shared < min(len(branch), len(path)) and branch[shared]["key"] == path[shared]:
                    shared += 1
                branch = branch[:shared]
                fresh = [parts(t["role"], t["text"]) for t in turns[shared:]]
                encoded = _tokenizer(tokenizer).encode_batch([x for three in fresh for x in three], add_special_tokens=False)
                for k, (key, one) in enumerate(zip(path[shared:], turns[shared:], strict=True)):
                    before, text, after = (e.ids for e in encoded[3 * k : 3 * k + 3])
                    above = branch[-1] if branch else None
                    attends = [dict(x) for x in above["attends"]] if above else []
                    if above and attends and attends[-1]["end"] == above["start"]:
                        attends[-1]["end"] = above["start"] + len(above["ids"])
                    elif above:
                        attends.append({"start": above["start"], "end": above["start"] + len(above["ids"])})
                    learned = one["role"] == "assistant"
                    node = {
                        "pack": name, "node": n_nodes, "parent": above and above["node"], "role": one["role"],
                        "ids": before + text + after, "loss_start": len(before) if learned else 0,
                        "loss_end": len(before) + len(text) if learned else 0, "start": size,
                        "position": above["position"] + len(above["ids"]) if above else 0,
                        "attends": attends, "leaf": None, "key": key,
                    }
                    branch.append(node)
                    rows.append(node)
                    size, n_nodes, waiting = size + len(node["ids"]), n_nodes + 1, waiting + len(node["ids"])
                if shared == len(path):  # ends inside the conversation before
                    raise AssertionError("conversations are not in order")
                branch[-1]["leaf"] = leaf
                if waiting > 1 << 18:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW_PACKED)
                    rows, waiting = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW_PACKED)

    return ordered.mapInArrow(packed, _PACKED)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ARROW_PACKED = pa.schema(
    [("pack", pa.string()), ("node", pa.int32()), ("parent", pa.int32()), ("role", pa.string()), ("ids", pa.list_(pa.int32()))]
    + [("loss_start", pa.int32()), ("loss_end", pa.int32()), ("start", pa.int64()), ("position", pa.int64())]
    + [("attends", pa.list_(_SPAN)), ("leaf", pa.binary())]
)


def read_back(packs: DataFrame, tokenizer: str) -> DataFrame:
    """What each conversation says, from what its last turn sees in its pack.

    Returns (leaf, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_tokens).
    ``turns_sha256`` digests role, line feed, text, line feed of each turn, ``loss_sha256`` the
    assistant's texts, one after the other.
    """

    def read(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["start"])
        ids = np.array([i for r in rows for i in r["ids"]], np.int64)
        decode = _tokenizer(tokenizer).decode
        text = lambda tokens: decode(tokens.tolist(), skip_special_tokens=False)
        at_start = {r["start"]: k for k, r in enumerate(rows)}
        found = []
        for row in rows:
            if row["leaf"] is None:
                continue
            seen = [*row["attends"], {"start": row["start"], "end": row["start"] + len(row["ids"])}]
            tokens = np.concatenate([ids[s["start"] : s["end"]] for s in seen])
            learned = []
            for span in seen:
                at = span["start"]
                while at < span["end"]:
                    one = rows[at_start[at]]
                    learned.append(unescape(text(ids[at + one["loss_start"] : at + one["loss_end"]])))
                    at += len(one["ids"])
            formatted, loss = text(tokens), "".join(learned)
            turns = read_turns(formatted)
            said = "".join(f"{role}\n{said}\n" for role, said in turns)
            found.append(
                (row["leaf"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                 hashlib.sha256(loss.encode()).hexdigest(), len(formatted), len(tokens))
            )
        return pa.Table.from_pylist([dict(zip(_READ.names, f, strict=True)) for f in found], _READ)

    schema = "leaf binary, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    return packs.groupBy("pack").applyInArrow(read, schema)


_READ = pa.schema(
    [("leaf", pa.binary()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64())]
)


def summary(conversations: DataFrame, tokenizer: str, conv_id: str = "conv_id", **columns) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_tokens) as read back from the packs."""
    chained = chains(conversations, conv_id, **columns)
    contents = read_back(pack(chained, tokenizer), tokenizer)
    return chained.select(F.col("conv_id").alias(conv_id), "leaf").join(contents, "leaf").drop("leaf")
