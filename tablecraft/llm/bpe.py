"""BPE encoding and decoding of a corpus through a table of distinct words.

Merges never cross a pre-token, here called word, so a text's ids are the ids of its words.
Every distinct word of the corpus is encoded once, by the shard that owns it, and its ids are
joined back to all positions where it stands. Decoding joins ids with the vocabulary's pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablecraft.llm.lookup import dump, load, looked_up
from tablecraft.llm.pretokens import split
from tablecraft.llm.spans import ragged_ranges, text_blocks

BLOCK_BYTES = 4 << 20


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library.

    The file writes bytes as printable characters: those that are printable in Latin-1 as
    themselves, the others in order from U+0100 on.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        pieces = {
            number: bytes(byte_of[c] for c in piece)
            for piece, number in content["model"]["vocab"].items()
            if piece not in added
        }
        self.special = tuple(added)
        # Merges are numbered as they were learned, so an id also tells which merge comes first.
        self.encoding = tiktoken.Encoding(
            path, pat_str=r"[\s\S]+", mergeable_ranks={piece: number for number, piece in pieces.items()}, special_tokens=added
        )
        pieces |= {number: mark.encode() for mark, number in added.items()}
        ordered = [pieces.get(number, b"") for number in range(max(pieces) + 1)]
        self.piece_lengths = np.array([len(piece) for piece in ordered])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def encode(self, word: str) -> list[int]:
        """The ids of one word or special token."""
        return self.encoding.encode(word, allowed_special="all") if word in self.special else self.encoding.encode_ordinary(word)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each stretch of ids, by joining ids with pieces; broken characters become U+FFFD."""
        lengths = self.piece_lengths[ids]
        data = self.piece_bytes[ragged_ranges(self.piece_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each Python process."""
    return Vocabulary(path)


def encode(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) for each row; ``ids`` are little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids. Empty and null texts have no ids.
    ``path`` is the vocabulary file, which every executor must find there.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def words_by_shard(texts: pa.ChunkedArray, n_shards: int):
        pieces = split([x or "" for x in texts.to_pylist()], vocabulary(path).special)
        shard = np.array([crc32(word.encode()) % n_shards for word in pieces.words], np.int64)
        order = np.argsort(shard, kind="stable")
        return pieces, order, np.searchsorted(shard[order], np.arange(n_shards + 1)).tolist()

    def ask(texts: pa.ChunkedArray, n_shards: int) -> list[bytes | None]:
        pieces, order, bounds = words_by_shard(texts, n_shards)
        ordered = [pieces.words[k] for k in order.tolist()]
        return [dump(ordered[a:b]) if a < b else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def answer(questions: list[bytes]) -> list[bytes]:
        known: dict[str, list[int]] = {}
        answers = []
        for body in questions:
            words = load(body)
            for word in words:
                if word not in known:
                    known[word] = vocabulary(path).encode(word)
            ids = [known[word] for word in words]
            flat = np.array([number for word in ids for number in word], np.uint32)
            answers.append(dump([dump(np.array([len(word) for word in ids], np.uint32)), dump(flat)]))
        return answers

    def finish(rows: pa.Table, answers: list[bytes | None]) -> pa.Table:
        pieces, order, _ = words_by_shard(rows.column(text), len(answers))
        parts = [[load(part) for part in load(body)] for body in answers if body is not None]
        parts = parts or [[np.zeros(0, np.uint32)] * 2]
        lengths = np.empty(len(order), np.int64)
        lengths[order] = np.concatenate([p[0] for p in parts])
        starts = np.empty(len(order), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        ids = np.concatenate([p[1] for p in parts])
        per_piece = lengths[pieces.number]
        by_position = ids[ragged_ranges(starts[pieces.number], per_piece)].astype("<u4").tobytes()
        ends = (4 * np.concatenate([[0], np.cumsum(per_piece)])[pieces.offsets]).tolist()
        encoded = [by_position[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({doc_id: rows.column(doc_id), "ids": pa.array(encoded, pa.binary())})

    return looked_up(docs.select(doc_id, text), text, ask, answer, finish, f"`{doc_id}` {kind}, ids binary", BLOCK_BYTES)


def decode(encoded: DataFrame, path: str, doc_id: str = "doc_id", ids: str = "ids", text: str = "text") -> DataFrame:
    """(doc_id, ids, text) for each row of ids as ``encode`` returns them; special tokens are written out."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, ids, BLOCK_BYTES):
            bodies = [x or b"" for x in table.column(ids).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in bodies], dtype=np.int64)])
            texts = vocabulary(path).decode(np.frombuffer(b"".join(bodies), "<u4"), offsets)
            yield from table.append_column(text, pa.array(texts, pa.string())).combine_chunks().to_batches()

    frame = encoded.select(doc_id, ids)
    return frame.mapInArrow(decoded, T.StructType([*frame.schema.fields, T.StructField(text, T.StringType())]))
