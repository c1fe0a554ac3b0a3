"""Token counts that follow edits, with a segment tree for each document.

The leaves of a tree are stretches of 64 pre-tokens; every node has the characters and tokens
below it. An edit encodes again only the leaves that it touches and a few characters around
them, and updates the sums on the way up. Trees are a column, so they can be stored with the
documents and used again for the next edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablecraft.llm.bpe import vocabulary
from tablecraft.llm.pretokens import split
from tablecraft.llm.spans import text_blocks

LEAF = 64
BLOCK_BYTES = 4 << 20
#: How far the end of a pre-token can depend on the characters behind it.
_CONTEXT = 4

_TREE = T.StructType([T.StructField("chars", T.ArrayType(T.LongType())), T.StructField("tokens", T.ArrayType(T.LongType()))])
_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])


@lru_cache(1 << 18)
def _count(path: str, word: str) -> int:
    return len(vocabulary(path).encode(word))


class CountTree:
    """Sums of characters and tokens; node 1 is the root, nodes 2k and 2k + 1 are below node k."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.sums = np.array([chars, tokens])

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> CountTree:
        """The tree of a text's pre-tokens, given the characters and tokens of each."""
        tree = cls(*np.zeros((2, 2), np.int64))
        tree._build(cls._leaves(chars, tokens))
        return tree

    @staticmethod
    def _leaves(chars: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The sums of each ``LEAF`` pre-tokens."""
        starts = np.arange(0, len(chars), LEAF)
        return np.add.reduceat([chars, tokens], starts, axis=1) if len(starts) else np.zeros((2, 0), np.int64)

    def _build(self, leaves: np.ndarray) -> None:
        n = leaves.shape[1]
        width = 1 << max(0, n - 1).bit_length()
        self.sums = np.zeros((2, 2 * width), np.int64)
        self.sums[:, width : width + n] = leaves
        self._add_up(width, 2 * width)

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    def _add_up(self, first: int, end: int) -> None:
        """Renews the sums above the nodes from ``first`` to ``end``, which are on one level."""
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            self.sums[:, first:end] = self.sums[:, 2 * first : 2 * end : 2] + self.sums[:, 2 * first + 1 : 2 * end : 2]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf with this character, or the last one, and the character at which it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char - start >= self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.width, start

    def edit(self, text: str, start: int, deleted: int, inserted: str, path: str) -> tuple[str, int]:
        """Replaces ``deleted`` characters from ``start`` on; returns the new text and how much was encoded again.

        Positions beyond the end of the text count as its end.
        """
        special = vocabulary(path).special
        context = _CONTEXT + max(map(len, special), default=0)
        start = min(max(start, 0), len(text))
        deleted = min(max(deleted, 0), len(text) - start)
        new = text[:start] + inserted + text[start + deleted :]
        grown = len(new) - len(text)
        first, begin = self.leaf_at(max(0, start - context))
        last, end = self.leaf_at(start + deleted)
        end += int(self.sums[0, self.width + last])
        while True:
            # The stretch is right if a pre-token ends where the next, unchanged leaf starts.
            pieces = split([new[begin : end + grown + context]], special)
            ends = np.cumsum(pieces.lengths)
            n = int(np.searchsorted(ends, end + grown - begin, "right"))
            if end >= len(text) or end + grown == begin or n and ends[n - 1] == end + grown - begin:
                break
            last += 1
            end += int(self.sums[0, self.width + last])
        counts = np.array([_count(path, word) for word in pieces.words], np.int64)[pieces.number[:n]]
        if n > 2 * LEAF * (last - first + 1):  # the leaves have grown, so new ones take their place
            leaves = self.sums[:, self.width :]
            used = leaves[:, : 1 + max([last, *np.flatnonzero(leaves[0])[-1:]])]
            self._build(np.hstack([used[:, :first], self._leaves(pieces.lengths[:n], counts), used[:, last + 1 :]]))
            return new, end + grown - begin
        shares = np.linspace(0, n, last - first + 2).astype(int)
        for k, values in enumerate((pieces.lengths[:n], counts)):
            total = np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
            self.sums[k, self.width + first : self.width + last + 1] = np.diff(total[shares])
        self._add_up(self.width + first, self.width + last + 1)
        return new, end + grown - begin


def with_trees(docs: DataFrame, path: str, tree: str = "tree", text: str = "text") -> DataFrame:
    """``docs`` with the tree of each text in column ``tree``, which replaces one of that name.

    ``path`` is the BPE vocabulary file.
    """
    docs = docs.drop(tree)

    def built(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, text, BLOCK_BYTES):
            pieces = split([x or "" for x in table.column(text).to_pylist()], vocabulary(path).special)
            counts = np.array([_count(path, word) for word in pieces.words], np.int64)[pieces.number]
            trees = []
            for a, b in zip(pieces.offsets[:-1], pieces.offsets[1:], strict=True):
                sums = CountTree.over(pieces.lengths[a:b], counts[a:b]).sums
                trees.append({"chars": sums[0], "tokens": sums[1]})
            yield from table.append_column(tree, pa.array(trees, _ARROW_TREE)).combine_chunks().to_batches()

    return docs.mapInArrow(built, T.StructType([*docs.schema.fields, T.StructField(tree, _TREE)]))


def recount(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", edits: str = "edits", tree: str = "tree"
) -> DataFrame:
    """(doc_id, text, tree, n_tokens_before, n_tokens, n_chars, n_chars_encoded) after the edits of each row.

    ``edits`` is an array of (start, deleted, inserted), applied in order; each start refers to the
    text as the edits before left it. Null edits change nothing, a null text counts as empty.
    ``n_chars_encoded`` is how many characters had to be encoded again.
    """

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, text, BLOCK_BYTES):
            rows = []
            for old, changes, sums in zip(*(table.column(c).to_pylist() for c in (text, edits, tree)), strict=True):
                one, now, encoded = CountTree(np.array(sums["chars"]), np.array(sums["tokens"])), old or "", 0
                before = one.n_tokens
                for change in changes or []:
                    now, again = one.edit(now, change["start"] or 0, change["deleted"] or 0, change["inserted"] or "", path)
                    encoded += again
                rows.append((now, {"chars": one.sums[0], "tokens": one.sums[1]}, before, one.n_tokens, len(now), encoded))
            kinds = [pa.string(), _ARROW_TREE, *[pa.int64()] * 4]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield from pa.table([table.column(doc_id), *columns], schema_names).combine_chunks().to_batches()

    counts = ["n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]
    schema_names = [doc_id, text, tree, *counts]
    frame = docs.select(doc_id, text, edits, tree)
    fields = [T.StructField(text, T.StringType()), T.StructField(tree, _TREE), *(T.StructField(c, T.LongType()) for c in counts)]
    return frame.mapInArrow(edited, T.StructType([frame.schema[doc_id], *fields]))
