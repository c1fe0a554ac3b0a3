"""Vectorised text helpers for code that runs inside Spark tasks.

Operators that touch every word of a corpus work on blocks of a few megabytes of text:
record batches are regrouped into blocks, words are found as spans of a character array,
and each span gets a 64-bit hash, all in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, ... that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Regroups record batches into tables of about ``limit`` bytes of text in ``column``.

    Every row is in exactly one table, in order; a longer text has a table that exceeds the limit.
    """
    pending: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit - size, "right")))
            pending.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1]) - done
            start, done = stop, int(ends[stop - 1])
            if size >= limit:
                yield pa.Table.from_batches(pending)
                pending, size = [], 0
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.Table.from_batches(pending)


def joined_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, each followed by a line feed, and where each starts.

    The second array has one entry more than there are texts: the total length.
    """
    encoded = [(text or "").encode() for text in texts.to_pylist()]
    starts = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in encoded], out=starts[1:])
    return np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), starts


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that ``in_word`` (256 flags) marks."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        return tuple(
            np.concatenate([np.ones(1, np.uint64), np.full(_STEP, base, np.uint64)]).cumprod(dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``; spans are in order and do not overlap.

    Equal spans have equal hashes wherever they stand. A difference of two running sums gives
    the hash of a span, so the cost does not depend on the spans' lengths.
    """
    hashes = np.empty(len(starts), np.uint64)
    powers, inverse = _powers()
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + _STEP, "right"))
        if last <= first:
            hashes[first] = xxhash.xxh3_64_intdigest(codes[origin : ends[first]].tobytes())
            first += 1
            continue
        window = codes[origin : ends[last - 1]].astype(np.uint64)
        sums = np.zeros(len(window) + 1, np.uint64)
        np.cumsum((window + np.uint64(1)) * powers[: len(window)], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        first = last
    return mixed(hashes)


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, in order, a place where it stands; and the number of each place's key."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Digits, letters and everything beyond ASCII.
_IN_WORD = np.array([b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A for b in range(256)])


def word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start (one entry more than texts).

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    data, text_starts = joined_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_spans(data, _IN_WORD)
    return span_hashes(data, starts, ends), np.searchsorted(starts, text_starts)
