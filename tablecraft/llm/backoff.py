"""Language-model scores by stupid backoff, with counts of the whole corpus.

The n-grams of all orders are counted in tables split by hash, and each document's n-grams are
joined with the counts. An n-gram's probability is its share among the continuations of its
first words; one not seen elsewhere backs off to its last words at a fixed discount. The
occurrence that is being scored does not count, else every document would vouch for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecraft.llm.lookup import dump, load, looked_up
from tablecraft.llm.spans import distinct, mixed, word_hashes

BLOCK_BYTES = 4 << 20

_TOTAL = np.uint64(0)  # the key that counts all words
_KEY_BITS = 56
_DROPPED = np.uint64(64 - _KEY_BITS)
_LINK = np.uint64(0xD6E8FEB86659FD93)


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Where texts start, and for n = 1, 2, ...: keys of the n-grams and where their last words stand."""
    words, offsets = word_hashes(texts)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys, ends = [words], [np.arange(len(words))]
    for n in range(1, order):
        at = np.flatnonzero(place >= n)
        before = np.zeros(len(words), np.uint64)
        before[ends[-1]] = keys[-1]
        keys.append(mixed(before[at - 1] * _LINK + words[at] + np.uint64(n)))
        ends.append(at)
    return offsets, keys, ends


def _bounds(keys: np.ndarray, n_shards: int) -> list[int]:
    """Where each shard's part of sorted keys starts; shards split the range of keys evenly."""
    edges = np.array([-(-(k << _KEY_BITS) // n_shards) for k in range(n_shards)], np.uint64)
    return [*np.searchsorted(keys, edges).tolist(), len(keys)]


def score(
    docs: DataFrame, order: int = 3, discount: float = 0.4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score, n_backed_off) for each row of ``docs``.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII characters. ``log_score``
    sums the natural logarithms of the words' scores, ``n_backed_off`` counts words whose longest
    n-gram occurs nowhere else. A word that itself occurs nowhere else scores as one of all words.
    Without words the sum is 0 and the mean null.
    """

    def counted(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        _, keys, _ = _ngrams(texts, order)
        ordered = np.sort(np.concatenate(keys) >> _DROPPED)
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        counts = np.diff(np.append(new, len(ordered)))
        return np.concatenate([[_TOTAL], ordered[new]]), np.concatenate([[len(keys[0])], counts])

    def ask(texts: pa.ChunkedArray, n_shards: int) -> list[bytes | None]:
        keys, counts = counted(texts)
        bounds = _bounds(keys, n_shards)
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [dump([dump(np.diff(keys[p], prepend=_TOTAL)), dump(counts[p])]) if p.start < p.stop else None for p in parts]

    def answer(questions: list[bytes]) -> list[bytes]:
        parts = [[load(part) for part in load(body)] for body in questions]
        places, number = distinct(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts]))
        totals = np.zeros(len(places), np.int64)
        np.add.at(totals, number, np.concatenate([p[1] for p in parts]))
        ends = np.cumsum([len(p[0]) for p in parts])
        return [dump(part) for part in np.split(totals[number], ends[:-1])]

    def finish(rows: pa.Table, answers: list[bytes | None]) -> pa.Table:
        offsets, keys, ends = _ngrams(rows.column(text), order)
        totals = np.concatenate([load(body) for body in answers if body is not None])
        n_words = len(keys[0])
        logs = np.full(n_words, -np.log(max(int(totals[0]), 1)))
        seen = np.zeros(n_words, bool)
        before = np.full(n_words, totals[0])
        asked = np.unique(np.concatenate(keys) >> _DROPPED)
        for n in range(order):
            counts = totals[1 + np.searchsorted(asked, keys[n] >> _DROPPED)]
            others = np.flatnonzero(counts > 1)
            at = ends[n]
            context = before[at - 1] if n else before
            logs[at] += np.log(discount) if n else 0.0
            seen[at] = False
            logs[at[others]] = np.log((counts[others] - 1) / (context[others] - 1))
            seen[at[others]] = True
            before = np.zeros(n_words, np.int64)
            before[at] = counts
        sums = np.bincount(np.repeat(np.arange(rows.num_rows), np.diff(offsets)), logs, rows.num_rows).astype(float)
        missed = np.concatenate([[0], np.cumsum(~seen)])[offsets]
        lengths = np.diff(offsets)
        mean = sums / np.maximum(lengths, 1)
        return pa.table(
            {
                doc_id: rows.column(doc_id),
                "n_words": pa.array(lengths),
                "log_score": pa.array(sums),
                "mean_log_score": pa.array(mean, mask=lengths == 0),
                "n_backed_off": pa.array(np.diff(missed)),
            }
        )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, n_words long, log_score double, mean_log_score double, n_backed_off long"
    return looked_up(docs.select(doc_id, text), text, ask, answer, finish, schema, BLOCK_BYTES, 2)
