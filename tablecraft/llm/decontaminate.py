"""Benchmark decontamination: finds benchmark passages in documents with suffix arrays.

Documents are cut into shards of about a million words. Each task builds the suffix array of
its shard, word by word, and binary-searches every suffix of the benchmark in it. A range of
the array holds all places where a passage occurs, so frequent passages cost no more than
rare ones to find. Documents never move: no shuffle, and a lost task rebuilds its shards.

The benchmark goes to every task. It is split into blocks of bounded size first, and the
documents are searched once for each block, so its size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm.spans import free_name, ragged_ranges, text_blocks, word_hashes

SHARD_BYTES = 6 << 20
ITEM_BLOCK_BYTES = 16 << 20

_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest_words", T.LongType()),
        T.StructField("longest_start", T.LongType()),
    ]
)


@dataclass
class Passages:
    """The suffixes of a block of benchmark items, as word hashes."""

    words: np.ndarray  # of all items, one after the other
    starts: np.ndarray  # of each suffix that begins a window
    lengths: np.ndarray  # words from there to the end of the item
    windows: np.ndarray  # words that must match
    item_of: np.ndarray
    ids: list[str]

    @classmethod
    def of(cls, ids: list[str], texts: list[str | None], window: int) -> Passages:
        words, offsets = word_hashes(pa.chunked_array([pa.array(texts, pa.string())]))
        counts = np.diff(offsets)
        n_windows = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
        starts = ragged_ranges(offsets[:-1], n_windows)
        item_of = np.repeat(np.arange(len(ids)), n_windows)
        return cls(words, starts, offsets[1:][item_of] - starts, np.minimum(counts, window)[item_of], item_of, ids)


class SuffixArray:
    """All suffixes of a shard in word order, as far as a benchmark item can reach.

    Words are numbered by their hash; 0 ends a document, so no match crosses documents.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, reach: int) -> None:
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        n_docs = len(offsets) - 1
        doc_of = np.repeat(np.arange(n_docs), np.diff(offsets))
        self.text = np.zeros(len(words) + n_docs, np.int64)
        self.text[np.arange(len(words)) + doc_of] = numbers + 1
        self.doc_starts = offsets[:-1] + np.arange(n_docs)
        self.bits = len(self.vocabulary).bit_length()
        self.first = 63 // self.bits  # words that fit in one sorting key
        n = len(self.text)
        ends = np.repeat(offsets[1:] + np.arange(n_docs), np.diff(offsets) + 1)
        left = ends - np.arange(n)  # words from here to the end of the document
        keys = np.zeros(n, np.int64)
        padded = np.concatenate([self.text, np.zeros(self.first, np.int64)])
        for k in range(self.first):
            keys = keys << self.bits | np.where(left > k, padded[k : k + n], 0)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self._refine(left, reach)

    def _refine(self, left: np.ndarray, reach: int) -> None:
        """Orders suffixes that agree so far by what follows, twice as far each time."""
        n, depth = len(self.order), self.first
        heads = np.concatenate([[True], self.keys[1:] != self.keys[:-1]]) if n else np.zeros(0, bool)
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
        slots = np.arange(n)
        while depth < reach and len(slots):
            alone = heads[slots] & np.append(heads[1:], True)[slots]
            slots = slots[~alone]
            at = self.order[slots]
            further = left[at] > depth
            if not further.any():
                break
            after = np.zeros(len(at), np.int64)
            after[further] = rank[at[further] + depth] + 1
            group = rank[at]
            sorting = np.argsort(group * (n + 1) + after, kind="stable")
            at, after, group = at[sorting], after[sorting], group[sorting]
            self.order[slots] = at
            new = np.ones(len(at), bool)
            new[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
            heads[slots] = new
            rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
            depth *= 2

    def find(self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the array whose suffixes begin with each passage of word numbers."""
        head = np.zeros(len(starts), np.int64)
        for k in range(self.first):
            inside = lengths > k
            head = head << self.bits
            head[inside] |= queries[starts[inside] + k]
        free = self.bits * np.maximum(self.first - lengths, 0)
        low = np.searchsorted(self.keys, head, "left")
        high = np.searchsorted(self.keys, head + (np.int64(1) << free) - 1, "right")
        longer = np.flatnonzero((lengths > self.first) & (low < high))
        if len(longer):
            s, n = starts[longer], lengths[longer]
            low[longer], high[longer] = (
                self._search(queries, s, n, low[longer], high[longer], after) for after in (False, True)
            )
        return low, high

    def _search(self, queries, starts, lengths, low, high, after: bool) -> np.ndarray:
        """First slot in [low, high) whose suffix is not before (or, if ``after``, is behind) the passage."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at = self.order[middle]
            same = self.common(queries, starts[open_], lengths[open_], at)
            ended = same == lengths[open_]
            mine = queries[np.where(ended, 0, starts[open_] + same)]
            theirs = self.text[np.where(ended, 0, at + same)]
            right = np.where(ended, after, theirs < mine)
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
        return low

    def common(self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many words each passage shares with the document text at ``at``."""
        same = np.zeros(len(starts), np.int64)
        going = np.arange(len(starts))
        while len(going):
            going = going[same[going] < lengths[going]]
            going = going[queries[starts[going] + same[going]] == self.text[at[going] + same[going]]]
            same[going] += 1
        return same


def search(texts: pa.ChunkedArray, passages: Passages) -> list[dict]:
    """For each text, the places and benchmark items of every passage found in it."""
    words, offsets = word_hashes(texts)
    found = [
        {"n_words": n, "hits": [], "items": [], "longest_words": 0, "longest_start": None}
        for n in np.diff(offsets).tolist()
    ]
    if not len(words) or not len(passages.starts):
        return found
    shard = SuffixArray(words, offsets, int(passages.lengths.max()))
    place = np.minimum(np.searchsorted(shard.vocabulary, passages.words), len(shard.vocabulary) - 1)
    known = shard.vocabulary[place] == passages.words
    queries = np.where(known, place + 1, -1)
    unknown_before = np.concatenate([[0], np.cumsum(~known)])
    whole = unknown_before[passages.starts + passages.windows] == unknown_before[passages.starts]
    some = np.flatnonzero(whole)
    low, high = shard.find(queries, passages.starts[some], passages.windows[some])
    some, low, high = some[low < high], low[low < high], high[low < high]
    if not len(some):
        return found

    places = shard.order[ragged_ranges(low, high - low)]
    passage = np.repeat(some, high - low)
    doc = np.searchsorted(shard.doc_starts, places, "right") - 1
    cover = np.zeros(len(shard.text) + 1, np.int64)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + passages.windows[passage], -1)
    hit = np.concatenate([[False], np.cumsum(cover) > 0])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        d = int(np.searchsorted(shard.doc_starts, start, "right")) - 1
        found[d]["hits"] += [start - int(shard.doc_starts[d]), end - int(shard.doc_starts[d])]
    for pair in np.unique(doc * len(passages.ids) + passages.item_of[passage]).tolist():
        d, item = divmod(pair, len(passages.ids))
        found[d]["items"].append(passages.ids[item])

    # How far each match goes on, to the end of the item at most; the longest of each document counts.
    length = shard.common(queries, passages.starts[passage], passages.lengths[passage], places)
    best = np.lexsort((-places, length, doc))
    for k in best[np.append(doc[best][1:] != doc[best][:-1], True)].tolist():
        one = found[doc[k]]
        one["longest_words"], one["longest_start"] = int(length[k]), int(places[k] - shard.doc_starts[doc[k]])
    return found


def _merged(old: dict | None, new: dict) -> dict:
    """What two blocks of the benchmark found in the same document."""
    if old is None:
        return new
    spans = sorted(zip(old["hits"][::2] + new["hits"][::2], old["hits"][1::2] + new["hits"][1::2], strict=True))
    hits: list[int] = []
    for start, end in spans:
        if hits and start <= hits[-1]:
            hits[-1] = max(hits[-1], end)
        else:
            hits += [start, end]
    longer = max(old, new, key=lambda x: x["longest_words"])
    return {**longer, "hits": hits, "items": old["items"] + new["items"]}


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    keep: list[str],
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """The columns ``keep`` of every document, and a column (its name is returned) of what was found.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII characters. A passage is
    ``window`` consecutive words of an item, or a shorter item as a whole. ``hits`` holds start and
    end word of each covered stretch in turn; ``items`` the ids of the items as text, a null id as
    empty text; ``longest_words`` and ``longest_start`` the longest verbatim match.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // item_block_bytes + 1
    column = free_name(docs, "passages")
    frame = docs.select(*dict.fromkeys([*keep, text]))
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k).collect()
        block = spark.sparkContext.broadcast(Passages.of([r.id or "" for r in rows], [r.text for r in rows], window))
        kept = [f for f in frame.schema.fields if f.name != column and (k < n_blocks - 1 or f.name in keep)]

        def searched(batches: Iterable[pa.RecordBatch], block=block, kept=kept) -> Iterator[pa.RecordBatch]:
            for table in text_blocks(batches, text, SHARD_BYTES):
                found = search(table.column(text), block.value)
                if column in table.column_names:
                    found = [_merged(a, b) for a, b in zip(table.column(column).to_pylist(), found, strict=True)]
                out = table.select([f.name for f in kept])
                kind = pa.struct(
                    [("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
                    + [("longest_words", pa.int64()), ("longest_start", pa.int64())]
                )
                yield from out.append_column(column, pa.array(found, kind)).combine_chunks().to_batches()

        frame = frame.mapInArrow(searched, T.StructType([*kept, T.StructField(column, _FOUND)]))
    return frame, column


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Per document: how many of its words stand in passages of the benchmark, and of which items.

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match_words,
    longest_match_start). ``items_sha256`` digests the item ids, sorted as text and joined by
    commas. ``longest_match_words`` covers only matches of at least a window, or of all of a shorter
    item; it is 0 where only fewer words match. A document without words, or a null text, has no
    hits. See ``find_passages`` for the options.
    """
    frame, column = find_passages(docs, items, [doc_id], **options)
    found = F.col(column)
    ids = F.array_sort(F.array_distinct(found["items"]))
    hits = F.aggregate(
        F.transform(found["hits"], lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return frame.select(
        doc_id,
        found["n_words"].alias("n_words"),
        hits.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(found["hits"]) > 0).alias("contaminated"),
        found["longest_words"].alias("longest_match_words"),
        found["longest_start"].alias("longest_match_start"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark; all columns stay."""
    frame, column = find_passages(docs, items, docs.columns, **options)
    return frame.where(F.size(F.col(column)["hits"]) == 0).drop(column)
