"""SimHash near-duplicates: 64-bit fingerprints linked through an index of their bytes.

Two fingerprints that differ in at most d bits have at least 8 - d bytes in common at the same
positions. The index has a posting for every choice of that many positions, so each linked
pair meets in a posting, and a posting already grants the least number of matches; the bits
are counted afterwards. Only distinct fingerprints are indexed: thousands of copies of a text
are one entry. A posting holds at most the fingerprints that differ in the other d bytes. It
returns its groups as links to their smallest member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.components import connected
from tablecraft.llm.spans import free_name
from tablecraft.session import checkpoint_root

_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_SPACES = {c: " " for c in range(0x09, 0x0E)}
_TRANSLATE = _TO_LOWER | _SPACES
_CHUNK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is 1 in over half of the shingles' hashes.

    Words are separated by white space of ASCII, A-Z count as a-z. A shingle is so many words
    joined by spaces, or all words of a shorter text; repeats count. No words: 0.
    """
    words = [word for word in (text or "").translate(_TRANSLATE).split(" ") if word]
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.cumsum([len(word.encode()) + 1 for word in words]) if not joined.isascii() else np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), (ends[-n:] - 1).tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        hashes = [hashed(joined[s:e], 42) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, column: str, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit integer in ``column``."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.withColumn(column, fingerprints(F.col(text)))


def _stars(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links from fingerprints to the smallest one that they reach within their posting."""
    members = np.sort(members)
    values, label = members.view(np.uint64), np.arange(len(members))
    links: list[tuple[int, int]] = []
    waiting = np.ones(len(members), bool)
    for first in range(len(members)):
        if not waiting[first]:
            continue
        waiting[first], reached = False, [first]
        while reached:  # each member is compared with those that no group has yet
            one = reached.pop()
            rest = np.flatnonzero(waiting)
            near = rest[np.bitwise_count(values[rest] ^ values[one]) <= distance]
            waiting[near] = False
            reached += near.tolist()
            links += [(int(members[k]), int(members[first])) for k in near]
    return links


def near_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fp``, distinct) at most ``distance`` bits apart."""
    bytes_ = [F.shiftrightunsigned("fp", 8 * k).bitwiseAND(F.lit(255)) for k in range(8)]
    choices = list(combinations(range(8), 8 - distance))
    keys = [
        F.struct(F.lit(number).alias("choice"), sum((F.shiftleft(bytes_[k], 8 * i) for i, k in enumerate(at)), F.lit(0).cast("long")).alias("shared"))
        for number, at in enumerate(choices)
    ]
    # Each fingerprint makes many rows, so they are dealt out to all tasks before. Rows that are dealt
    # by fingerprint already would stay in few tasks, hence the hash.
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = (
        fingerprints.repartition(n_tasks, F.xxhash64("fp"))
        .select("fp", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def stars(postings: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.array(m, np.int64), distance)] for m in postings])

    return postings.select(F.explode(stars("members")).alias("link")).select("link.*").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest id that can be reached over links. Texts without words share the fingerprint zero
    and are linked like any other. A null id never names a component unless all its ids are null.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "fp", "text", shingle_words)
    rows = rows.drop("text").checkpoint()
    least = rows.groupBy("fp").agg(F.min("id").alias("least"))
    groups = connected(near_links(least.select("fp"), distance)).withColumnRenamed("node", "fp")
    roots = least.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(names, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    All columns stay. Rows with equal ids are told apart by their text; of equal rows one stays.
    """
    checkpoint_root(docs.sparkSession)
    # Rows are chosen by id, two hashes and fingerprint; texts move once, to meet the choice.
    by_id, by_text, place = (free_name(docs, name) for name in ("by_id", "by_text", "place"))
    hashes = [F.xxhash64(doc_id).alias(by_id), F.xxhash64(text).alias(by_text)]
    rows = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), *hashes), "fp", "text", shingle_words)
    rows = rows.drop("text").checkpoint()
    groups = connected(near_links(rows.select("fp").distinct(), distance)).withColumnRenamed("node", "fp")
    first = F.min(F.struct(F.col("id").isNull(), "id", by_text, by_id)).alias("first")
    best = rows.groupBy("fp").agg(first).join(groups, "fp", "left").groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first"))
    chosen = best.select(f"first.{by_id}", f"first.{by_text}")
    repeats = Window.partitionBy(by_id, by_text).orderBy(doc_id)
    single = docs.select("*", *hashes).withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1)
    return single.join(chosen, [by_id, by_text], "left_semi").select(*docs.columns)
