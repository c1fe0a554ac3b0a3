"""Near-duplicates by the share of shingles that two texts have in common.

Every text gets the minima of many hash functions over its distinct shingles. Eight minima make a
band; texts with the similarity asked for agree in one of 64 bands except with a chance of about
one in 100,000. Texts that meet in a band are compared by all their minima and then by their
whole sets, so nothing is linked on an estimate. Texts with equal sets are one text in all this.

Meetings are not written out as pairs. A task gets the texts of a band value and returns just the
links that connect them, and the components are found from these links by turns of large and
small stars. A few bands go first; most near-duplicates are connected then, and the other bands
have only texts to compare that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.components import connected
from tablecraft.llm.spans import joined_bytes, mixed, span_hashes, text_blocks, word_spans
from tablecraft.session import checkpoint_root

BANDS, ROWS = 64, 8
#: The bands that are compared first, and the others.
_TURNS = ((0, 8), (8, BANDS))
#: Shingles that one task compares at once, at 8 bytes each.
MOST_SHINGLES = 4_000_000
#: By how much an estimate may be too low: six standard deviations at a similarity of 0.8.
_MARGIN = 0.16
_BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def shingle_sets(texts: pa.ChunkedArray, words: int = 2) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles of so many words.

    Words are separated by white space of ASCII, A-Z count as a-z. A text with fewer words has one
    shingle, all of them; a text without words has none.
    """
    data, text_starts = joined_bytes(texts)
    data = _LOWER[data]
    starts, ends = word_spans(data, _IN_WORD)
    hashes = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, text_starts)
    shingles = hashes.copy()
    for ahead in range(1, words):
        shingles[: len(hashes) - ahead] = mixed(shingles[: len(hashes) - ahead] * np.uint64(0x9E3779B97F4A7C15) + hashes[ahead:])
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= words:
            yield np.unique(shingles[first : last - words + 1])
        elif last > first:
            short = xxhash.xxh3_64_intdigest(hashes[first:last].tobytes(), words)
            yield np.array([short], np.uint64)
        else:
            yield np.empty(0, np.uint64)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and addends of universal hash functions on 32 bits."""
    drawn = np.random.default_rng(1).integers(0, 1 << 32, (2, BANDS * ROWS, 1), np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles that is not empty."""
    multipliers, addends = _functions()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        values = multipliers * short[at : at + 256]
        values += addends
        np.minimum(least, values.min(axis=1), out=least)
    return least


@cache
def _band_weights() -> np.ndarray:
    return np.random.default_rng(2).integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of minima; keys of different bands differ too."""
    return mixed((least.reshape(BANDS, ROWS).astype(np.uint64) * _band_weights()).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, same, bands): ``same`` is equal for equal sets, and null like ``bands`` for empty ones."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, "text", _BLOCK_BYTES):
            known: dict[bytes, np.ndarray] = {}
            sizes, same, bands = [], [], []
            for shingles in shingle_sets(table.column("text"), words):
                sizes.append(len(shingles))
                key = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                if key is not None and key not in known:
                    known[key] = band_keys(minima(shingles))
                same.append(key)
                bands.append(known.get(key))
            columns = [table.column("id").combine_chunks(), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield from pa.table(columns, ["id", "n_shingles", "same", "bands"]).to_batches()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(signed, f"id {kind}, n_shingles long, same binary, bands array<long>")


def bits_of(least: np.ndarray) -> np.ndarray:
    """A low bit of each minimum, packed. Those of two sets agree for each equal minimum and for half of the others."""
    return np.packbits((least & np.uint32(1 << 8)).astype(bool))


def packed(shingles: np.ndarray) -> bytes:
    """The first 48 bits of each hash: enough to tell the shingles of two texts apart."""
    return np.ascontiguousarray(shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpacked(packed_: bytes) -> np.ndarray:
    whole = np.zeros((len(packed_) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed_, np.uint8).reshape(-1, 6)
    return whole.view(">u8").reshape(-1).astype(np.uint64)


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles, bits) for ``wanted`` (node, id, same), from the texts of ``docs``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, "text", _BLOCK_BYTES):
            rows = []
            for node, same, shingles in zip(
                table.column("node").to_pylist(), table.column("same").to_pylist(), shingle_sets(table.column("text"), words), strict=True
            ):
                if len(shingles) and xxhash.xxh3_128_digest(shingles.tobytes()) == same:
                    rows.append((node, packed(shingles), bits_of(minima(shingles)).tobytes()))
            node, sets, bits = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array(sets, pa.binary()), pa.array(bits, pa.binary())], ["node", "shingles", "bits"]
            )

    texts = wanted.join(docs, wanted["id"].eqNullSafe(docs["id"])).select("node", "same", "text")
    return texts.mapInArrow(full, "node long, shingles binary, bits binary").dropDuplicates(["node"])


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    common = int(np.count_nonzero(large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small))
    return 100 * common >= percent * (len(small) + len(large) - common)


def linked(labels: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between places that connect all similar sets, as far as equal labels don't connect them yet."""
    links = []
    waiting = np.ones(len(labels), bool)
    enough = percent / 100 - _MARGIN
    while waiting.any():
        first = int(np.argmax(waiting))
        waiting[first], reached = False, [first]
        while reached:  # each set is compared with those that no group has yet
            one = reached.pop()
            known = np.flatnonzero(waiting & (labels == labels[one]))
            waiting[known] = False
            reached += known.tolist()
            rest = np.flatnonzero(waiting)
            alike = 1 - np.bitwise_count(bits[rest] ^ bits[one]).sum(axis=1) * (2 / (BANDS * ROWS))
            near = [k for k in rest[alike >= enough].tolist() if _similar(sets[one], sets[k], percent)]
            waiting[near] = False
            reached += near
            links += [(one, k) for k in near]
    return links


def _compared(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of ``meetings`` (key, one, other, node, label) that meet in equal keys and blocks."""

    def compare(table: pa.Table) -> pa.Table:
        nodes, at = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(at)
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(len(at), -1)
        shingles = [unpacked(value) for value in table.column("shingles").to_pylist()]
        links = linked(table.column("label").to_numpy(), bits, shingles, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([nodes[a], nodes[b]], ["a", "b"])

    return meetings.join(sets, "node").groupBy("key", "one", "other").applyInArrow(compare, "a long, b long")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the smallest node that ``node`` is linked to as its ``label``."""
    roots = connected(links).withColumnRenamed("root", "label")
    return rows.drop("label").join(roots, "node", "left").withColumn("label", F.coalesce("label", "node"))


def near_links(docs: DataFrame, classes: DataFrame, words: int, percent: int, most_shingles: int = MOST_SHINGLES) -> DataFrame:
    """Links (a, b) that connect all similar sets among ``classes`` (node, id, same, n_shingles, bands).

    The texts of a band value that many have are dealt out to blocks, each with one text that all blocks
    have. Those that are not connected to it by then are compared with all others, block by block.
    """
    postings = classes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = postings.groupBy("key").agg(F.count("node").alias("n")).where("n > 1").select("key")
    postings = postings.join(shared, "key").checkpoint()
    wanted = postings.select("node").distinct().join(classes.select("node", "id", "same"), "node")
    sets = _full_sets(docs, wanted, words).checkpoint()
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    for first, last in _TURNS:
        meetings = _labelled(postings.where(F.col("band").between(first, last - 1)), links)
        apart = (
            meetings.groupBy("key")
            .agg(
                F.min("label").alias("low"),
                F.max("label").alias("high"),
                F.min("node").alias("centre"),
                F.count("node").alias("n"),
                F.bit_xor(F.xxhash64("node")).alias("members"),
                F.sum("n_shingles").alias("size"),
            )
            .where("low <> high")
            .dropDuplicates(["members", "n"])  # the same texts often meet in several bands
            .select("key", "centre", F.ceil(F.col("size") / most_shingles).cast("int").alias("blocks"))
        )
        met = meetings.join(apart, "key").checkpoint()
        block = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
        everywhere = lambda n: F.sequence(F.lit(0), n - 1)
        in_blocks = F.when(F.col("node") == F.col("centre"), everywhere(F.col("blocks"))).otherwise(F.array(block(F.col("blocks"))))
        dealt = met.select("key", F.explode(in_blocks).alias("one"), F.lit(0).alias("other"), "node", "label")
        links = links.unionByName(_compared(dealt, sets, percent)).checkpoint()

        if met.where("blocks > 1").isEmpty():
            continue
        split = _labelled(met.where("blocks > 1"), links)
        centres = split.where("node = centre").select("key", F.col("label").alias("main"))
        split = split.join(centres, "key").withColumn("outside", F.col("label") != F.col("main")).checkpoint()
        outside = split.where("outside").groupBy("key").agg(F.ceil(F.sum("n_shingles") / most_shingles).cast("int").alias("rest"))
        crossed = split.join(outside, "key")
        pairs = [
            crossed.select("key", block(F.col("blocks")).alias("one"), F.explode(everywhere(F.col("rest"))).alias("other"), "node", "label"),
            crossed.where("outside").select("key", F.explode(everywhere(F.col("blocks"))).alias("one"), block(F.col("rest")).alias("other"), "node", "label"),
        ]
        links = links.unionByName(_compared(pairs[0].unionByName(pairs[1]), sets, percent)).checkpoint()
    return links


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
    most_shingles: int = MOST_SHINGLES,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked if they share at least ``percent`` of all distinct shingles that either has.
    ``component_id`` is the smallest id that can be reached over links, and ``kept`` marks the rows that have
    it. Null texts and texts without words have no shingles and are linked with nothing. A null id
    never names a component unless all its ids are null; such rows are not kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = _signed(docs, words).checkpoint()
    classes = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")
    )
    classes = classes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    labelled = _labelled(classes.select("node", "id", "same"), near_links(docs, classes, words, percent, most_shingles))
    names = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    named = labelled.join(names, "label").select("same", "component_id")
    component = F.when(F.col("same").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "same", "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )
