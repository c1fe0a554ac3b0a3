"""How much a set of conversations shares: the tree of their common beginnings.

Each distinct beginning is a node. A walk around the tree enters and leaves every node once;
these two steps are arcs, and each arc knows the next one from the node's parent, siblings and
children alone. Ranking this list gives every arc its place, and running totals at the places
turn into totals of whole subtrees, however deep or wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.list_ranking import MOST_AT_ONCE, ranked
from tablecraft.session import checkpoint_root

_SPAN = 1 << 16
_WORD = r"[^\x20\x09-\x0D]+"


def prefixes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """(conv_id, depth, key, parent_key, words, last): each conversation's beginnings, the empty one first.

    ``turns`` has a row for each turn. Turns are in the order of ``turn``, null first, and by a digest
    of role and text where that is equal; null role or text counts as empty. ``conversations``
    may add ids without turns. Equal beginnings have equal keys of 128 bits. ``words`` counts the
    words of the last text, and ``last`` marks the whole conversation. A null id is an id of its own.
    """
    said = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("one"),
        F.xxhash64(*reversed(said), F.lit(1)).alias("other"),
        F.size(F.regexp_extract_all(said[1], F.lit(_WORD), F.lit(0))).cast("long").alias("words"),
        F.lit(False).alias("top"),
    )
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_id).alias("conv_id")))
    tops = ids.distinct().withColumn("top", F.lit(True)).withColumn("words", F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("top"), F.asc_nulls_first("turn"), "one", "other")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.unionByName(tops, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
    # A beginning is the set of its turns with their places, so the digests may be combined in any order.
    at_place = lambda c: F.when(F.col("top"), F.lit(0).cast("long")).otherwise(F.xxhash64(F.col("depth"), F.col(c)))
    key = F.struct(F.bit_xor(at_place("one")).over(so_far).alias("one"), F.bit_xor(at_place("other")).over(so_far).alias("other"))
    return placed.withColumn("key", key).select(
        "conv_id",
        "depth",
        "key",
        F.lag("key").over(order).alias("parent_key"),
        "words",
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _with_neighbours(nodes: DataFrame) -> DataFrame:
    """``nodes`` (no, parent, ...) with ``n_children``, the first ``child`` and the next ``sibling``.

    The children of a parent are dealt out to groups and the groups chained, so that a parent
    with a large share of all nodes is not sorted in one place.
    """
    n_groups = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.withColumn("group", F.pmod(F.xxhash64("no"), F.lit(n_groups)))
    groups = dealt.where("parent is not null").groupBy("parent", "group").agg(F.min("no").alias("first"), F.count("no").alias("n"))
    next_first = F.lead("first").over(Window.partitionBy("parent").orderBy("group"))
    chained = groups.select("parent", "group", next_first.alias("next_first"))
    parents = groups.groupBy(F.col("parent").alias("no")).agg(F.sum("n").alias("n_children"), F.min_by("first", "group").alias("child"))
    within = F.lead("no").over(Window.partitionBy("parent", "group").orderBy("no"))
    joined = dealt.withColumn("within", within).join(chained, ["parent", "group"], "left").join(parents, "no", "left")
    return joined.withColumn("sibling", F.coalesce("within", "next_first")).drop("group", "within", "next_first")


def _subtree_totals(placed: DataFrame, values: list[str]) -> DataFrame:
    """(no, *values): the values of the nodes (no, entered, place) summed over each subtree."""
    spans = placed.withColumn("span", F.floor(F.col("place") / _SPAN))
    here = Window.partitionBy("span").orderBy("place")
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = spans.groupBy("span").agg(*[F.sum(v).alias(v) for v in values])
    starts = sums.select("span", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values])
    running = spans.select("no", "entered", "span", *values, *[F.sum(v).over(here).alias(f"{v}_here") for v in values]).join(starts, "span")
    up_to = lambda v: F.col(f"{v}_before") + F.col(f"{v}_here")
    totals = [
        (F.max(F.when(~F.col("entered"), up_to(v))) - F.max(F.when(F.col("entered"), up_to(v) - F.col(v)))).alias(v)
        for v in values
    ]
    return running.groupBy("no").agg(*totals)


def trie(beginnings: DataFrame, most_at_once: int = MOST_AT_ONCE) -> DataFrame:
    """One row for each distinct beginning in ``beginnings``, as ``prefixes`` returns them.

    (key, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens): the smallest id
    of a conversation that begins so, and how many do; the nodes below it and the ends of its
    subtree; the words that need not be repeated if each beginning of the subtree is stored once.
    An empty table has no nodes.
    """
    checkpoint_root(beginnings.sparkSession)
    found = beginnings.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.max("parent_key").alias("parent_key"),
    )
    nodes = found.withColumn("no", F.monotonically_increasing_id()).checkpoint()
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("no").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = _with_neighbours(nodes.join(parents, "parent_key", "left")).checkpoint()
    enter, leave = F.col("no") * 2, F.col("no") * 2 + 1
    arcs = F.array(
        F.struct(enter.alias("item"), F.coalesce(F.col("child") * 2, leave).alias("next")),
        F.struct(leave.alias("item"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next")),
    )
    places = ranked(tree.select(F.explode(arcs).alias("arc")).select("arc.*"), most_at_once)
    placed = places.select(F.shiftright("item", 1).alias("no"), (F.col("item") % 2 == 0).alias("entered"), "place")
    on_entering = lambda value: F.when(F.col("entered"), value).otherwise(0).cast("long")
    weighted = placed.join(tree.select("no", "n_convs", "n_children", "words"), "no").select(
        "no",
        "entered",
        "place",
        on_entering(F.col("n_children").isNull().cast("long")).alias("n_leaves"),
        on_entering((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = _subtree_totals(weighted, ["n_leaves", "saved_tokens"])
    return tree.join(totals, "no").select(
        "key",
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )


def end_digests(beginnings: DataFrame) -> DataFrame:
    """(key, ends_sha256): a SHA-256 of the ids, ascending and comma-joined, of the conversations that end at a node.

    The ids pass through the digest one after the other, so any number of them can end at one node.
    """
    ends = beginnings.where("last").select(F.col("key.one").alias("one"), F.col("key.other").alias("other"), "conv_id")
    ordered = ends.repartition("one", "other").sortWithinPartitions("one", "other", "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for one, other, conv_id in zip(*(batch.column(c).to_pylist() for c in ("one", "other", "conv_id")), strict=True):
                if at == (one, other):
                    digest.update(b",")
                else:
                    done += [(*at, digest.hexdigest())] if at else []
                    at, digest = (one, other), hashlib.sha256()
                digest.update(str(conv_id).encode())
            yield _digest_rows(done)
        yield _digest_rows([(*at, digest.hexdigest())] if at else [])

    found = ordered.mapInArrow(digests, "one long, other long, ends_sha256 string")
    return found.select(F.struct("one", "other").alias("key"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    one, other, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(one, pa.int64()), pa.array(other, pa.int64()), pa.array(digest, pa.string())], ["one", "other", "ends_sha256"]
    )


def summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``trie`` with ``ends_sha256``, which tells which conversations end at each of them.

    Where none ends, it is the digest of no bytes.
    """
    checkpoint_root(turns.sparkSession)
    beginnings = prefixes(turns, conversations).checkpoint()
    nodes = trie(beginnings).join(end_digests(beginnings), "key", "left").drop("key")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
