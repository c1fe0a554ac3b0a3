"""Places of the items of a linked list, found without following it from end to end.

Each round flips a coin for every item. An item with heads takes over its successor if that has
tails, so about a quarter of the items leave the list. What remains after enough rounds is
ranked at once; the items that left are then placed behind those that took them over, the last
to leave first. All rounds together handle a few times as many rows as the list has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root

#: Items that one task ranks; it holds a few numbers for each.
MOST_AT_ONCE = 1 << 17


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, place) of short lists of (item, next, steps), each from its own first item."""
    after = {}
    for batch in batches:
        items, following, steps = (batch.column(c).to_pylist() for c in ("item", "next", "steps"))
        after.update(zip(items, zip(following, steps, strict=True), strict=True))
    places = {}
    for item in after.keys() - {following for following, _ in after.values()}:
        place = 0
        while item is not None:
            places[item] = place
            item, step = after[item]
            place += step
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.fromiter(places.keys(), np.int64, len(places))), pa.array(np.fromiter(places.values(), np.int64, len(places)))],
        ["item", "place"],
    )


def ranked(links: DataFrame, most: int = MOST_AT_ONCE) -> DataFrame:
    """(item, place) for ``links`` (item, next): how many items stand before each in its list.

    Items are distinct 64-bit integers, and each is the ``next`` of at most one other; the last
    item's ``next`` is null. Every round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    rows = links.select("item", "next", F.lit(1).cast("long").alias("steps")).checkpoint()
    left: list[DataFrame] = []
    while rows.count() > most:
        heads = F.xxhash64("item", F.lit(len(left))).bitwiseAND(F.lit(1)) == 1
        tails = rows.where(~heads).toDF("taken", "after", "further")
        met = rows.where(heads).join(tails, F.col("next") == F.col("taken"), "full").checkpoint()
        left.append(met.where("item is not null and taken is not null").select("taken", "item", "steps"))
        rows = met.select(
            F.coalesce("item", "taken").alias("item"),
            F.when(F.col("taken").isNull(), F.col("next")).otherwise(F.col("after")).alias("next"),
            (F.coalesce("steps", F.lit(0)) + F.coalesce("further", F.lit(0))).alias("steps"),
        )
    places = rows.coalesce(1).mapInArrow(_places, "item long, place long").checkpoint()
    for taken in reversed(left):
        placed = taken.join(places, "item").select(F.col("taken").alias("item"), (F.col("place") + F.col("steps")).alias("place"))
        places = places.unionByName(placed).checkpoint()
    return places
