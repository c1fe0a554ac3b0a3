"""Similarity join of short texts: all pairs within two edits, through an index of their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
_PARTS = MOST_EDITS + 1


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of a part of a text that is cut into three."""
    start = F.floor(length * number / _PARTS)
    return start.cast("int"), (F.floor(length * (number + 1) / _PARTS) - start).cast("int")


def within_two_edits(left: DataFrame, right: DataFrame, column: str, when: Column | None = None) -> DataFrame:
    """All pairs of ``left`` and ``right`` whose ``column`` differs by one or two edits, with ``distance``.

    An edit inserts, deletes or replaces a character. Two edits leave one of three parts of a text as
    it was, and move it by two places at most. So the parts of the right texts are an index, and
    each left text looks up what it has near those places. ``when`` is a condition on the columns of
    a pair that is tested before the edits are counted. Column names of the two sides must differ,
    except for ``column``, which comes back as ``left_text`` and ``right_text``.
    """
    left, right = (side.withColumnRenamed(column, name) for side, name in ((left, "left_text"), (right, "right_text")))
    numbers = F.sequence(F.lit(0), F.lit(_PARTS - 1))

    def index_entry(number: Column) -> Column:
        start, size = _part(F.length("right_text"), number)
        return F.struct(F.length("right_text").alias("whole"), number.alias("number"), F.substring("right_text", start + 1, size).alias("part"))

    def looked_up(whole: Column, number: Column, shift: Column) -> Column:
        start, size = _part(whole, number)
        at = start + shift
        fits = (at >= 0) & (at + size <= F.length("left_text"))
        return F.when(fits, F.struct(whole.alias("whole"), number.alias("number"), F.substring("left_text", at + 1, size).alias("part")))

    moves = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    lengths = F.sequence(F.greatest(F.length("left_text") - MOST_EDITS, F.lit(0)), F.length("left_text") + MOST_EDITS)
    questions = F.flatten(
        F.transform(lengths, lambda n: F.flatten(F.transform(numbers, lambda k: F.transform(moves, lambda m: looked_up(n, k, m)))))
    )
    index = right.withColumn("entry", F.explode(F.transform(numbers, index_entry)))
    asked = left.withColumn("entry", F.explode(F.array_distinct(F.array_compact(questions))))
    met = asked.join(index, "entry").drop("entry")
    met = met.where(F.col("left_text") != F.col("right_text"))
    if when is not None:
        met = met.where(when)
    return met.distinct().withColumn("distance", F.levenshtein("left_text", "right_text")).where(F.col("distance") <= MOST_EDITS)
