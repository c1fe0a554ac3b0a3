"""Joins of growing fact tables to small registers.

Spark itself broadcasts a register whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, so facts are not shuffled for it. A larger register is
joined by shuffle, where adaptive execution splits a hot key. No job runs while a join is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Equi-join keeping both keys, all matched pairs and every unmatched row of either side.

    It is ``left`` left-joined to ``right``, plus the right rows whose key no left row uses
    (found from the distinct left keys, combined map-side). Both halves may broadcast a small
    right side or split a hot key, which a shuffled full outer join can't. Column names of the
    two sides must not overlap.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"both sides carry columns {sorted(overlap)}")
    matched = left.join(right, left[left_key] == right[right_key], "left")
    used = left.select(F.col(left_key).alias("__used_key")).where(F.col("__used_key").isNotNull()).distinct()
    unused = right.join(used, right[right_key] == used["__used_key"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    return matched.unionByName(unused.select(*padding, *right.columns))


def enrich_with_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Adds register columns to each fact row whose key matches the register exactly.

    The register is projected to its key and the wanted columns before the join, so no
    name collides. ``how`` is 'inner' (drop unmatched facts) or 'left' (keep them with NULL
    register columns).
    """
    key_alias = "__lookup_key"
    slim = dim.select(F.col(dim_key).alias(key_alias), *cols)
    return facts.join(slim, facts[fact_key] == slim[key_alias], how).drop(key_alias)
