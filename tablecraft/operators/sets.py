"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stacks frames matching columns by name, keeping duplicates, in the first frame's order.

    Every frame must carry exactly the same column names, in upper or lower case; a missing or
    extra column is an error rather than a column of NULLs.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one frame")
    expected = {c.lower() for c in dfs[0].columns}
    for i, df in enumerate(dfs[1:], start=1):
        found = {c.lower() for c in df.columns}
        if found != expected:
            missing, extra = sorted(expected - found), sorted(found - expected)
            raise ValueError(f"frame {i} does not match: missing {missing}, extra {extra}")
    return reduce(lambda a, b: a.unionByName(b), dfs)
