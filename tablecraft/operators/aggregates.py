"""Aggregations. All of them aggregate partially before the shuffle (map-side combine), so
a key holding a large share of the rows costs one partial row per input partition, not
one shuffled row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch size for approximate distinct counts: about 1.6% standard error, and
# exact for small sets, where the sketch still lists its items.
DISTINCT_SKETCH_LG_K = 12

# Accuracy for approximate quantiles; the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """Global row count; always one row."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_column(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Global sum as BIGINT; NULL when no non-NULL value exists."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias(name or col))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Row count per group; NULL is an ordinary key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Grouped sum as BIGINT, NULLs skipped; NULL for a group with no non-NULL value."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(name or col))


def avg_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Grouped arithmetic mean, not rounded; NULL for a group with no non-NULL value."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or col))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``, NULL included as a value."""
    return df.select(*cols).distinct()


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of times it occurs.

    Equal rows are gathered before they are counted. Counting first, in the parts that are read, would hold nearly
    every row of a part in memory, as most rows are distinct, and a part of a compressed file has many rows.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def approx_distinct_count(col: str, lg_k: int = DISTINCT_SKETCH_LG_K):
    """Aggregate expression: approximate number of distinct non-NULL values of ``col``.

    Uses a mergeable HyperLogLog sketch, so groups of any size combine partial sketches
    instead of shuffling their values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_quantile(col: str, q: float, accuracy: int = QUANTILE_ACCURACY):
    """Aggregate expression: a value of ``col`` whose rank is within n/accuracy of q*n."""
    return F.percentile_approx(F.col(col), q, accuracy)
