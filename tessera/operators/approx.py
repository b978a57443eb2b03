"""Approximate aggregates for sizing skew: sketches instead of exact distinct counts.

Sketches merge associatively, so each partition builds its own and only the compact sketch
bytes are shuffled, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL with 2^14 buckets: relative standard error about 0.8%, so a 5% bound is six sigmas.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, group: str, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` from a HyperLogLog sketch."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias(out))


def approx_quantiles(df: DataFrame, col: str, qs, accuracy: int = 1000) -> DataFrame:
    """Values of ``col`` at quantiles ``qs``; the rank error is at most n / accuracy.

    ``percentile_approx`` returns values that occur in the data.
    """
    arr = F.percentile_approx(col, list(qs), accuracy)
    return df.agg(arr.alias("v")).select(
        F.posexplode("v").alias("i", "size")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("size").cast("bigint").alias("size"))


def heavy_hitters(df: DataFrame, key: str, share: float, out: str = "rows_estimate") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts per key are combined map-side, so each partition ships one row per key it saw;
    the total row count is a scalar subquery, not a join.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.filter(F.col(out) >= F.lit(share) * total)
