"""Approximate aggregates used to size skew before planning large jobs.

Distinct counts come from mergeable HyperLogLog sketches, so each task ships one compact
sketch per group instead of its (group, value) pairs.  Quantiles are computed over exact
per-session sizes with a bounded rank error.  Heavy sessions are found from exact per-session
row counts, which a map-side partial aggregation makes as cheap as a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx as A
from tessera.plans._run import tables

# Quantiles of session size reported to size the skew.
SIZE_QUANTILES = (0.5, 0.9, 0.99, 0.999)

# A session is heavy when it holds at least this share of all admission rows.
HEAVY_SHARE = 0.0075


def approx_distinct_participants(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admitted participants per conference (relative standard error under 1%)."""
    t = tables(spark, root, "conference", "conf_session", "admission")
    sessions = t["conf_session"].select("session_id", "conference_id").join(t["conference"], "conference_id", "left_semi")
    pairs = t["admission"].select("session_id", "participant_id").join(sessions, "session_id")
    return A.approx_distinct(pairs, "conference_id", "participant_id", "participants_estimate")


def approx_session_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Session sizes (distinct participants) at the 50th, 90th, 99th and 99.9th percentiles."""
    a = tables(spark, root, "admission")["admission"]
    sizes = a.groupBy("session_id").agg(F.count_distinct("participant_id").alias("size"))
    return A.approx_quantiles(sizes, "size", SIZE_QUANTILES, accuracy=10_000)


def approx_heavy_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions holding at least 0.75% of all admission rows, with their row counts."""
    a = tables(spark, root, "admission")["admission"]
    return A.heavy_hitters(a, "session_id", HEAVY_SHARE).select("session_id", F.col("rows_estimate").cast("bigint"))
