"""Snapshots and quarantines.

Parquet tables cannot be updated in place, so every write produces a new snapshot folder and
never overwrites a path that the plan reads.  A snapshot is written once, then read back,
which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Snapshot:
    """A written table: where it is and how to read it back."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> Snapshot:
    """Write ``df`` as Parquet at ``path``; by default refuse to replace anything."""
    df.write.mode(mode).parquet(path)
    return Snapshot(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> Snapshot:
    """Write rejected rows, each carrying the ``rule`` that rejected it, partitioned by rule."""
    rejected.write.mode(mode).partitionBy("rule").parquet(path)
    return Snapshot(path)
