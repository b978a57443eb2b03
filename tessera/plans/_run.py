"""A job run: its own output folder, snapshot writes and the result read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir
from tessera.sources import read_tables, write_quarantine, write_snapshot


class Run:
    """Writes of one job run go under a fresh folder; nothing existing is overwritten."""

    def __init__(self, spark: SparkSession, job: str, out: str | None = None):
        self.spark = spark
        self.dir = out or new_run_dir(spark, job)

    def snapshot(self, name: str, df: DataFrame) -> str:
        path = f"{self.dir}/snapshot/{name}"
        write_snapshot(df, path)
        return path

    def quarantine(self, name: str, df: DataFrame) -> str:
        path = f"{self.dir}/quarantine/{name}"
        write_quarantine(df, path)
        return path

    def result(self, df: DataFrame, name: str = "result", fresh: bool = False) -> DataFrame:
        """Write and read back the job's result; ``fresh`` gives every call its own folder."""
        path = f"{self.dir}/{name}" + (f"-{uuid.uuid4().hex[:12]}" if fresh else "")
        write_snapshot(df, path)
        return self.spark.read.parquet(path)


def tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)
