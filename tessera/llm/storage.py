"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of this run and return it read back.

    The read-back frame has no lineage beyond the files, and its known size lets Spark choose
    between broadcasting it and shuffling.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
