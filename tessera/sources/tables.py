"""Typed reads of the model's tables.

Each table is one Parquet file or folder named ``<table>.parquet`` under a root.  The schema
comes from the model rather than from file footers, so a scan over many files needs no
schema merge, and Catalyst can still push filters and prune columns into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; model tables get their declared schema, others the file's own."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name].schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def load_typed(raw: DataFrame, types: Mapping[str, T.DataType], patterns: Mapping[type, str] | None = None) -> DataFrame:
    """Read text fields as their types: the columns of ``types``, ``bad_fields`` and ``original``.

    ``raw`` holds the columns as text, as they arrive from an export or a form; text and nested
    columns pass through.  A value that does not read as its type becomes NULL and is named in
    ``bad_fields``, in column order; NULL is not bad.  ``patterns`` may name a regular expression per
    type that the text must match once spaces around it are removed; without one, whatever Spark's
    cast accepts is read.  ``original`` has the row as it came.  Casting runs in the JVM with
    ``try_cast``, so it stays inside whole-stage code generation.
    """
    patterns = patterns or {}
    columns, bad = [], []
    for name, kind in types.items():
        if isinstance(kind, (T.StringType, T.ArrayType, T.StructType, T.MapType)):
            columns.append(F.col(name))
            continue
        text = F.trim(F.col(name)) if type(kind) in patterns else F.col(name)
        value = F.when(text.rlike(patterns[type(kind)]), text.try_cast(kind)) if type(kind) in patterns else text.try_cast(kind)
        columns.append(value.alias(name))
        bad.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)))
    return raw.select(*columns, F.array_compact(F.array(*bad)).alias("bad_fields"), F.struct(*raw.columns).alias("original"))
