"""A model table read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.model import TABLES
from tessera.session import is_directory
from tessera.sources import table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with the model's schema.

    A table stored as a folder streams every file that lands in it.  A table stored as one
    file is streamed from its parent folder through a file-name filter, since a file stream
    must watch a folder.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
