"""Key assignment and the two insert styles: insert-if-absent and append-returning-id.

New ids continue after the highest stored id, in a caller-given order, without gaps.  A
global ``row_number`` would run in one task, and ``monotonically_increasing_id`` depends on
partitioning; instead the batch is range partitioned on the order, each partition numbers
its rows, and the partitions' row counts (one small row per partition) give the offsets.
The partitioned rows are checkpointed, so numbers and offsets come from the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def assign_keys(batch: DataFrame, order: Sequence[str], key: str, after: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``after`` + rank of the row in ``order`` (1-based, no gaps).

    ``order`` must be a total order (end it with a unique column).  ``after`` is usually a
    scalar subquery over the stored ids, such as ``stored.agg(max(id)).scalar()``.
    """
    n = partitions or batch.sparkSession.sparkContext.defaultParallelism
    checkpoint_dir(batch.sparkSession)
    ordered = batch.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    base = after if isinstance(after, Column) else F.lit(after)
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.coalesce(base, F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def insert_if_absent(target: DataFrame, batch: DataFrame, natural_key: Sequence[str], seq: str) -> tuple[DataFrame, DataFrame]:
    """Insert batch rows whose natural key is not stored yet; within the batch the first copy wins.

    A row with a NULL part of the natural key never equals another row.  Returns
    (accepted batch rows, rejected batch rows).
    """
    cols = list(natural_key)
    complete = batch.dropna(subset=cols)
    first = complete.groupBy(*cols).agg(F.min(seq).alias("_first"))
    stored = target.dropna(subset=cols).select(*cols).distinct().withColumn("_stored", F.lit(True))
    judged = (
        batch.join(first, cols, "left")
        .join(stored, cols, "left")
        .withColumn(
            "_ok",
            F.when(F.col("_first").isNull(), F.lit(True)).otherwise((F.col(seq) == F.col("_first")) & F.col("_stored").isNull()),
        )
    )
    accepted = judged.filter("_ok").drop("_first", "_stored", "_ok")
    rejected = judged.filter(~F.col("_ok")).drop("_first", "_stored", "_ok")
    return accepted, rejected


def append_returning(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[str], new_key: str = "new_id") -> DataFrame:
    """Append every batch row under a fresh id after the largest stored id; returns the batch with ``new_key``."""
    top = stored.agg(F.max(key)).scalar()
    return assign_keys(batch, order, new_key, after=top)
