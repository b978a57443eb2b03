"""Per-key running totals that stay balanced when one key holds a large share of the rows.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one task.  Instead
the rows are range partitioned on (key, order), which splits a hot key over consecutive
partitions, and each partition computes its local running values.  A key can continue from
earlier partitions only where it is the first key of a partition, so the carried offsets
form a table of at most two rows per partition; that bound is what makes the broadcast of
the offsets safe.  The locally numbered rows are checkpointed once so that every later
reference sees the same partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_dir

_OPS = ("sum", "max")


def prefix_by_key(df: DataFrame, key: str, order: Sequence[str], value: str, how: str = "sum", out: str = "before") -> DataFrame:
    """Add ``out``: the ``how`` (sum or max) of integer ``value`` over earlier rows of the same key.

    Earlier means smaller in ``order`` (which must be a total order within a key); the first
    row of a key gets NULL.  NULL values are skipped.  Arithmetic is exact 64-bit.
    """
    if how not in _OPS:
        raise ValueError(f"how must be one of {_OPS}")
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order)
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    schema = T.StructType(ranged.schema.fields + [T.StructField("_part", T.IntegerType()), T.StructField("_local", T.LongType())])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry_key, carry = object(), None
        for batch in batches:
            before = []
            for k, v in zip(batch[key].to_pylist(), batch[value].to_pylist()):
                if k != carry_key:
                    carry_key, carry = k, None
                before.append(carry)
                if v is not None:
                    carry = v if carry is None else (carry + v if how == "sum" else max(carry, v))
            added = [pa.array([part] * len(batch), pa.int32()), pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    numbered = ranged.mapInArrow(local, schema).checkpoint(eager=True)
    agg = F.sum if how == "sum" else F.max
    totals = numbered.groupBy("_part", key).agg(agg(value).alias("_total"))
    spanning = totals.groupBy(key).agg(F.count(F.lit(1)).alias("_parts")).filter(F.col("_parts") > 1).select(key)
    carried = totals.join(spanning, key, "left_semi")
    w = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = carried.select("_part", key, agg("_total").over(w).alias("_offset")).filter(F.col("_offset").isNotNull())
    joined = numbered.join(F.broadcast(offsets), ["_part", key], "left")
    local_v = F.col("_local")
    offset_v = F.col("_offset").cast("bigint")
    if how == "sum":
        combined = F.when(F.col("_offset").isNull(), local_v).otherwise(offset_v + F.coalesce(local_v, F.lit(0)))
    else:
        combined = F.when(F.col("_offset").isNull(), local_v).otherwise(F.greatest(offset_v, local_v))
    return joined.select(*df.columns, combined.alias(out))
