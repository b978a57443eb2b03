"""Splitting documents into shards below a byte limit by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

STEP = 12
LAST = 60


def _cell(depth: int) -> Column:
    """The first ``depth`` bits of ``route`` as a number."""
    return F.shiftrightunsigned("route", 64 - depth)


def _split(cells: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """(cell, shard, shard_bytes) of the cells, prefixes of ``depth`` bits, that lie in a bucket within ``limit``.

    The bytes of every prefix from ``known`` to ``depth`` bits are summed, and a cell goes to the
    shortest one that fits: a bucket is split on its next bit only if it is too large.
    """
    prefixes = cells.withColumn("bits", F.explode(F.sequence(F.lit(known), F.lit(depth))))
    prefixes = prefixes.withColumn("bucket", F.expr(f"shiftright(cell, {depth} - bits)"))
    buckets = prefixes.groupBy("bits", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
    fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("bits") == LAST))
    shards = prefixes.join(fitting.drop("n"), ["bits", "bucket"]).groupBy("cell").agg(F.min(F.struct("bits", "bucket", "shard_bytes")).alias("s"))
    return shards.select("cell", F.expr("right(lpad(bin(s.bucket), 64, '0'), s.bits)").alias("shard"), "s.shard_bytes")


def assign_shards(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """Add ``shard`` and ``shard_bytes`` to each row of ``docs`` (doc_id, text).

    A shard is named by the leading hash bits that its documents share (no bits if all fit into
    one); the UTF-8 bytes of its texts add up to ``shard_bytes``, at most ``limit`` unless one text
    alone exceeds it.  The first half of the hash comes from doc_id, so a document stays in its
    shard or in one split from it as the corpus grows; the second half tells rows with one doc_id
    (NULL included) apart, so a repeated id splits like any other bucket.  NULL texts have no
    bytes.  Columns named like the added ones are replaced.

    The directory is built ``STEP`` bits at a time from byte sums, each time for the buckets that
    are still too large; the documents themselves are read once more and not shuffled while the
    directory is small.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "shard_bytes")]
    row = F.shiftrightunsigned(F.xxhash64("text", F.monotonically_increasing_id()), 32)
    routed = docs.select(F.struct(*columns).alias("doc"), F.expr("xxhash64(doc_id) & (-1L << 32)").bitwiseOR(row).alias("route"))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    rest = routed.select("route", size.alias("n_bytes"))
    shard, total = F.lit(None).cast("string"), F.lit(None).cast("long")
    for depth in range(STEP, LAST + 1, STEP):
        cells = rest.groupBy(_cell(depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        found = stored(_split(stored(cells, "cells"), depth - STEP, depth, limit), "directory")
        names = {"cell": f"cell{depth}", "shard": f"shard{depth}", "shard_bytes": f"bytes{depth}"}
        routed = routed.withColumn(f"cell{depth}", _cell(depth)).join(found.withColumnsRenamed(names), f"cell{depth}", "left")
        shard, total = F.coalesce(shard, F.col(f"shard{depth}")), F.coalesce(total, F.col(f"bytes{depth}"))
        rest = stored(rest.withColumn("cell", _cell(depth)).join(found.select("cell"), "cell", "left_anti").drop("cell"), "open")
        if rest.isEmpty():
            break
    return routed.select("doc.*", shard.alias("shard"), total.alias("shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as one Parquet file below ``path``, in a folder of its name."""
    named = sharded.withColumn("shard", F.concat(F.lit("bits-"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
