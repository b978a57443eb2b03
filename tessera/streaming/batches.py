"""Per-micro-batch output folders that make a replayed batch a no-op.

Batch ``n`` writes under ``<root>/batch=<n>/attempt=<uuid>``; Spark marks a finished write
with ``_SUCCESS``.  A replay of batch ``n`` (after a restart, the engine re-runs the last
uncommitted batch) finds a finished attempt and writes nothing, so the output of each batch
id is produced exactly once and nothing is ever deleted.  Every batch is deterministic given
its input and the earlier batches' outputs, so any finished attempt is the answer.  A replay
still evaluates the batch (into Spark's ``noop`` sink) so streaming state advances.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_BATCH = re.compile(r"^batch=(\d+)$")


class BatchFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def done(self, batch_id: int) -> str | None:
        """The folder of a finished attempt of ``batch_id``, if any."""
        base = f"{self.root}/batch={batch_id}"
        for name in sorted(self._children(base)):
            if self._fs.exists(self._path(f"{base}/{name}/_SUCCESS")):
                return f"{base}/{name}"
        return None

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the output of ``batch_id`` unless a finished attempt exists.

        A replayed batch is still run to the end through the ``noop`` sink, which writes
        nothing, so that stateful operators commit their state for it.
        """
        found = self.done(batch_id)
        if found:
            df.write.format("noop").mode("overwrite").save()
            return found
        path = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def finished(self, before: int | None = None) -> list[tuple[int, str]]:
        """(batch id, folder) of every finished batch, in order; only ids below ``before`` if given."""
        ids = sorted(int(m.group(1)) for m in (_BATCH.match(n) for n in self._children(self.root)) if m)
        out = []
        for i in ids:
            if before is not None and i >= before:
                continue
            path = self.done(i)
            if path:
                out.append((i, path))
        return out

    def latest(self) -> str | None:
        found = self.finished()
        return found[-1][1] if found else None

    def read_all(self, schema: str, before: int | None = None, after: int = -1) -> DataFrame:
        """The union of finished batch outputs (above ``after``, below ``before``); empty with ``schema`` if none."""
        paths = [p for i, p in self.finished(before) if i > after]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return found.drop("batch", "attempt")
