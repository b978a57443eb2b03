"""Running a streaming query over what has arrived, and the state store it should use."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disk, changelog in the checkpoint) unless a
    provider is already chosen, so that state larger than executor memory does not fail."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process every file that has arrived, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``: a later run with the same folder starts after the
    last committed batch and re-runs an uncommitted one.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError(f"streaming query did not catch up within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
