"""Structured Streaming building blocks: table streams, idempotent per-batch folders, runs to completion."""

from tessera.streaming.batches import BatchFolders
from tessera.streaming.sources import table_stream
from tessera.streaming.runs import run_until_caught_up, use_rocksdb_state

__all__ = ["BatchFolders", "table_stream", "run_until_caught_up", "use_rocksdb_state"]
