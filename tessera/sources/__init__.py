"""Reading the model's tables and writing snapshots and quarantines."""

from tessera.sources.tables import load_typed, read_table, read_tables, table_path
from tessera.sources.snapshots import Snapshot, write_snapshot, write_quarantine

__all__ = ["load_typed", "read_table", "read_tables", "table_path", "Snapshot", "write_snapshot", "write_quarantine"]
