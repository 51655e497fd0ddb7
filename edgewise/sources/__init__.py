"""Source schemas, readers and versioned storage."""

from edgewise.sources.schemas import TABLE_SCHEMAS
from edgewise.sources.store import TableStore, checkpoint_dir, store_root
from edgewise.sources.tables import read_csv, read_table

__all__ = ["TABLE_SCHEMAS", "TableStore", "checkpoint_dir", "read_csv", "read_table", "store_root"]
