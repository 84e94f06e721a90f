"""Typed reads of stored tables, the landed feed and topic messages; table publishing."""
from pedalgrid.sources.tables import read_table, table_scan
from pedalgrid.sources.workdir import checkpoint_root, new_run_dir

__all__ = [
     "checkpoint_root",
    "new_run_dir", "read_table", "table_scan",
]
