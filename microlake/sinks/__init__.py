"""Sinks: Parquet replacement, catalog registration, versioned snapshot tables."""

from microlake.sinks.catalog import Lake, query_lake, register_table, warehouse_lake
from microlake.sinks.parquet import OverlapError, paths_overlap, write_parquet
from microlake.sinks.snapshots import SnapshotTable

__all__ = [
    "Lake",
    "OverlapError",
    "SnapshotTable",
    "paths_overlap",
    "query_lake",
    "register_table",
    "warehouse_lake",
    "write_parquet",
]
