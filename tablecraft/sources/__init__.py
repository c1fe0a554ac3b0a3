"""Sources and sinks: Parquet tables, delimited text and catalog tables."""
from tablecraft.sources.tables import append_table, publish_parts, publish_table, read_table, scan_table

__all__ = [
    "append_table",
    "publish_parts",
    "publish_table",
    "read_table",
    "scan_table",
]
