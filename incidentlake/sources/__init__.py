"""Readers and sinks: Parquet tables, delimited text, JSON lines, keyed tables."""

from incidentlake.sources.tables import materialize, read_table

__all__ = [
    "materialize", "read_table",
    
]
