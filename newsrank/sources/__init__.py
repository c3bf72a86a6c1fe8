"""Readers for the record table, segment files and source catalog, and the
sinks that write results."""

from newsrank.sources.tables import read_catalog, read_records, read_segments, table_path

__all__ = [
    "read_catalog",
    "read_records",
    "read_segments",
    "table_path",
]
