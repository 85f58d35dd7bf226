"""Readers, writers and the folder of stored tables."""

from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import (
    bind_by_name,
    column_types,
    csv_export,
    csv_scan,
    csv_text,
    read_table,
    relative_path,
    row_count_frame,
    text_scan,
    with_types,
)

__all__ = [
    "TableStore",
    "bind_by_name",
    "column_types",
    "csv_export",
    "csv_scan",
    "csv_text",
    "read_table",
    "relative_path",
    "row_count_frame",
    "text_scan",
    "with_types",
]
