"""Declared schemas and readers."""

from panelkit.sources.csv import NA_TOKENS, scan_csv, scan_csv_inferred, write_csv
from panelkit.sources.loaders import (
    empty_table,
    load_code_labels,
    load_economy_dim,
    load_or_empty,
    unique_key,
)
from panelkit.sources.tables import read_table, stream_table, table_path

__all__ = [
    "NA_TOKENS",
    "empty_table",
    "load_code_labels",
    "load_economy_dim",
    "load_or_empty",
    "read_table",
    "scan_csv",
    "scan_csv_inferred",
    "stream_table",
    "table_path",
    "unique_key",
    "write_csv",
]
