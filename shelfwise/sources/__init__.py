"""Reading and writing library tables."""

from shelfwise.sources.tables import load_table, load_tables, table_from_rows, table_path
from shelfwise.sources.catalog_csv import read_catalog_csv
from shelfwise.sources.sinks import append_tables, create_empty_tables, export_jdbc, write_table

__all__ = [
    "append_tables",
    "create_empty_tables",
    "export_jdbc",
    "load_table",
    "load_tables",
    "read_catalog_csv",
    "table_from_rows",
    "table_path",
    "write_table",
]
