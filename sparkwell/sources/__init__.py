"""Readers and writers: declared table schemas, missing-source handling, CSV export with a
row index, and the workbook folder source."""

from sparkwell.sources.tables import SCHEMAS, read_or_empty, read_table, table_path

__all__ = ["SCHEMAS", "read_or_empty", "read_table", "table_path"]
