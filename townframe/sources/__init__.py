"""Readers and writers: landed Parquet, text lines, CSV, JDBC, GeoJSON, publishing."""

from townframe.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
