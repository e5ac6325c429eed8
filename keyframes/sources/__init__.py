"""Readers: Parquet tables and delimited text lines."""

from keyframes.sources.tables import MOVIE_TABLES, read_table, register_views, scan_table, table_path

__all__ = ["MOVIE_TABLES", "read_table", "register_views", "scan_table", "table_path"]
