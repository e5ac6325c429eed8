"""Writers: catalog tables (plain or bucketed) and text exports."""

from keyframes.sinks.tables import export_folder, export_lines, save_table, table_folder

__all__ = ["export_folder", "export_lines", "save_table", "table_folder"]
