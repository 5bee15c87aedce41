"""Readers for stored tables and raw crash and people export files."""
from crashlake.sources.people_csv import parse_people_csv_text, scan_people_csv_files
from crashlake.sources.tables import read_staging, read_table, table_path

__all__ = [
    "parse_people_csv_text",
    "read_staging",
    "read_table",
    "scan_people_csv_files",
    "table_path",
]
