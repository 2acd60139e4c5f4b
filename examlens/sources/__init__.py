"""Readers for the stored tables and the uploaded result files."""

from examlens.sources.sheets import scan_csv_sheets, scan_sheets, scan_xlsx_sheets
from examlens.sources.tables import read_table

__all__ = ["read_table", "scan_csv_sheets", "scan_sheets", "scan_xlsx_sheets"]
