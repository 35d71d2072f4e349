"""Readers for every input the warehouse loads.

Each reader returns a lazy DataFrame with declared column types; nothing is
collected to the driver. Paths are always arguments.
"""

from starmart.sources.erp import ErpExtract, read_erp, read_table, conform
from starmart.sources.rates import (
    read_rate_lines, read_rate_csv, normalize_headers, resolve_rate_columns,
)
from starmart.sources.months import read_month_table, read_month_files
from starmart.sources.workbooks import read_rate_workbooks

__all__ = [
    "ErpExtract", "read_erp", "read_table", "conform", "read_rate_lines", "read_rate_csv",
    "normalize_headers", "resolve_rate_columns", "read_month_table", "read_month_files",
    "read_rate_workbooks",
]
