"""Scans: input tables by name, raw export files, and their typed views."""

from channelmix.sources.exports import (
    period_from_filename,
    read_orders,
    read_ppc_workbooks,
    read_stockouts,
)
from channelmix.sources.tables import input_table_report, load_table

__all__ = [
    "input_table_report",
    "load_table",
    "period_from_filename",
    "read_orders",
    "read_ppc_workbooks",
    "read_stockouts",
]
