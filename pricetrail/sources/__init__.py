"""Readers for the ledger tables and the tills' raw CSV exports."""

from pricetrail.sources.tables import (
    LEDGER_COLUMNS,
    read_export_lines,
    read_ledger,
    read_stored_history,
    read_table,
)

__all__ = [
    "LEDGER_COLUMNS",
    "read_export_lines",
    "read_ledger",
    "read_stored_history",
    "read_table",
]
