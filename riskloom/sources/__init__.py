"""Readers and writers for loan tables, models and attribution tables."""

from riskloom.sources.tables import (
    LOAN_TABLES,
    load_table,
    read_table,
    write_table,
)

__all__ = ["LOAN_TABLES", "load_table", "read_table", "write_table"]
