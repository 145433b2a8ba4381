"""Readers and writers for the retail inputs and outputs."""

from tillsight.sources.tables import SCHEMAS, RetailTables, read_table, read_tables

__all__ = ["SCHEMAS", "RetailTables", "read_table", "read_tables"]
