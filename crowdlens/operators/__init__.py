"""Reusable, table-agnostic operators that take and return DataFrames."""
