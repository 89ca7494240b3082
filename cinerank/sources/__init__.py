"""Readers and cleaners for the raw tables, plus typed parsers for legacy files."""

from cinerank.sources.tables import (
    catalog,
    read_table,
    valid_ratings,
)

__all__ = ["catalog", "read_table", "valid_ratings"]
