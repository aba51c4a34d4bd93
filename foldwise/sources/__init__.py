"""Readers for the raw labelled tables: declared schemas, schema checks, NaN to NULL."""

from foldwise.sources.tables import (
    SchemaMismatch,
    check_schema,
    read_csv,
    read_declared,
    table_path,
)

__all__ = ["SchemaMismatch", "check_schema", "read_csv", "read_declared", "table_path"]
