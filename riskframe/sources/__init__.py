"""Typed reads and writes of the credit tables."""

from riskframe.sources.tables import (
    KEYS,
    NULL_TOKENS,
    SCHEMAS_DDL,
    TABLE_NAMES,
    nan_to_null,
    read_csv,
    read_declared,
    read_table,
    read_tables,
    read_written,
    schema_of,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "KEYS", "NULL_TOKENS", "SCHEMAS_DDL", "TABLE_NAMES", "nan_to_null", "read_csv", "read_declared",
    "read_table", "read_tables", "read_written", "schema_of", "table_path", "write_csv", "write_table",
]
