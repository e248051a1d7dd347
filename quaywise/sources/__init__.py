"""Reading the terminal's tables: by catalog name, by SQL and from Parquet folders."""

from quaywise.sources.tables import (
    MEASUREMENT_SCHEMA,
    SchemaMismatchError,
    query,
    read_declared,
    read_table,
    register_tables,
    scan,
    table_path,
)

__all__ = [
    "MEASUREMENT_SCHEMA",
    "SchemaMismatchError",
    "query",
    "read_declared",
    "read_table",
    "register_tables",
    "scan",
    "table_path",
]
