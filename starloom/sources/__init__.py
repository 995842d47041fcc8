"""Sources and sinks: declared schemas, Parquet and JDBC readers, warehouse writers."""

from starloom.sources.schemas import (
    AUDIT_SCHEMA,
    SOURCE_ID_COLUMN,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    WAREHOUSE_SCHEMAS,
)
from starloom.sources.tables import read_source, read_sources, snapshot, source_path
from starloom.sources.warehouse import ColumnMismatch, Warehouse, check_columns

__all__ = [
    "AUDIT_SCHEMA",
    "ColumnMismatch",
    "SOURCE_ID_COLUMN",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "WAREHOUSE_SCHEMAS",
    "Warehouse",
    "check_columns",
    "read_source",
    "read_sources",
    "snapshot",
    "source_path",
]
