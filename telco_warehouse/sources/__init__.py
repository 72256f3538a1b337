"""Connectors: source readers and file sinks."""

from .tables import (
    CSV_OPTIONS,
    SourceSet,
    cast_to_schema,
    key_bounds,
    read_csv_folder,
    read_database_tables,
    read_feed_folders,
    read_jdbc_table,
    read_parquet_table,
)

__all__ = [
    "CSV_OPTIONS",
    "SourceSet",
    "cast_to_schema",
    "key_bounds",
    "read_csv_folder",
    "read_database_tables",
    "read_feed_folders",
    "read_jdbc_table",
    "read_parquet_table",
]
