"""Table sources and sinks: strict Parquet reads and the versioned warehouse."""

from craftmart.sources.files import (SchemaMismatch, check_schema, read_source_customers,
                                     read_source_orders, read_table, table_path)
from craftmart.sources.warehouse import Warehouse

__all__ = ["SchemaMismatch", "Warehouse", "check_schema", "read_source_customers",
           "read_source_orders", "read_table", "table_path"]
