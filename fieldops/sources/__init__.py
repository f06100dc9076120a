"""Source tables: declared schemas, checked reads, and written outputs."""

from fieldops.sources.schemas import SCHEMAS
from fieldops.sources.storage import (
    output_path, read_back, run_output_path, shared_dir, write_table)
from fieldops.sources.tables import SchemaMismatch, Tables, check_schema, read_table

__all__ = [
    "SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "output_path", "read_back",
    "read_table", "run_output_path", "shared_dir", "write_table",
]
