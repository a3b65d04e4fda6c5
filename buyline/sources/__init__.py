"""Sources and sinks: declared schemas, readers, type coercion and writers."""

from buyline.sources.conform import conform_types
from buyline.sources.readers import (
    load_dataset,
    read_jdbc,
    read_table,
    scan_csv,
    scan_parquet,
    table_path,
)
from buyline.sources.releases import Release, output_path, read_output
from buyline.sources.schemas import (
    ALLOWED_VALUES,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    TABLE_NAMES,
    VALUE_RANGES,
)
from buyline.sources.writers import save_dataset, write_table

__all__ = [
    "ALLOWED_VALUES",
    "PRIMARY_KEYS",
    "REQUIRED_COLUMNS",
    "Release",
    "SCHEMAS",
    "TABLE_NAMES",
    "VALUE_RANGES",
    "conform_types",
    "output_path",
    "read_jdbc",
    "read_output",
    "read_table",
    "scan_csv",
    "table_path",
    "write_table",
]
