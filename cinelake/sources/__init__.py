"""Source tables of the film model: declared columns, readers and checks."""

from cinelake.sources.dumps import read_catalogue_dump, read_dump, read_site_csv
from cinelake.sources.schema import require_source_columns, source_schema_check
from cinelake.sources.tables import (
    CATALOGUE_TABLES,
    REQUIRED_COLUMNS,
    SITE_TABLES,
    SOURCE_COLUMNS,
    MissingColumnsError,
    Sources,
    conform,
    read_parquet_table,
)

__all__ = [
    "CATALOGUE_TABLES",
    "REQUIRED_COLUMNS",
    "SITE_TABLES",
    "SOURCE_COLUMNS",
    "MissingColumnsError",
    "Sources",
    "conform",
    "read_catalogue_dump",
    "read_dump",
    "read_parquet_table",
    "read_site_csv",
    "require_source_columns",
    "source_schema_check",
]
