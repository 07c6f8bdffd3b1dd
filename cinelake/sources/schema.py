"""Read-time validation that every source carries the columns the model needs.

The check looks only at schemas (file footers or CSV headers), so it runs
before any row is read and a build can stop early with a clear message.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.tables import REQUIRED_COLUMNS, MissingColumnsError, Sources


def _present_columns(sources: Sources, table: str) -> set[str]:
    try:
        return set(sources.stored_columns(table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def source_schema_check(spark: SparkSession, sources: Sources) -> DataFrame:
    """One row per required (table_name, column_name) with ``present``.

    Extra columns and any column order are accepted; the optional crew
    table is not listed.
    """
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        present = _present_columns(sources, table)
        rows.extend((table, c, c in present) for c in columns)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def require_source_columns(sources: Sources) -> None:
    """Raise :class:`MissingColumnsError` naming every missing required column."""
    missing = []
    for table, columns in REQUIRED_COLUMNS.items():
        present = _present_columns(sources, table)
        missing.extend(f"{table}.{c}" for c in columns if c not in present)
    if missing:
        raise MissingColumnsError("sources lack required columns: " + ", ".join(missing))
