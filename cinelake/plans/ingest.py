"""Ingest the raw dump files once into Parquet source tables.

Gzipped dumps cannot be split, so each file is read by a single task and
every later job would pay that again. Ingestion reads each dump once by
header name, spreads its rows over tasks sized by data (or over ``partitions``) and writes
``<parquet_dir>/<table>.parquet``: splittable, columnar files whose scans
take pushed-down filters and read only the columns a job needs. Values
are kept exactly (catalogue text, ``\\N`` included); only site columns
are cast to their declared types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import CATALOGUE_TABLES, SITE_TABLES, Sources
from cinelake.sources.tables import OPTIONAL_TABLES


def ingest_dumps(spark: SparkSession, dump_dir: str, parquet_dir: str, partitions: int | None = None,
                 tables: list[str] | None = None) -> DataFrame:
    """Convert every dump table to Parquet; return each table's rows and null values as written.

    The optional crew table is skipped when its dump is absent.
    """
    dumps = Sources(spark, dump_dir, fmt="dumps")
    written = []
    for table in tables or CATALOGUE_TABLES + SITE_TABLES:
        try:
            df = dumps[table]
        except AnalysisException:
            if table in OPTIONAL_TABLES:
                continue
            raise
        path = f"{parquet_dir.rstrip('/')}/{table}.parquet"
        spread = df.repartition(partitions) if partitions else df.hint("rebalance")
        spread.write.mode("overwrite").parquet(path)
        written.append(table)
    parts = []
    for table in written:
        df = spark.read.parquet(f"{parquet_dir.rstrip('/')}/{table}.parquet")
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("bigint"))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("nulls")).select(F.lit(table).alias("table_name"), "rows", "nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
