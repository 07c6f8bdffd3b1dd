"""Readers for the original dump files of both sources.

Catalogue dumps are gzipped, tab-separated text with a header line and no
quoting at all: a double quote, even a leading unclosed one, is a plain
character, and ``\\N`` stays two characters. Site files are comma-separated
with standard quoting, where a doubled double quote inside a quoted field is
one double quote.

Gzip files cannot be split, so a single large dump is read by one task per
file; pass ``partitions`` to spread the rows before heavy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import CATALOGUE_TABLES, canonical_names, conform

#: A null marker that never occurs in the data. With it, an unquoted empty
#: site field reads as null while a quoted empty field reads as ``''``.
_NO_NULL_MARKER = "\u0001"


def read_catalogue_dump(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a tab-separated catalogue dump (or a folder of them) as strings.

    Every value is a string. Quoting and escaping are switched off, so
    quotes stay plain characters and later columns stay intact. The dumps
    hold no real nulls, so an empty field is the empty string.
    """
    df = (
        spark.read.options(
            header=True,
            sep="\t",
            quote="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            inferSchema=False,
            mode="PERMISSIVE",
        ).csv(path)
    )
    df = df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    if partitions:
        df = df.repartition(partitions)
    return df


def read_site_csv(spark: SparkSession, path: str, multiline: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """Read a comma-separated site file (or folder) as strings.

    A doubled double quote inside quotes is one double quote; an empty
    unquoted field is null and ``""`` is the empty string. ``multiline``
    allows line breaks inside quoted fields at the cost of splitting.
    """
    df = spark.read.options(
        header=True,
        sep=",",
        quote='"',
        escape='"',
        nullValue=_NO_NULL_MARKER,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        inferSchema=False,
        multiLine=multiline,
    ).csv(path)
    if partitions:
        df = df.repartition(partitions)
    return df


def read_dump(spark: SparkSession, path: str, table: str, partitions: int | None = None,
              multiline: bool = False) -> DataFrame:
    """Read one source table from its dump file and conform it.

    Site files hold one record per line and are read in parallel; ``multiline`` is for
    files with line breaks inside quoted fields, which one task reads whole.
    """
    if table in CATALOGUE_TABLES:
        df = read_catalogue_dump(spark, path, partitions)
    else:
        df = read_site_csv(spark, path, multiline=multiline, partitions=partitions)
    return conform(canonical_names(df, table), table)
