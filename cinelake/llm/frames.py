"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import new_work_dir


def source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A source table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder of the shared work area and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never sends the job back to the beginning.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fresh_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of the frame has."""
    taken = {c.lower() for c in frame.columns}
    return wanted if wanted.lower() not in taken else f"{wanted}_{uuid.uuid4().hex[:8]}"


def with_results(frame: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Add result columns; an input column of the same name gives way."""
    names = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in frame.columns if c.lower() not in names]
    return frame.select(*kept, *(column.alias(name) for name, column in results.items()))


def spread(order: Column) -> Column:
    """A number from 0 to 1 for each row, evenly spread by the hash of ``order``.

    Taking the rows below a share gives a sample of that size, the same for the same
    rows. All 64 bits of the hash count, so even a billionth of the rows can be taken.
    """
    return F.xxhash64(order) / F.lit(2.0**64) + 0.5
