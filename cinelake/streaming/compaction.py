"""Compaction of the streaming rating rollup.

Each batch of the stream leaves the running totals of the films it touched. Compaction
folds all batches so far into one table with a row per film, so that readers no longer
scan every batch ever written. Totals are never added up: the one of the latest batch
counts. Folding a batch again, or after a stop part-way, therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ratings import ROLLUP_COLUMNS, finish_rollup
from cinelake.session import new_work_dir
from cinelake.sources.tables import read_or_empty
from cinelake.streaming.ratings import (
    RATING_SCHEMA,
    UPDATE_SCHEMA,
    read_table_stream,
    start_rating_rollup,
)


def _folded(spark: SparkSession, compacted_path: str) -> int | None:
    """The last batch that a finished compaction has folded."""
    return read_or_empty(spark, f"{compacted_path}/commits", "folded bigint").agg(F.max("folded")).first()[0]


def _latest_totals(spark: SparkSession, rollup_path: str, compacted_path: str) -> DataFrame:
    """Each film's latest totals, from the compacted table and the batches after it."""
    folded = _folded(spark, compacted_path)
    totals = read_or_empty(spark, rollup_path, UPDATE_SCHEMA)
    if folded is not None:
        table = spark.read.schema(UPDATE_SCHEMA).parquet(f"{compacted_path}/through-{folded}")
        totals = totals.where(F.col("batch_id") > folded).unionByName(table)
    values = F.struct("ratings", "rated", "rating_micros", "batch_id")
    return totals.groupBy("movie_id").agg(F.max_by(values, "batch_id").alias("s")).select("movie_id", "s.*")


def compact_rating_rollup(spark: SparkSession, rollup_path: str, compacted_path: str) -> None:
    """Fold the batches written since the last compaction into a new version of the table.

    The version counts once its marker is written; a stopped run leaves the one before.
    To be run between batches, or by the stream itself.
    """
    newest = read_or_empty(spark, rollup_path, UPDATE_SCHEMA).agg(F.max("batch_id")).first()[0]
    if newest is None or newest == _folded(spark, compacted_path):
        return
    totals = _latest_totals(spark, rollup_path, compacted_path)
    totals.write.mode("overwrite").parquet(f"{compacted_path}/through-{newest}")
    spark.range(1).select(F.lit(newest).cast("bigint").alias("folded")).write.mode("append").parquet(f"{compacted_path}/commits")


def read_compacted_rollup(spark: SparkSession, rollup_path: str, compacted_path: str) -> DataFrame:
    """The current rollup, one row per film; only batches not yet folded are read beside the table."""
    return finish_rollup(_latest_totals(spark, rollup_path, compacted_path)).select(*ROLLUP_COLUMNS)


def compacted_rating_rollup_job(spark: SparkSession, ratings_folder: str, work_dir: str | None = None,
                                files_per_batch: int = 1, compact_every: int = 2) -> DataFrame:
    """Stream a folder of rating files into the rollup, compacting as it goes; return the current table."""
    root = work_dir or new_work_dir(spark, "rating-stream")
    paths = f"{root}/rollup", f"{root}/compacted"

    def after_batch(batch_id: int) -> None:
        if batch_id % compact_every == compact_every - 1:
            compact_rating_rollup(spark, *paths)

    stream = read_table_stream(spark, ratings_folder, RATING_SCHEMA, files_per_batch)
    start_rating_rollup(stream, paths[0], f"{root}/checkpoint", after_batch=after_batch).awaitTermination()
    compact_rating_rollup(spark, *paths)
    return read_compacted_rollup(spark, *paths)
