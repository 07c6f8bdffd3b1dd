"""Site ratings as a stream: a running per-film rollup and watermarked
per-day counts.

Streams read Parquet files as they land in a table, be it a single file or a
folder of part files. Progress
and aggregation state live in the query's checkpoint folder, which must be
on shared storage; a stopped query restarted on the same checkpoint resumes
from its last committed batch without losing or doubling rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions import utc_day
from cinelake.operators.ratings import ROLLUP_COLUMNS, finish_rollup, rating_micros
from cinelake.session import new_work_dir
from cinelake.sources.tables import SOURCE_COLUMNS, read_or_empty

RATING_SCHEMA = ", ".join(f"{c} {t}" for c, t in SOURCE_COLUMNS["ml_ratings"])
UPDATE_SCHEMA = "movie_id bigint, ratings bigint, rated bigint, rating_micros bigint, batch_id bigint"
DAY_SCHEMA = "day date, ratings bigint, rated bigint, films bigint"
TAG_SCHEMA = ", ".join(f"{c} {t}" for c, t in SOURCE_COLUMNS["ml_tags"])


def table_pattern(source_dir: str, table: str) -> str:
    """A path pattern for one source table, stored as a file or as a folder of part files.

    File streams accept a single file only through a pattern.
    """
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def read_table_stream(spark: SparkSession, folder: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from ``folder`` (or a path pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def running_rollup(ratings: DataFrame) -> DataFrame:
    """Streaming aggregate of additive per-film state (counts and exact sum)."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.coalesce(F.sum(rating_micros(F.col("rating"))), F.lit(0)).cast("bigint").alias("rating_micros"),
    )


def start_rating_rollup(ratings: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True,
                        after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keep the per-film rollup up to date as ratings arrive.

    Update mode emits only the films a batch touched, with their running
    totals from the state store. Each batch is written as its own
    ``batch_id`` partition with dynamic overwrite, so a batch re-run after a
    failure replaces its own output and nothing is counted twice. ``after_batch`` is
    called with the number of each batch once its output is written.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_path))
        if after_batch:
            after_batch(batch_id)

    writer = (running_rollup(ratings).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rating_rollup(spark: SparkSession, output_path: str) -> DataFrame:
    """The current rollup: for each film, its totals from the latest batch."""
    updates = read_or_empty(spark, output_path, UPDATE_SCHEMA)
    latest = updates.groupBy("movie_id").agg(
        F.max_by(F.struct("ratings", "rated", "rating_micros"), "batch_id").alias("s"))
    state = latest.select("movie_id", "s.ratings", "s.rated", "s.rating_micros")
    return finish_rollup(state).select(*ROLLUP_COLUMNS)


def streaming_rating_rollup_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the site ratings table through the running rollup; return the result."""
    root = work_dir or new_work_dir(spark, "rating-stream")
    stream = read_table_stream(spark, table_pattern(source_dir, "ml_ratings"), RATING_SCHEMA)
    start_rating_rollup(stream, f"{root}/rollup", f"{root}/checkpoint").awaitTermination()
    return read_rating_rollup(spark, f"{root}/rollup")


def daily_counts_with_watermark(ratings: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Per UTC day window: ratings, non-null ratings and approximate films.

    A day is closed, and emitted once, when the watermark (the latest
    ``rated_at`` seen, minus ``lateness``) passes its end; rows arriving
    later for a closed day are dropped. Distinct films are a HyperLogLog
    estimate, since exact distinct counts cannot be kept in streaming state.
    """
    events = ratings.withColumn("event_time", F.timestamp_seconds("rated_at"))
    counted = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"),
             F.approx_count_distinct("movie_id", 0.01).alias("films"))
    )
    return counted.select(utc_day(F.unix_seconds(F.col("window.start"))).alias("day"),
                          "ratings", "rated", "films")


def start_watermarked_daily_counts(ratings: DataFrame, output_path: str, checkpoint_path: str,
                                   lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append each closed day's counts to a Parquet sink (exactly once)."""
    writer = (daily_counts_with_watermark(ratings, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def watermarked_daily_rating_counts_job(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                        lateness: str = "2 days") -> DataFrame:
    """Stream the ratings table through the watermarked daily counts; return closed days."""
    root = work_dir or new_work_dir(spark, "daily-stream")
    stream = read_table_stream(spark, table_pattern(source_dir, "ml_ratings"), RATING_SCHEMA)
    start_watermarked_daily_counts(stream, f"{root}/days", f"{root}/checkpoint", lateness).awaitTermination()
    return read_or_empty(spark, f"{root}/days", DAY_SCHEMA)
