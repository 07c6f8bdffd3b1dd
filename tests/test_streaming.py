"""Streams over files that land in batches, with a stop and restart."""

from __future__ import annotations

import datetime
import os
import time

from pyspark.sql import functions as F

from cinelake.operators.model import build_usertag
from cinelake.operators.ratings import rating_rollup
from cinelake.streaming.ratings import (
    RATING_SCHEMA,
    TAG_SCHEMA,
    read_rating_rollup,
    read_table_stream,
    start_rating_rollup,
    start_watermarked_daily_counts,
    streaming_rating_rollup_job,
    watermarked_daily_rating_counts_job,
)
from cinelake.streaming.usertag import start_usertag_append, streaming_usertag_append_job
from tests.conftest import assert_same_rows, data_root


def land(df, folder, parts):
    """Append a table to a landing folder as ``parts`` separate file batches."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folder)
    return pieces


def test_rating_rollup_survives_restart(spark, scratch):
    ratings = spark.read.parquet(os.path.join(data_root(), "sf0.001", "ml_ratings.parquet"))
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    pieces = ratings.randomSplit([1.0, 1.0, 1.0], seed=11)
    for piece in pieces[:2]:
        piece.coalesce(1).write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, RATING_SCHEMA, max_files_per_trigger=1)
    start_rating_rollup(stream, out, ck).awaitTermination()
    pieces[2].coalesce(1).write.mode("append").parquet(landing)
    stream = read_table_stream(spark, landing, RATING_SCHEMA, max_files_per_trigger=1)
    start_rating_rollup(stream, out, ck).awaitTermination()
    start_rating_rollup(read_table_stream(spark, landing, RATING_SCHEMA), out, ck).awaitTermination()
    assert_same_rows(read_rating_rollup(spark, out).collect(), rating_rollup(ratings).collect(), "rollup")


def test_usertag_append_survives_restart(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    tags = spark.read.parquet(os.path.join(folder, "ml_tags.parquet"))
    links = spark.read.parquet(os.path.join(folder, "ml_links.parquet"))
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    pieces = tags.randomSplit([1.0, 1.0], seed=3)
    pieces[0].coalesce(1).write.mode("append").parquet(landing)
    start_usertag_append(read_table_stream(spark, landing, TAG_SCHEMA), links, out, ck).awaitTermination()
    pieces[1].coalesce(1).write.mode("append").parquet(landing)
    start_usertag_append(read_table_stream(spark, landing, TAG_SCHEMA), links, out, ck).awaitTermination()
    start_usertag_append(read_table_stream(spark, landing, TAG_SCHEMA), links, out, ck).awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), build_usertag(tags, links).collect(), "usertag")


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    day = 86400
    # Made-up ratings for the test. Late rows are judged by the watermark of the previous batch, so the
    # late row for day 0 arrives two batches after the watermark passed it.
    batches = [
        [(1, 10, 4.0, 0 * day + 5), (2, 11, None, 0 * day + 9), (3, 10, 3.0, 10 * day)],
        [(5, 12, 2.0, 20 * day)],
        [(4, 10, 5.0, 0 * day + 60), (6, 13, 1.0, 30 * day)],
    ]
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for rows in batches:
        spark.createDataFrame(rows, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
    stream = read_table_stream(spark, landing, RATING_SCHEMA, max_files_per_trigger=1)
    start_watermarked_daily_counts(stream, out, ck, lateness="2 days").awaitTermination()
    got = {r.day: (r.ratings, r.rated, r.films) for r in spark.read.parquet(out).collect()}
    epoch = datetime.date(1970, 1, 1)
    assert got[epoch] == (2, 1, 2)
    assert got[epoch + datetime.timedelta(days=10)] == (1, 1, 1)
    assert got[epoch + datetime.timedelta(days=20)] == (1, 1, 1)
    assert epoch + datetime.timedelta(days=30) not in got
    assert spark.read.parquet(out).where(F.col("ratings") < 0).count() == 0


def test_table_stored_as_folder_streams_like_a_file(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    for table in ("ml_ratings", "ml_tags", "ml_links"):
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for job in (streaming_rating_rollup_job, watermarked_daily_rating_counts_job, streaming_usertag_append_job):
        assert_same_rows(job(spark, scratch).collect(), job(spark, source).collect(), job.__name__)


def test_stream_without_rows_gives_empty_tables(spark, scratch):
    for table, schema in (("ml_ratings", RATING_SCHEMA), ("ml_tags", TAG_SCHEMA), ("ml_links", "movie_id bigint, imdb_id string, tmdb_id bigint")):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for job in (streaming_rating_rollup_job, watermarked_daily_rating_counts_job, streaming_usertag_append_job):
        assert job(spark, scratch).collect() == []
