"""A film holding a third of all rows: joins split it, aggregations combine it."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cinelake.operators.model import build_usertag
from cinelake.operators.ratings import rating_rollup

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def hot_tags(spark, rows=300_000):
    # Made-up tags for the test: the first third of all rows belong to film 1.
    ids = spark.range(0, rows)
    movie = F.when(F.col("id") < rows // 3, F.lit(1)).otherwise(F.col("id") % 5000 + 2)
    return ids.select(F.col("id").alias("user_id"), movie.alias("movie_id"), F.lit("tag").alias("tag"),
                      F.col("id").alias("tagged_at"))


def test_hot_film_join_is_split(spark, small_partitions):
    links = spark.range(1, 6000).select(F.col("id").alias("movie_id"),
                                         F.format_string("%07d", F.col("id")).alias("imdb_id"))
    usertag = build_usertag(hot_tags(spark), links)
    rows = usertag.collect()
    assert len(rows) == 300_000
    assert sum(1 for r in rows if r.imdb_id == "0000001") == 100_000
    assert "SortMergeJoin(skew=true)" in final_plan(usertag)


def test_hot_film_rollup_is_combined_before_the_shuffle(spark):
    ratings = hot_tags(spark).select("user_id", "movie_id", F.lit(4.5).alias("rating"),
                                     F.col("tagged_at").alias("rated_at"))
    rollup = rating_rollup(ratings)
    hot = rollup.where(F.col("movie_id") == 1).first()
    assert (hot.ratings, hot.rated, hot.rating_sum) == (100_000, 100_000, 450_000.0)
    assert "partial_count" in final_plan(rollup)
