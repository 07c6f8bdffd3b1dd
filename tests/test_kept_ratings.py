"""Kept ratings against a blend of all rating rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators.model import movie_table
from cinelake.operators.ratings import ATTACHED_COLUMNS, attach_movie_ratings
from cinelake.plans.kept_ratings import KeptRatings
from cinelake.sources import Sources
from tests.conftest import assert_same_rows, data_root

TABLES = ("title_basics", "title_ratings", "ml_links", "ml_movies", "ml_ratings")


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_merged_ratings_equal_a_blend_of_all_rows(spark, scratch, copy):
    now = Sources(spark, os.path.join(data_root(), copy))
    new = F.coalesce(F.pmod("user_id", F.lit(3)) == 0, F.lit(False))
    earlier = {"title_ratings": now["title_ratings"].withColumn("num_votes", F.lit("10")), "ml_ratings": now["ml_ratings"].where(~new)}
    before = Sources(spark, now.root, frames=dict(earlier))
    kept = KeptRatings(spark, scratch)
    kept.start(before)
    assert_same_rows(kept.movie().collect(), movie_table(before).collect(), "earlier movie")
    for _ in range(2):  # a delivery merged again changes nothing
        kept.merge(now["title_ratings"], now["ml_ratings"].where(new), "second delivery")
        assert_same_rows(kept.movie().collect(), movie_table(now).collect(), "movie")
    attached = attach_movie_ratings(*(now[t] for t in TABLES))
    assert_same_rows(kept.ratings().select(*ATTACHED_COLUMNS).collect(), attached.collect(), "means and counts")
    previous = kept.ratings().select("imdb_id", "title", "release_year", "length_minutes", "is_adult", "previous_rating")
    assert_same_rows(previous.collect(), movie_table(before).collect(), "previous blend")


def test_merge_reads_new_ratings_only(spark, scratch):
    source = Sources(spark, os.path.join(data_root(), "sf0.001"))
    for table in TABLES:
        source[table].write.parquet(f"{scratch}/{table}.parquet")
    kept = KeptRatings(spark, f"{scratch}/kept")
    kept.start(Sources(spark, scratch))
    os.rename(f"{scratch}/ml_ratings.parquet", f"{scratch}/old_ratings.parquet")  # the earlier rows are out of reach now
    new = source["ml_ratings"].limit(50)
    new.write.parquet(f"{scratch}/new.parquet")
    kept.merge(source["title_ratings"], spark.read.parquet(f"{scratch}/new.parquet"), "new")
    doubled = Sources(spark, source.root, frames={"ml_ratings": source["ml_ratings"].unionByName(spark.read.parquet(f"{scratch}/new.parquet"))})
    assert_same_rows(kept.movie().collect(), movie_table(doubled).collect(), "movie")
