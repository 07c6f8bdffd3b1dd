"""Daily rating refresh and weekly title merge against full rebuilds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelake.functions import utc_day
from cinelake.operators.model import movie_table
from cinelake.operators.ratings import rating_state
from cinelake.plans.refresh import RatingRefresh, weekly_title_refresh
from cinelake.plans.versions import KeyedTable
from cinelake.sources import Sources
from tests.conftest import assert_same_rows, data_root


def test_daily_batches_match_rollup_and_rebuild(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "odd"))
    ratings = sources["ml_ratings"].withColumn("day", utc_day("rated_at"))
    first_days = [r.day for r in ratings.select("day").distinct().orderBy("day").limit(3).collect()]
    refresh = RatingRefresh(sources, scratch)
    refresh.initialise()
    for i, day in enumerate(first_days):
        refresh.apply(ratings.where(F.col("day") == day).drop("day"))
        applied = ratings.where(F.col("day").isin(first_days[: i + 1])).drop("day")
        assert_same_rows(refresh.state().collect(), rating_state(applied).collect(), f"day {day}")
    before = refresh.state().collect()
    refresh.apply(ratings.where(F.col("day") == first_days[1]).drop("day"))
    assert_same_rows(refresh.state().collect(), before, "re-applied day")
    refresh.apply(ratings.where(~F.col("day").isin(first_days)).drop("day"))
    assert_same_rows(refresh.movie().collect(), movie_table(sources).collect(), "movie")


def test_restart_after_uncommitted_version(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    refresh = RatingRefresh(sources, scratch)
    refresh.initialise()
    # A stopped run left version 1 written but never committed.
    sources["ml_ratings"].limit(10).write.mode("overwrite").parquet(os.path.join(scratch, "shares-v1"))
    assert refresh.committed_version() == 0
    refresh.apply(sources["ml_ratings"])
    assert refresh.committed_version() == 1
    assert_same_rows(refresh.movie().collect(), movie_table(sources).collect(), "movie")


def test_title_merge_equals_rebuild(spark, scratch):
    current = Sources(spark, os.path.join(data_root(), "odd"))
    basics = current["title_basics"]
    earlier_titles = basics.where(F.col("start_year") != "1999").withColumn(
        "runtime_minutes", F.when(F.col("tconst").endswith("3"), F.lit("1")).otherwise(F.col("runtime_minutes")))
    earlier = Sources(spark, None, frames={**{t: current[t] for t in
                                               ("title_ratings", "ml_links", "ml_movies", "ml_ratings")},
                                            "title_basics": earlier_titles})
    movies = KeyedTable(spark, scratch, "imdb_id")
    movies.replace(movie_table(earlier))
    assert_same_rows(weekly_title_refresh(movies, current).collect(), movie_table(current).collect(), "merged movie")
    assert_same_rows(movies.read(0).collect(), movie_table(earlier).collect(), "earlier movie")
    weekly_title_refresh(movies, current)
    assert movies.version() == 1  # nothing had changed since


def test_arrival_batches_keep_late_rows(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    ratings = sources["ml_ratings"]
    busy = ratings.groupBy(utc_day("rated_at").alias("d")).count().where(F.col("count") >= 3)
    days = [r.d for r in busy.orderBy("d").limit(2).collect()]
    # Arrival batches made up for the test: the second one also carries a late row of the first day.
    first = ratings.where(utc_day("rated_at") == days[0])
    late = first.limit(1)
    arrivals = [
        first.exceptAll(late).withColumn("arrival", F.lit("2027-01-01")),
        ratings.where(utc_day("rated_at") == days[1]).unionByName(late).withColumn("arrival", F.lit("2027-01-02")),
    ]
    refresh = RatingRefresh(sources, scratch)
    refresh.initialise()
    for batch in arrivals:
        refresh.apply(batch, batch_column="arrival")
    refresh.apply(arrivals[1], batch_column="arrival")
    applied = ratings.where(utc_day("rated_at").isin(days))
    assert_same_rows(refresh.state().collect(), rating_state(applied).collect(), "arrival batches")
    assert {r.batch for r in refresh.applied_batches().collect()} == {"2027-01-01", "2027-01-02"}


def test_second_run_takes_late_rows(spark, scratch):
    whole = Sources(spark, os.path.join(data_root(), "sf0.001"))
    ratings = whole["ml_ratings"]
    refresh = RatingRefresh(whole, scratch)
    refresh.initialise()
    refresh.apply(ratings.where("pmod(user_id, 10) > 0"))
    for _ in range(2):
        refresh.apply(ratings)
        assert_same_rows(refresh.state().collect(), rating_state(ratings).collect(), "state")
    assert_same_rows(refresh.movie().collect(), movie_table(whole).collect(), "movie")


def test_title_merge_takes_changed_ratings_and_links(spark, scratch):
    current = Sources(spark, os.path.join(data_root(), "sf0.001"))
    earlier = Sources(spark, None, frames={
        "title_basics": current["title_basics"].where("tconst not like '%5'"),
        "title_ratings": current["title_ratings"].withColumn("average_rating", F.lit("1.0")),
        "ml_links": current["ml_links"].where("pmod(movie_id, 3) > 0"),
        "ml_movies": current["ml_movies"], "ml_ratings": current["ml_ratings"],
    })
    movies = KeyedTable(spark, scratch, "imdb_id")
    movies.replace(movie_table(earlier))
    assert_same_rows(weekly_title_refresh(movies, current).collect(), movie_table(current).collect(), "movie")


def test_small_changes_write_small_parts(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    ratings = sources["ml_ratings"]
    refresh = RatingRefresh(sources, scratch)
    refresh.initialise()
    refresh.apply(ratings)
    last = ratings.agg(F.max(utc_day("rated_at"))).first()[0]
    day = ratings.where(utc_day("rated_at") == last)
    for given, changed in ((ratings, 0), (day.union(day), day.select("movie_id").distinct().count())):
        version = refresh.apply(given)
        assert spark.read.parquet(f"{scratch}/shares-v{version}").count() == changed
        assert spark.read.parquet(f"{scratch}/movie/rows-v{version}").count() <= changed
    assert_same_rows(refresh.state().collect(), rating_state(ratings.union(day)).collect(), "state")


def test_long_logs_are_written_whole_again(spark, scratch, monkeypatch):
    monkeypatch.setattr("cinelake.plans.versions.MOST_VERSIONS", 2)
    monkeypatch.setattr("cinelake.plans.refresh.MOST_VERSIONS", 2)
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    refresh = RatingRefresh(sources, scratch)
    refresh.initialise()
    for part in range(3):
        refresh.apply(sources["ml_ratings"].where(f"pmod(rated_at div 86400, 3) = {part}"))
    assert refresh.log.latest().base == 2
    assert_same_rows(refresh.movie().collect(), movie_table(sources).collect(), "movie")


def test_keyed_table_changes_and_keeps_earlier_versions(spark, scratch):
    schema = "id string, v int"
    states = [[("a", 1), ("a", 1), ("b", None), (None, 3)], [("a", 1), ("b", None), ("c", 4)], [("c", 4), (None, 5), (None, 5)], []]
    table = KeyedTable(spark, scratch, "id")
    for rows in states:
        table.merge(spark.createDataFrame(rows, schema))
    for version, rows in enumerate(states):
        assert_same_rows(table.read(version).collect(), rows, f"version {version}")
