"""Small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import os

from cinelake.operators.analytics import popular_films, top_directors, top_genome_tags_per_film
from cinelake.operators.approx import distinct_films_per_tag
from cinelake.operators.quality import rating_blend_branches
from cinelake.plans.build import read_movie_by_year, write_movie_by_year
from cinelake.sources import Sources, source_schema_check
from tests.conftest import assert_same_rows


def test_equal_director_means_rank_by_films(spark):
    # Both means are 6.5, though sums of doubles would differ in the last digit.
    films = {"a": [6.1, 6.9, 6.3, 6.7, 6.4, 6.6, 6.5], "b": [6.2, 6.8, 6.1, 6.9, 6.3, 6.7, 6.4, 6.6]}
    movie = [(f"{who}{k}", rating) for who, ratings in films.items() for k, rating in enumerate(ratings)]
    credits = [(film[0], film, "director") for film, _ in movie] + [("a", "a0", "director"), ("a", "b0", "writer")]
    found = top_directors(
        spark.createDataFrame(credits, "name_id string, imdb_id string, category string"),
        spark.createDataFrame(movie, "imdb_id string, average_rating double"),
        spark.createDataFrame([("a", "Ann")], "name_id string, name string"),
    )
    assert [tuple(r) for r in found.collect()] == [("b", None, 8, 6.5), ("a", "Ann", 7, 6.5)]


def test_genome_ranks_skip_repeated_rows(spark):
    rows = [("1", "x", 0.5), ("1", "x", 0.5), ("1", "y", 0.5), ("1", "x", 0.9), ("1", "z", 0.1), ("2", "z", 0.1)]
    found = top_genome_tags_per_film(spark.createDataFrame(rows, "imdb_id string, tag string, relevance double"), k=3)
    assert_same_rows(found.collect(), [("1", 1, "x", 0.9), ("1", 2, "x", 0.5), ("1", 3, "y", 0.5), ("2", 1, "z", 0.1)])


def test_counts_beyond_32_bits(spark):
    attached = spark.createDataFrame(
        [("1", "Much rated", 7.0, 10, 4.0, None, 3_000_000_000)],
        "imdb_id string, title string, imdb_avg_rating double, imdb_num_ratings int, ml_avg_rating double, ml_num_ratings int, ml_rows bigint",
    )
    assert {r.branch: r.rows for r in rating_blend_branches(attached).collect()}["both"] == 1
    assert popular_films(attached).first().votes == 3_000_000_010


def test_distinct_films_stay_close_for_small_and_large_tags(spark):
    rows = spark.range(60_000).selectExpr("if(id % 2 = 0, 'common', concat('rare', id % 1001)) as tag", "cast(id % 40000 as string) as imdb_id")
    exact = {r.tag: r.n for r in rows.distinct().groupBy("tag").count().withColumnRenamed("count", "n").collect()}
    assert all(abs(r.films - exact[r.tag]) <= 0.05 * exact[r.tag] for r in distinct_films_per_tag(rows).collect())


def test_year_partitions_keep_empty_and_null_years(spark, scratch):
    rows = [("1", "A", "1999", "90", "0", 5.0), ("2", "B", "", "90", "0", None), ("3", "C", None, None, "0", 1.0), ("4", "D", "\\N", "1", "1", 2.0)]
    movie = spark.createDataFrame(rows, "imdb_id string, title string, release_year string, length_minutes string, is_adult string, average_rating double")
    write_movie_by_year(movie, scratch)
    assert_same_rows(read_movie_by_year(spark, scratch).collect(), rows)
    assert_same_rows(read_movie_by_year(spark, scratch, "1999").collect(), rows[:1])


def test_schema_check_wants_exact_names(spark, scratch):
    spark.createDataFrame([("tt1", "movie")], "tconst string, titleType string").write.parquet(os.path.join(scratch, "title_basics.parquet"))
    found = {(r.table_name, r.column_name): r.present for r in source_schema_check(spark, Sources(spark, scratch)).collect()}
    assert found["title_basics", "tconst"] and not found["title_basics", "title_type"] and not found["ml_tags", "tag"]
