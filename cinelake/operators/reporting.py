"""Reporting tables over the whole film model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import utc_day
from cinelake.operators.analytics import director_credits, top_genome_tags_per_film
from cinelake.operators.model import FilmModel
from cinelake.operators.ratings import MICROS, rating_micros


def _in_order(rank: str, value: str) -> Column:
    """The values of a group as a list, by rank."""
    return F.transform(F.sort_array(F.collect_list(F.struct(rank, value))), lambda row: row[value])


def film_dashboard(tables: FilmModel, tags: int = 5) -> DataFrame:
    """One row per movie row with its genres, directors and leading tags.

    Genres and directors are distinct and in alphabetical order; user tags are the most
    frequent ones, genome tags the most relevant. Lists are empty when nothing applies.
    Every list is cut to its few items before it meets the films.
    """
    genres = tables.moviegenre.groupBy("imdb_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    credits = director_credits(tables.castcrew, tables.movie, tables.name)
    directors = credits.groupBy("imdb_id").agg(F.sort_array(F.collect_set("name")).alias("directors"))
    used = tables.usertag.where("tag is not null").groupBy("imdb_id", "tag").count()
    place = F.row_number().over(Window.partitionBy("imdb_id").orderBy(F.desc("count"), F.asc("tag")))
    used = used.withColumn("place", place).where(F.col("place") <= tags)
    user_tags = used.groupBy("imdb_id").agg(_in_order("place", "tag").alias("user_tags"))
    relevant = top_genome_tags_per_film(tables.genometag, tags)
    genome_tags = relevant.groupBy("imdb_id").agg(_in_order("tag_rank", "tag").alias("genome_tags"))

    films = tables.movie.select("imdb_id", "title", "release_year", "average_rating")
    lists = {"genres": genres, "directors": directors, "user_tags": user_tags, "genome_tags": genome_tags}
    for table in lists.values():
        films = films.join(table, "imdb_id", "left")
    empty = F.array().cast("array<string>")
    return films.select("imdb_id", "title", "release_year", "average_rating", *(F.coalesce(c, empty).alias(c) for c in lists))


def genre_rating_trends(ml_ratings: DataFrame, ml_links: DataFrame, moviegenre: DataFrame) -> DataFrame:
    """Per genre and UTC year of rating: ratings, their mean and the genre's rank in that year.

    Ratings are summed per film and year before they meet the links and genres, so a
    film with a large share of all ratings brings one row per year into the joins.
    """
    yearly = ml_ratings.where("rating is not null").groupBy("movie_id", F.year(utc_day("rated_at")).alias("rating_year")).agg(
        F.count("*").alias("ratings"), F.sum(rating_micros(F.col("rating"))).alias("micros"))
    linked = yearly.join(ml_links.select("movie_id", "imdb_id"), "movie_id").join(moviegenre, "imdb_id")
    trends = linked.groupBy("genre", "rating_year").agg(F.sum("ratings").alias("ratings"), F.sum("micros").alias("micros"))
    rank = F.row_number().over(Window.partitionBy("rating_year").orderBy(F.desc("ratings"), F.asc("genre")))
    mean = F.col("micros") / F.lit(MICROS) / F.col("ratings")
    return trends.select("genre", "rating_year", "ratings", mean.alias("avg_rating"), rank.alias("popularity_rank"))
