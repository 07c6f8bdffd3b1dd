"""Normalisation of the raw sources, before the model is built.

Each function is a ``DataFrame -> DataFrame`` transformation built only from
native column expressions, so Spark pipelines them into the scan stage with
no shuffle. Ids from the two sources meet as digit strings: the catalogue's
``tt0089808`` becomes ``0089808``, which is how the site names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import digits_only, split_literal, title_without_year, trailing_year

FILM_TYPE = "movie"
CATALOGUE_GENRE_DELIMITER = ","
SITE_GENRE_DELIMITER = "|"


def filter_films(title_basics: DataFrame) -> DataFrame:
    """Keep catalogue titles whose type is exactly ``movie``.

    The comparison is case-sensitive and untrimmed: ``tvMovie``, ``Movie``
    and `` movie`` are not films. A null type is dropped. Parquet sources
    receive the filter as a pushed-down predicate.
    """
    return title_basics.where(F.col("title_type") == FILM_TYPE)


def normalize_title_ids(df: DataFrame, source_table: str) -> DataFrame:
    """Distinct ``tconst`` values of one table with their digit-only form."""
    return (
        df.select("tconst").distinct()
        .select(F.lit(source_table).alias("source_table"), "tconst",
                digits_only("tconst").alias("imdb_id"))
    )


def normalize_name_ids(df: DataFrame, source_table: str) -> DataFrame:
    """Distinct ``nconst`` values of one table with their digit-only form."""
    return (
        df.select("nconst").distinct()
        .select(F.lit(source_table).alias("source_table"), "nconst",
                digits_only("nconst").alias("name_id"))
    )


def split_ml_title_year(ml_movies: DataFrame) -> DataFrame:
    """Split ``Name (YYYY)`` site titles into ``title`` and an int ``year``.

    Only a trailing bracketed four-digit year counts. Other titles are kept
    whole (trimmed) with a null year; a moved article such as
    ``Harbor, The (2001)`` stays as it is.
    """
    return ml_movies.select(
        "movie_id",
        title_without_year("title").alias("title"),
        trailing_year("title").alias("year"),
    )


def split_ml_genres(ml_movies: DataFrame) -> DataFrame:
    """The site's pipe-separated genre text as a list, split literally."""
    return ml_movies.select("movie_id", split_literal("genres", SITE_GENRE_DELIMITER).alias("genres"))


def split_imdb_genres(title_basics: DataFrame) -> DataFrame:
    """Catalogue films' comma-separated genre text as a list, split literally."""
    return filter_films(title_basics).select(
        "tconst", split_literal("genres", CATALOGUE_GENRE_DELIMITER).alias("genres")
    )


def imdb_genre_rows(title_basics: DataFrame) -> DataFrame:
    """One row per catalogue film and item of its genre list.

    Repeated items repeat; the sentinel gives one ``\\N`` row (dropped only
    when the model merges both sources); a null list gives no row.
    """
    return filter_films(title_basics).select(
        digits_only("tconst").alias("imdb_id"),
        F.explode(split_literal("genres", CATALOGUE_GENRE_DELIMITER)).alias("genre"),
    )


def ml_genre_rows(ml_movies: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Site genres re-keyed to catalogue ids through the crosswalk.

    Inner join on ``movie_id``: site films without a link and links without
    a site film drop out. Ids that name no catalogue film stay.
    """
    linked = ml_movies.select("movie_id", "genres").join(
        ml_links.select("movie_id", "imdb_id"), "movie_id", "inner"
    )
    return linked.select(
        "imdb_id", F.explode(split_literal("genres", SITE_GENRE_DELIMITER)).alias("genre")
    )
