"""The six tables of the film model and their typed variants.

``movie``, ``moviegenre``, ``name``, ``castcrew``, ``usertag`` and
``genometag`` relate on ``imdb_id`` (catalogue digits) and ``name_id``.
Nothing is deduplicated or filtered beyond what each table defines, so the
quality checks and audits can report fan-out and orphans instead of hiding
them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import SENTINEL, digits_only, epoch_timestamp, flag, whole_number
from cinelake.operators.clean import imdb_genre_rows, ml_genre_rows
from cinelake.operators.ratings import attach_ratings_detail, blend_ratings, rating_state
from cinelake.sources.tables import Sources

MODEL_TABLES = ["movie", "moviegenre", "name", "castcrew", "usertag", "genometag"]

#: Keys each model table is clustered on when written: the table's key
#: first, then columns that split a hot key (a film tagged or credited far
#: more than others) over several range partitions.
LAYOUT_KEYS = {
    "movie": ["imdb_id"],
    "moviegenre": ["imdb_id", "genre"],
    "name": ["name_id"],
    "castcrew": ["imdb_id", "name_id", "category"],
    "usertag": ["imdb_id", "timestamp", "tag"],
    "genometag": ["imdb_id", "tag"],
}


def build_movie(title_basics: DataFrame, title_ratings: DataFrame, ml_links: DataFrame,
                ml_movies: DataFrame, ml_ratings: DataFrame, rescale_single_source: bool = False) -> DataFrame:
    """One row per catalogue film and crosswalk link, with the blended rating."""
    detail = attach_ratings_detail(title_basics, title_ratings, ml_links, ml_movies, rating_state(ml_ratings))
    return blend_ratings(detail, rescale_single_source)


def build_moviegenre(title_basics: DataFrame, ml_movies: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Distinct (imdb_id, genre) pairs from both sources, sentinel dropped.

    No case or synonym folding: ``Drama``, `` Drama`` and ``drama`` are
    three genres. Site pairs whose id names no film stay in.
    """
    both = imdb_genre_rows(title_basics).unionByName(ml_genre_rows(ml_movies, ml_links))
    return both.distinct().where(F.col("genre") != SENTINEL)


def build_name(name_basics: DataFrame) -> DataFrame:
    """Every catalogue person with a digit-only id; other fields as given."""
    return name_basics.select(
        digits_only("nconst").alias("name_id"),
        F.col("primary_name").alias("name"),
        "birth_year",
        "death_year",
    )


def build_castcrew(title_principals: DataFrame) -> DataFrame:
    """Every credit re-keyed to digit-only ids; no filter, join or dedup."""
    return title_principals.select(
        digits_only("nconst").alias("name_id"),
        digits_only("tconst").alias("imdb_id"),
        "category",
    )


def build_usertag(ml_tags: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Site user tags re-keyed to catalogue ids, kept raw.

    Inner join on ``movie_id``: tags of unlinked site films drop out. Letter
    case, spaces, repeats and null tags are kept; the user is not carried.
    The hot site film meets exactly one link row per link, and adaptive
    execution splits its partition if the join is not broadcast.
    """
    return ml_tags.select("movie_id", "tag", "tagged_at").join(
        ml_links.select("movie_id", "imdb_id"), "movie_id", "inner"
    ).select("imdb_id", "tag", F.col("tagged_at").alias("timestamp"))


def build_genometag(genome_scores: DataFrame, genome_tags: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Tag relevance re-keyed to catalogue ids and tag names; no threshold.

    The tag dictionary is tiny (one row per relevance tag), so Spark's
    size check broadcasts it; scores and links are joined by whatever
    strategy Spark picks from their measured sizes.
    """
    tags = genome_tags.select("tag_id", "tag")
    scored = genome_scores.select("movie_id", "tag_id", "relevance").join(tags, "tag_id", "inner")
    return scored.join(ml_links.select("movie_id", "imdb_id"), "movie_id", "inner").select(
        "imdb_id", "tag", F.col("relevance").cast("float").alias("relevance")
    )


def typed_movie(movie: DataFrame) -> DataFrame:
    """Movie with int year and runtime, boolean adult flag, null for missing."""
    return movie.select(
        "imdb_id", "title",
        whole_number("release_year").alias("release_year"),
        whole_number("length_minutes").alias("length_minutes"),
        flag("is_adult").alias("is_adult"),
        "average_rating",
    )


def typed_name(name: DataFrame) -> DataFrame:
    """Person table with int birth and death years, null for missing."""
    return name.select(
        "name_id", "name",
        whole_number("birth_year").alias("birth_year"),
        whole_number("death_year").alias("death_year"),
    )


def typed_usertag(usertag: DataFrame) -> DataFrame:
    """User tags with the tag time as a timestamp instead of epoch seconds."""
    return usertag.select("imdb_id", "tag", epoch_timestamp("timestamp").alias("timestamp"))


@dataclass
class FilmModel:
    """The six model tables as lazy DataFrames."""

    movie: DataFrame
    moviegenre: DataFrame
    name: DataFrame
    castcrew: DataFrame
    usertag: DataFrame
    genometag: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in MODEL_TABLES}


def build_film_model(sources: Sources, rescale_single_source: bool = False) -> FilmModel:
    """All six model tables from the raw sources (lazy; nothing runs yet)."""
    s = sources
    return FilmModel(
        movie=build_movie(s["title_basics"], s["title_ratings"], s["ml_links"], s["ml_movies"],
                          s["ml_ratings"], rescale_single_source),
        moviegenre=build_moviegenre(s["title_basics"], s["ml_movies"], s["ml_links"]),
        name=build_name(s["name_basics"]),
        castcrew=build_castcrew(s["title_principals"]),
        usertag=build_usertag(s["ml_tags"], s["ml_links"]),
        genometag=build_genometag(s["genome_scores"], s["genome_tags"], s["ml_links"]),
    )


def movie_table(sources: Sources, rescale_single_source: bool = False) -> DataFrame:
    """The movie table built from the raw sources."""
    s = sources
    return build_movie(s["title_basics"], s["title_ratings"], s["ml_links"], s["ml_movies"],
                       s["ml_ratings"], rescale_single_source)
