"""Film ratings that new votes update without the old rating rows.

The model keeps, beside the blended rating, what it was made of: each source's mean and
count per film row, and for the site the exact sum behind its mean. New site ratings
add to these sums, the catalogue's own means and counts replace the earlier ones, and
every film is blended again from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ratings import (
    MICROS,
    MOVIE_COLUMNS,
    blended_rating,
    catalogue_ratings,
    movie_base,
    rating_state,
)
from cinelake.plans.versions import Versions
from cinelake.sources import Sources

RATING_COLUMNS = ["imdb_id", "imdb_avg_rating", "imdb_num_ratings", "ml_avg_rating", "ml_num_ratings", "previous_rating", "average_rating"]


def _blended(films: DataFrame) -> DataFrame:
    """Work out the site's mean and the blend from the kept sums."""
    site = films.withColumns({
        "ml_avg_rating": F.when(F.col("ml_rated") > 0, F.col("ml_rating_micros") / F.lit(MICROS) / F.col("ml_rated")),
        "ml_num_ratings": F.col("ml_rows").try_cast("int"),
    })
    return site.withColumn("average_rating", blended_rating())


def _with_catalogue(films: DataFrame, title_ratings: DataFrame) -> DataFrame:
    return films.join(catalogue_ratings(title_ratings), "imdb_id", "left")


def rated_films(sources: Sources) -> DataFrame:
    """One row per film and crosswalk link, with all that its blended rating is made of."""
    s = sources
    films = _with_catalogue(movie_base(s["title_basics"]), s["title_ratings"])
    sums = rating_state(s["ml_ratings"]).withColumnsRenamed({"ratings": "ml_rows", "rated": "ml_rated", "rating_micros": "ml_rating_micros"})
    # Only films that the site lists take its ratings; the others keep their link, without a site film.
    listed = s["ml_movies"].select(F.col("movie_id").alias("site_film")).distinct()
    links = s["ml_links"].select("imdb_id", "movie_id").join(listed, F.col("movie_id") == F.col("site_film"), "left").drop("movie_id")
    sites = links.join(sums, F.col("site_film") == F.col("movie_id"), "left").drop("movie_id")
    return _blended(films.join(sites, "imdb_id", "left")).withColumn("previous_rating", F.lit(None).cast("double"))


def merge_new_ratings(films: DataFrame, title_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Blend all kept films again after new site ratings and with the catalogue's current ones."""
    new = rating_state(new_ratings).select("movie_id", *(F.col(c).alias(f"new_{c}") for c in ("ratings", "rated", "rating_micros")))
    kept = films.drop("previous_rating", "imdb_avg_rating", "imdb_num_ratings", "imdb_rating_micros").withColumnRenamed("average_rating", "previous_rating")
    merged = _with_catalogue(kept, title_ratings).join(new, F.col("site_film") == F.col("movie_id"), "left")

    def total(old: str, added: str):
        return F.coalesce(F.col(old) + F.col(added), F.col(old), F.col(added))

    merged = merged.withColumns({
        "ml_rows": total("ml_rows", "new_ratings"), "ml_rated": total("ml_rated", "new_rated"), "ml_rating_micros": total("ml_rating_micros", "new_rating_micros"),
    })
    return _blended(merged.drop("movie_id", "new_ratings", "new_rated", "new_rating_micros")).select(*films.columns)


class KeptRatings:
    """The kept films and the movie table under one folder, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.versions = spark, Versions(spark, root)

    def _write(self, films: DataFrame, version: int, batch: str) -> None:
        kept = self.versions.write(films, "films", version)
        self.versions.write(kept.select(*MOVIE_COLUMNS), "movie", version)
        self.versions.commit(version, version, batch)

    def _read(self, kind: str) -> DataFrame:
        found = self.versions.latest()
        if found is None:
            raise ValueError(f"no kept ratings under {self.versions.root}")
        return self.spark.read.parquet(self.versions.path(kind, found.version))

    def start(self, sources: Sources, batch: str = "") -> None:
        """Build the kept films from all ratings so far."""
        found = self.versions.latest()
        self._write(rated_films(sources), 0 if found is None else found.version + 1, batch)

    def merge(self, title_ratings: DataFrame, new_ratings: DataFrame, batch: str) -> None:
        """Merge new ratings. ``batch`` names the delivery; the one merged last is not merged again."""
        films, found = self.ratings(), self.versions.latest()
        if found.detail != batch:
            self._write(merge_new_ratings(films, title_ratings, new_ratings), found.version + 1, batch)

    def ratings(self) -> DataFrame:
        """Every film row with both sources' means and counts, its blend, and the blend before the last merge."""
        return self._read("films")

    def movie(self) -> DataFrame:
        """The movie table with the current blend."""
        return self._read("movie")
