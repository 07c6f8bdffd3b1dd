"""Site rating rollup, rating attachment and the vote-weighted blend.

The site's ratings table is the largest input and is skewed: one film can
hold a tenth of all rows. It is therefore aggregated per ``movie_id`` before
any join (Spark's partial aggregation combines rows map-side, so a hot film
costs one row per input partition in the shuffle). The small site tables
(links, films, rollup) are joined together first, keyed by catalogue id, so
the catalogue films are shuffled once for both of their joins.

Blended ratings are rounded half up from the exact value. Ratings are kept
as integer micro-units (millionths), which is exact for any rating written
with up to six decimals, and the rounding runs in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import digits_only, exact_decimal, exact_integer, round_half_up_ratio
from cinelake.operators.clean import filter_films

MICROS = 1_000_000
ROLLUP_COLUMNS = ["movie_id", "average_rating", "ratings", "rated", "rating_sum"]
ATTACHED_COLUMNS = [
    "imdb_id", "title", "release_year", "length_minutes", "is_adult",
    "imdb_avg_rating", "imdb_num_ratings", "ml_avg_rating", "ml_num_ratings",
]
MOVIE_COLUMNS = ["imdb_id", "title", "release_year", "length_minutes", "is_adult", "average_rating"]


def rating_micros(rating: Column) -> Column:
    """A rating as whole millionths (``3.5`` gives ``3500000``)."""
    return F.round(rating * MICROS).cast("bigint")


def rating_state(ml_ratings: DataFrame) -> DataFrame:
    """Per-film additive state: row count, non-null count and exact sum.

    ``ratings`` counts every row (null ratings and repeated copies too),
    ``rated`` the non-null ratings and ``rating_micros`` their sum in
    millionths. All three are sums, so states of disjoint batches merge by
    adding them, which the incremental and streaming refreshes rely on.
    """
    return ml_ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.sum(rating_micros(F.col("rating"))).alias("rating_micros"),
    )


def finish_rollup(state: DataFrame) -> DataFrame:
    """Turn additive state into the rollup columns (sum and mean in stars)."""
    rated = F.col("rated")
    rating_sum = F.when(rated > 0, F.col("rating_micros") / F.lit(MICROS))
    return state.select(
        "movie_id",
        F.when(rated > 0, rating_sum / rated).alias("average_rating"),
        F.col("ratings").cast("bigint").alias("ratings"),
        rated.cast("bigint").alias("rated"),
        rating_sum.alias("rating_sum"),
        "rating_micros",
    )


def rating_rollup(ml_ratings: DataFrame) -> DataFrame:
    """Per site film: mean rating, row count, non-null count and rating sum.

    One row per distinct ``movie_id`` of the ratings, whether or not the site
    lists the film. Mean and sum are null when no rating is non-null.
    """
    return finish_rollup(rating_state(ml_ratings)).select(*ROLLUP_COLUMNS)


def catalogue_ratings(title_ratings: DataFrame) -> DataFrame:
    """Catalogue mean and votes keyed by digit-only id, read as numbers."""
    return title_ratings.select(
        digits_only("tconst").alias("imdb_id"),
        F.col("average_rating").try_cast("double").alias("imdb_avg_rating"),
        F.col("num_votes").try_cast("int").alias("imdb_num_ratings"),
        exact_integer(exact_decimal("average_rating") * F.lit(MICROS)).alias("imdb_rating_micros"),
    )


def site_ratings_by_link(ml_links: DataFrame, ml_movies: DataFrame, rollup_state: DataFrame) -> DataFrame:
    """One row per crosswalk link with the site rating pair of its film.

    The per-film rollup is first restricted to site films with a left semi
    join, which tests membership only, so a repeated site film never
    multiplies rows and no distinct pass is needed. A link whose
    ``movie_id`` is not a site film, or whose film has no ratings, then
    finds no rollup row and keeps a null pair.
    """
    rollup = finish_rollup(rollup_state).join(ml_movies.select("movie_id"), "movie_id", "left_semi")
    joined = ml_links.select("movie_id", "imdb_id").join(rollup, "movie_id", "left")
    return joined.select(
        "imdb_id",
        F.col("average_rating").alias("ml_avg_rating"),
        F.col("ratings").try_cast("int").alias("ml_num_ratings"),
        F.col("ratings").alias("ml_rows"),
        F.col("rated").alias("ml_rated"),
        F.col("rating_micros").alias("ml_rating_micros"),
    )


def movie_base(title_basics: DataFrame) -> DataFrame:
    """Catalogue films with the model's column names, no casts."""
    return filter_films(title_basics).select(
        digits_only("tconst").alias("imdb_id"),
        F.col("primary_title").alias("title"),
        F.col("start_year").alias("release_year"),
        F.col("runtime_minutes").alias("length_minutes"),
        F.col("is_adult").alias("is_adult"),
    )


def attach_ratings_detail(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    ml_links: DataFrame,
    ml_movies: DataFrame,
    rollup_state: DataFrame,
) -> DataFrame:
    """Films with both sources' rating pairs, plus exact blend inputs.

    One row per film and crosswalk link naming it (a film without links
    gives one row); a repeated catalogue rating row also multiplies rows,
    which the row-count check reports.
    """
    films = movie_base(title_basics)
    imdb = catalogue_ratings(title_ratings)
    site = site_ratings_by_link(ml_links, ml_movies, rollup_state)
    return films.join(imdb, "imdb_id", "left").join(site, "imdb_id", "left")


def attach_movie_ratings(title_basics: DataFrame, title_ratings: DataFrame, ml_links: DataFrame,
                         ml_movies: DataFrame, ml_ratings: DataFrame) -> DataFrame:
    """The film rows with both sources' mean ratings and counts, before blending."""
    detail = attach_ratings_detail(title_basics, title_ratings, ml_links, ml_movies, rating_state(ml_ratings))
    return detail.select(*ATTACHED_COLUMNS)


def blended_rating(rescale_single_source: bool = False) -> Column:
    """The vote-weighted blend of the catalogue and site rating pairs.

    With catalogue mean ``a`` from ``v`` votes and site mean ``m`` from ``n``
    rows: all four present gives ``a*v/(v+n) + 2m*n/(v+n)``; only ``a, v``
    gives ``a``; only ``m, n`` gives ``m`` on its own 5-point scale (or
    ``2m`` with ``rescale_single_source``); anything else, half-null pairs
    included, gives null. Rounded half up to one decimal, exactly.
    """
    a, v = F.col("imdb_avg_rating"), F.col("imdb_num_ratings")
    # The site row count is tested as a 64-bit value, so the blend never
    # depends on its 32-bit copy in ``ml_num_ratings``.
    m, n = F.col("ml_avg_rating"), F.col("ml_rows")
    a_micros = F.col("imdb_rating_micros")
    s_micros, rated = F.col("ml_rating_micros"), F.col("ml_rated")
    big = exact_integer
    both = (
        round_half_up_ratio(
            big(a_micros) * big(v) * big(rated) + big(s_micros) * big(F.col("ml_rows")) * F.lit(2).cast("decimal(38,0)"),
            F.lit(MICROS).cast("decimal(38,0)") * (big(v) + big(F.col("ml_rows"))) * big(rated),
            1,
        )
    )
    catalogue_only = round_half_up_ratio(big(a_micros), F.lit(MICROS), 1)
    site_scale = 2 if rescale_single_source else 1
    site_only = round_half_up_ratio(big(s_micros) * F.lit(site_scale).cast("decimal(38,0)"),
                                    F.lit(MICROS).cast("decimal(38,0)") * big(rated), 1)
    present = a.isNotNull() & v.isNotNull()
    absent = a.isNull() & v.isNull()
    site_present = m.isNotNull() & n.isNotNull()
    site_absent = m.isNull() & n.isNull()
    return (
        F.when(present & site_present, both)
        .when(present & site_absent, catalogue_only)
        .when(absent & site_present, site_only)
    )


def blend_ratings(attached_detail: DataFrame, rescale_single_source: bool = False) -> DataFrame:
    """Movie rows with the blended ``average_rating``; the inputs are dropped."""
    return attached_detail.select(
        "imdb_id", "title", "release_year", "length_minutes", "is_adult",
        blended_rating(rescale_single_source).alias("average_rating"),
    )


def blend_branch() -> Column:
    """Which branch of the blend a row with rating pairs takes."""
    a, v = F.col("imdb_avg_rating"), F.col("imdb_num_ratings")
    m, n = F.col("ml_avg_rating"), F.col("ml_rows")
    return (
        F.when(a.isNotNull() & v.isNotNull() & m.isNotNull() & n.isNotNull(), "both")
        .when(a.isNotNull() & v.isNotNull() & m.isNull() & n.isNull(), "catalogue_only")
        .when(a.isNull() & v.isNull() & m.isNotNull() & n.isNotNull(), "site_only")
        .otherwise("neither")
    )
