"""Ranking, tag and profiling analyses over the film model.

Top-k reports order by an explicit tie-break (id, genre or tag ascending)
and end in ``limit``, which Spark plans as a ``TakeOrderedAndProject``:
each partition keeps its own k best rows and only those reach the final
merge, so no global sort of the input is needed. Grouped counts use
Spark's partial aggregation; distinct counts are planned as a two-level
aggregation, never by collecting a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinelake.functions import SENTINEL, exact_integer, round_half_up_ratio, utc_day


def top_films_of_year(movie: DataFrame, year: str = "2017", k: int = 100) -> DataFrame:
    """The k best-rated films whose release year equals ``year`` as text.

    No vote minimum. Ties break on ``imdb_id`` ascending; rows that share an
    id through the crosswalk compete on their own.
    """
    return (
        movie.where((F.col("release_year") == year) & F.col("average_rating").isNotNull())
        .select("imdb_id", "title", "release_year", "average_rating")
        .orderBy(F.desc("average_rating"), F.asc("imdb_id"))
        .limit(k)
    )


def mean_rating_half_up(rating: str = "average_rating", places: int = 2) -> F.Column:
    """Aggregate: mean of one-decimal ratings, rounded half up exactly.

    Each rating is taken in whole tenths, summed exactly, and the quotient
    is rounded in integer arithmetic, so an exact tie such as 7.125 always
    rounds to 7.13. Null when no rating is non-null.
    """
    tenths = F.round(F.col(rating) * 10).cast("bigint")
    return round_half_up_ratio(exact_integer(F.sum(tenths)), exact_integer(F.count(rating) * 10), places)


def exact_mean(rating: str = "average_rating") -> F.Column:
    """Aggregate: unrounded mean of one-decimal ratings.

    Whole tenths are summed and divided once, so equal means are equal numbers
    whatever the order of the rows, and ties rank by the next criterion.
    """
    return F.sum(F.round(F.col(rating) * 10).cast("bigint")) / (F.count(rating) * 10)


def genre_ratings(movie: DataFrame, moviegenre: DataFrame, year: str | None = None) -> DataFrame:
    """Per genre, the unweighted mean film rating of every joined row."""
    films = movie.select("imdb_id", "release_year", "average_rating")
    if year is not None:
        films = films.where(F.col("release_year") == year)
    joined = films.join(moviegenre.select("imdb_id", "genre"), "imdb_id", "inner")
    return joined.groupBy("genre").agg(mean_rating_half_up().alias("avg_rating"))


def top_genres(movie: DataFrame, moviegenre: DataFrame, year: str | None = None, k: int = 20) -> DataFrame:
    """The k genres with the highest mean rating, nulls last, then by genre."""
    return (
        genre_ratings(movie, moviegenre, year)
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc("genre"))
        .limit(k)
    )


def tags_of_top_films(usertag: DataFrame, movie: DataFrame, min_rating: float = 9.0) -> DataFrame:
    """Tag frequency over tags of films rated at least ``min_rating``.

    Every joined row counts: repeated tags and tags on several rows of one
    id count again. All groups are returned, most frequent first.
    """
    top = movie.where(F.col("average_rating") >= min_rating).select("imdb_id")
    joined = usertag.select("imdb_id", "tag").join(top, "imdb_id", "inner")
    return (
        joined.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"))
        .orderBy(F.desc("tag_count"), F.asc_nulls_last("tag"))
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of named tables as one small DataFrame, one row each.

    Each count is a global aggregate planned by Spark (partial counts per
    partition, one final row), unioned into a single result.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_type_counts(title_basics: DataFrame) -> DataFrame:
    """Distinct title types (compared exactly, null a group) with counts."""
    return title_basics.groupBy("title_type").agg(F.count(F.lit(1)).alias("titles"))


def rating_scale_domain(title_ratings: DataFrame, ml_ratings: DataFrame) -> DataFrame:
    """Distinct rating values of each source with their row counts."""
    catalogue = title_ratings.select(
        F.lit("catalogue").alias("source"), F.col("average_rating").try_cast("double").alias("rating")
    )
    site = ml_ratings.select(F.lit("site").alias("source"), F.col("rating").cast("double").alias("rating"))
    return (
        catalogue.unionByName(site).where(F.col("rating").isNotNull())
        .groupBy("source", "rating").agg(F.count(F.lit(1)).alias("rows"))
    )


def catalogue_preview(title_basics: DataFrame, n: int = 10) -> DataFrame:
    """The n titles with the smallest ``tconst``, all columns unchanged."""
    return title_basics.orderBy(F.asc("tconst")).limit(n)


def director_credits(castcrew: DataFrame, movie: DataFrame, name: DataFrame) -> DataFrame:
    """Each film's credited directors with their names, one row per person.

    Credits join films on ``imdb_id`` (films only) and people on
    ``name_id`` (left, so unknown people keep a null name).
    """
    directors = castcrew.where(F.col("category") == "director").select("imdb_id", "name_id")
    films = movie.select("imdb_id", "title")
    people = name.select("name_id", "name")
    return (
        directors.join(films, "imdb_id", "inner")
        .join(people, "name_id", "left")
        .select("imdb_id", "title", "name_id", "name")
        .distinct()
    )


def castcrew_named(castcrew: DataFrame, movie: DataFrame, name: DataFrame) -> DataFrame:
    """Film credits with the title and the person's name resolved."""
    films = movie.select("imdb_id", "title")
    people = name.select("name_id", "name")
    return (
        castcrew.join(films, "imdb_id", "inner")
        .join(people, "name_id", "left")
        .select("imdb_id", "title", "name_id", "name", "category")
    )


def credit_category_counts(castcrew: DataFrame) -> DataFrame:
    """Per credit category: credits, distinct people and distinct titles."""
    return castcrew.groupBy("category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("name_id").alias("people"),
        F.countDistinct("imdb_id").alias("titles"),
    )


def film_ids(movie: DataFrame) -> DataFrame:
    """Distinct film ids of the movie table (films only, crosswalk rows folded)."""
    return movie.select("imdb_id").distinct()


def genre_film_counts(moviegenre: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct films per genre, orphan pairs left out."""
    pairs = moviegenre.join(film_ids(movie), "imdb_id", "left_semi")
    return pairs.groupBy("genre").agg(F.countDistinct("imdb_id").alias("films"))


def films_by_year(movie: DataFrame) -> DataFrame:
    """Per release year (text, sentinel a group): films, rated, mean rating."""
    return movie.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("average_rating").alias("rated_films"),
        F.avg("average_rating").alias("mean_rating"),
    )


def genre_year_counts(moviegenre: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct films per (genre, release_year)."""
    films = movie.select("imdb_id", "release_year").distinct()
    return (
        moviegenre.join(films, "imdb_id", "inner")
        .groupBy("genre", "release_year").agg(F.countDistinct("imdb_id").alias("films"))
    )


def person_filmography_counts(castcrew: DataFrame, movie: DataFrame) -> DataFrame:
    """Per (person, category): distinct films and credits on films."""
    credits = castcrew.join(film_ids(movie), "imdb_id", "left_semi")
    return credits.groupBy("name_id", "category").agg(
        F.countDistinct("imdb_id").alias("films"),
        F.count(F.lit(1)).alias("credits"),
    )


def top_directors(castcrew: DataFrame, movie: DataFrame, name: DataFrame,
                  min_films: int = 5, k: int = 100) -> DataFrame:
    """Directors ranked by the mean blended rating of their rated films."""
    rated = movie.where(F.col("average_rating").isNotNull()).select("imdb_id", "average_rating")
    directors = castcrew.where(F.col("category") == "director").select("name_id", "imdb_id")
    combos = directors.join(rated, "imdb_id", "inner").select("name_id", "imdb_id", "average_rating").distinct()
    per_person = combos.groupBy("name_id").agg(
        F.countDistinct("imdb_id").alias("rated_films"),
        exact_mean().alias("mean_rating"),
    ).where(F.col("rated_films") >= min_films)
    best = per_person.orderBy(F.desc("mean_rating"), F.desc("rated_films"), F.asc("name_id")).limit(k)
    people = name.select("name_id", "name")
    return (
        best.join(people, "name_id", "left")
        .select("name_id", "name", "rated_films", "mean_rating")
        .orderBy(F.desc("mean_rating"), F.desc("rated_films"), F.asc("name_id"))
    )


def tag_frequency(usertag: DataFrame) -> DataFrame:
    """Per tag (exact, null a group): rows and distinct catalogue ids."""
    return usertag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_count"),
        F.countDistinct("imdb_id").alias("films"),
    )


def top_genome_tags_per_film(genometag: DataFrame, k: int = 10) -> DataFrame:
    """Per catalogue id, its k most relevant genome tags (gapless ranks).

    Equal rows share a dense rank, so the few rows that are kept become distinct
    after the ranking, and each score is shuffled once.
    """
    w = Window.partitionBy("imdb_id").orderBy(F.desc("relevance"), F.asc("tag"))
    ranked = genometag.withColumn("tag_rank", F.dense_rank().over(w))
    return ranked.where(F.col("tag_rank") <= k).select("imdb_id", "tag_rank", "tag", "relevance").distinct()


def film_tag_profile(usertag: DataFrame) -> DataFrame:
    """Per tagged catalogue id: tag rows, distinct tags, first and last time."""
    return usertag.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.countDistinct("tag").alias("distinct_tags"),
        F.min("timestamp").alias("first_tagged"),
        F.max("timestamp").alias("last_tagged"),
    )


def moviegenre_provenance(catalogue_rows: DataFrame, site_rows: DataFrame) -> DataFrame:
    """For each model genre pair, whether the catalogue and/or the site gave it.

    Both sources' genre rows are tagged with their origin, unioned and
    grouped once by (imdb_id, genre): the groups are exactly the model's
    distinct pairs (after dropping the sentinel), and the flags record which
    side contributed, with no join back to the model table.
    """
    tagged = (
        catalogue_rows.select("imdb_id", "genre", F.lit(True).alias("c"), F.lit(False).alias("s"))
        .unionByName(site_rows.select("imdb_id", "genre", F.lit(False).alias("c"), F.lit(True).alias("s")))
    )
    return (
        tagged.where(F.col("genre") != SENTINEL)
        .groupBy("imdb_id", "genre")
        .agg(F.bool_or("c").alias("in_catalogue"), F.bool_or("s").alias("in_site"))
    )


def rating_source_comparison(attached: DataFrame) -> DataFrame:
    """Films rated by both sources: catalogue rating beside the doubled site one."""
    both = attached.where(F.col("imdb_avg_rating").isNotNull() & F.col("ml_avg_rating").isNotNull())
    site = F.col("ml_avg_rating") * 2
    return both.select(
        "imdb_id",
        F.col("imdb_avg_rating").alias("catalogue_rating"),
        site.alias("site_rating"),
        (F.col("imdb_avg_rating") - site).alias("gap"),
        F.col("imdb_num_ratings").alias("catalogue_votes"),
        F.col("ml_num_ratings").alias("site_ratings"),
    )


def daily_rating_counts(ml_ratings: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: rows, non-null ratings, distinct films."""
    return ml_ratings.groupBy(utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.countDistinct("movie_id").alias("films"),
    )


def trending_films(ml_ratings: DataFrame, ml_movies: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """The k site films rated most often in the last ``days`` days of the data.

    The window ends at the latest ``rated_at``, computed once as a scalar
    subquery (partial max per partition, one final value), and covers
    ``days * 86400`` seconds before it.
    """
    latest = ml_ratings.agg(F.max("rated_at")).scalar()
    recent = ml_ratings.select("movie_id", "rated_at").where(
        (F.col("rated_at") > latest - days * 86400) & (F.col("rated_at") <= latest)
    )
    counts = recent.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    best = counts.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(k)
    titles = ml_movies.select("movie_id", "title").dropDuplicates(["movie_id"])
    return (
        best.join(titles, "movie_id", "left")
        .select("movie_id", "title", "ratings")
        .orderBy(F.desc("ratings"), F.asc("movie_id"))
    )


def director_year_ratings(castcrew: DataFrame, movie: DataFrame) -> DataFrame:
    """Per director and release year: rated films and their mean rating.

    Director films are the distinct (name_id, imdb_id, release_year,
    average_rating) combinations of director credits on rated films, so a
    person credited twice on one film counts once; years compare as text.
    """
    rated = movie.where(F.col("average_rating").isNotNull()).select("imdb_id", "release_year", "average_rating")
    directors = castcrew.where(F.col("category") == "director").select("name_id", "imdb_id")
    combos = directors.join(rated, "imdb_id", "inner").distinct()
    return combos.groupBy("name_id", "release_year").agg(
        F.countDistinct("imdb_id").alias("films"),
        exact_mean().alias("mean_rating"),
    )


def point_lookup(df: DataFrame, **equalities) -> DataFrame:
    """The first row matching every ``column=value`` equality (at most one row).

    Equalities become ordinary filters, so Parquet sources push them to the
    scan and Spark stops reading once a match is found.
    """
    cond = F.lit(True)
    for column, value in equalities.items():
        cond = cond & (F.col(column) == value)
    return df.where(cond).limit(1)


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (null a value of its own) with row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int, key: str) -> DataFrame:
    """The n rows with the smallest ``key``: a deterministic first look."""
    return df.orderBy(F.asc(key)).limit(n)


def user_rating_profile(ml_ratings: DataFrame) -> DataFrame:
    """Per site user: rating rows, rated films, mean rating, first and last time.

    A few users rate far more than others; every measure is an aggregate
    that Spark combines map-side, and distinct films are a two-level
    aggregation, so a heavy user never lands whole in one task's memory.
    """
    return ml_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def popular_films(attached: DataFrame, k: int = 100) -> DataFrame:
    """The k films with the most votes over both sources (catalogue votes plus site rows).

    ``attached`` is the full rating detail, with 64-bit site counts. A missing
    count counts as zero; films with no votes at all are left out.
    Ties break on ``imdb_id``.
    """
    votes = F.coalesce(F.col("imdb_num_ratings").cast("bigint"), F.lit(0)) + \
        F.coalesce(F.col("ml_rows"), F.lit(0))
    return (
        attached.select("imdb_id", "title", votes.alias("votes"))
        .where(F.col("votes") > 0)
        .orderBy(F.desc("votes"), F.asc("imdb_id"))
        .limit(k)
    )


def film_rating_histogram(ml_ratings: DataFrame) -> DataFrame:
    """Per site film and rating value: how many rows gave that rating (nulls a value)."""
    return ml_ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows"))
