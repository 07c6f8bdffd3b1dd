"""Ready-to-run jobs: each reads the raw sources under a folder and returns
one result DataFrame.

Every job takes ``(spark, source_dir)`` plus optional parameters, opens the
Parquet source tables lazily (only the columns a job uses are read, and
filters reach the scan), and composes the operators of
:mod:`cinelake.operators`. Nothing is collected: the caller decides whether
to show, count, write or collect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import (
    affinity,
    analytics,
    approx,
    audience,
    clean,
    crosswalk,
    model,
    people,
    quality,
    ratings,
    reporting,
)
from cinelake.plans import export, recommend
from cinelake.plans.build import build_film_model_job, write_movie_by_year_job
from cinelake.plans.refresh import incremental_rating_refresh_job
from cinelake.session import new_work_dir
from cinelake.sources import Sources
from cinelake.sources import source_schema_check as _schema_check
from cinelake.streaming.intake import streaming_rating_intake_job, streaming_tag_rating_pairs_job
from cinelake.streaming.ratings import streaming_rating_rollup_job, watermarked_daily_rating_counts_job
from cinelake.streaming.usertag import streaming_usertag_append_job


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The raw source tables stored as ``<source_dir>/<table>.parquet``."""
    return Sources(spark, source_dir)


def _movie(s: Sources, rescale: bool = False) -> DataFrame:
    return model.movie_table(s, rescale)


def _name(s: Sources) -> DataFrame:
    return model.build_name(s["name_basics"])


def _castcrew(s: Sources) -> DataFrame:
    return model.build_castcrew(s["title_principals"])


def _usertag(s: Sources) -> DataFrame:
    return model.build_usertag(s["ml_tags"], s["ml_links"])


def _moviegenre(s: Sources) -> DataFrame:
    return model.build_moviegenre(s["title_basics"], s["ml_movies"], s["ml_links"])


def _genometag(s: Sources) -> DataFrame:
    return model.build_genometag(s["genome_scores"], s["genome_tags"], s["ml_links"])


def _attached(s: Sources) -> DataFrame:
    return ratings.attach_movie_ratings(s["title_basics"], s["title_ratings"], s["ml_links"],
                                        s["ml_movies"], s["ml_ratings"])


def _attached_detail(s: Sources) -> DataFrame:
    return ratings.attach_ratings_detail(s["title_basics"], s["title_ratings"], s["ml_links"],
                                         s["ml_movies"], ratings.rating_state(s["ml_ratings"]))


# --- the six model tables -------------------------------------------------

def build_movie_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue films with the vote-weighted blend of both sources' ratings."""
    return _movie(open_sources(spark, source_dir))


def build_moviegenre_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct film and genre pairs from both sources."""
    return _moviegenre(open_sources(spark, source_dir))


def build_name_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue person with a digit-only id."""
    return _name(open_sources(spark, source_dir))


def build_castcrew_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue credit with digit-only person and title ids."""
    return _castcrew(open_sources(spark, source_dir))


def build_usertag_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site user tags re-keyed to catalogue ids."""
    return _usertag(open_sources(spark, source_dir))


def build_genometag_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag relevance scores re-keyed to catalogue ids and tag names."""
    return _genometag(open_sources(spark, source_dir))


def typed_movie_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie table with int year and runtime and a boolean adult flag."""
    return model.typed_movie(_movie(open_sources(spark, source_dir)))


def typed_name_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person table with int birth and death years."""
    return model.typed_name(_name(open_sources(spark, source_dir)))


def typed_usertag_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user tag table with the tag time as a timestamp."""
    return model.typed_usertag(_usertag(open_sources(spark, source_dir)))


def blend_ratings_rescaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie table with site-only ratings doubled to the 10-point scale."""
    return _movie(open_sources(spark, source_dir), rescale=True)


# --- cleaning steps -------------------------------------------------------

def filter_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue titles whose type is exactly ``movie``."""
    return clean.filter_films(open_sources(spark, source_dir)["title_basics"])


def normalize_title_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digit-only form of every distinct title id of the three title tables."""
    s = open_sources(spark, source_dir)
    parts = [clean.normalize_title_ids(s[t], t) for t in ("title_basics", "title_ratings", "title_principals")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalize_name_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digit-only form of every distinct person id of people and credits."""
    s = open_sources(spark, source_dir)
    return clean.normalize_name_ids(s["name_basics"], "name_basics").unionByName(
        clean.normalize_name_ids(s["title_principals"], "title_principals"))


def split_ml_title_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site titles split into name and trailing year."""
    return clean.split_ml_title_year(open_sources(spark, source_dir)["ml_movies"])


def split_ml_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site genre text as a list."""
    return clean.split_ml_genres(open_sources(spark, source_dir)["ml_movies"])


def split_imdb_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue film genre text as a list."""
    return clean.split_imdb_genres(open_sources(spark, source_dir)["title_basics"])


def imdb_genre_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per catalogue film and genre item."""
    return clean.imdb_genre_rows(open_sources(spark, source_dir)["title_basics"])


def ml_genre_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site genres re-keyed to catalogue ids, one row per item."""
    s = open_sources(spark, source_dir)
    return clean.ml_genre_rows(s["ml_movies"], s["ml_links"])


# --- ratings --------------------------------------------------------------

def ml_rating_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site film: mean, row count, non-null count and sum of ratings."""
    return ratings.rating_rollup(open_sources(spark, source_dir)["ml_ratings"])


def attach_movie_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with both sources' rating pairs, before blending."""
    return _attached(open_sources(spark, source_dir))


def rating_blend_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many movie rows take each branch of the blend."""
    return quality.rating_blend_branches(_attached_detail(open_sources(spark, source_dir)))


def rating_source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rating beside the doubled site rating, for films with both."""
    return analytics.rating_source_comparison(_attached(open_sources(spark, source_dir)))


def unrated_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films whose blended rating is null, with the reason."""
    return quality.unrated_films(_attached_detail(open_sources(spark, source_dir)))


def approx_rating_median_per_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median site rating per film."""
    return approx.rating_median_per_film(open_sources(spark, source_dir)["ml_ratings"])


def daily_rating_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: ratings given, non-null ratings and films rated."""
    return analytics.daily_rating_counts(open_sources(spark, source_dir)["ml_ratings"])


def trending_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 site films rated most often in the last seven days of the data."""
    s = open_sources(spark, source_dir)
    return analytics.trending_films(s["ml_ratings"], s["ml_movies"])


def duplicate_rating_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating rows repeated with every value equal."""
    return quality.duplicate_rating_rows(open_sources(spark, source_dir)["ml_ratings"])


def rating_scale_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rating values of each source."""
    s = open_sources(spark, source_dir)
    return analytics.rating_scale_domain(s["title_ratings"], s["ml_ratings"])


# --- analyses -------------------------------------------------------------

def top_films_of_year(spark: SparkSession, source_dir: str, year: str = "2017", k: int = 100) -> DataFrame:
    """The k best-rated films of one release year."""
    return analytics.top_films_of_year(_movie(open_sources(spark, source_dir)), year, k)


def top_genres(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k genres with the highest mean film rating over all years."""
    s = open_sources(spark, source_dir)
    return analytics.top_genres(_movie(s), _moviegenre(s), None, k)


def top_genres_for_year(spark: SparkSession, source_dir: str, year: str = "2017", k: int = 20) -> DataFrame:
    """The k genres with the highest mean film rating in one release year."""
    s = open_sources(spark, source_dir)
    return analytics.top_genres(_movie(s), _moviegenre(s), year, k)


def tags_of_top_films(spark: SparkSession, source_dir: str, min_rating: float = 9.0) -> DataFrame:
    """Tag frequency over films rated at least ``min_rating``."""
    s = open_sources(spark, source_dir)
    return analytics.tags_of_top_films(_usertag(s), _movie(s), min_rating)


def model_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the usertag, movie and name tables."""
    s = open_sources(spark, source_dir)
    return analytics.table_counts({"usertag": _usertag(s), "movie": _movie(s), "name": _name(s)})


def title_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalogue title types with their counts."""
    return analytics.title_type_counts(open_sources(spark, source_dir)["title_basics"])


def catalogue_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n catalogue titles with the smallest ids."""
    return analytics.catalogue_preview(open_sources(spark, source_dir)["title_basics"], n)


def director_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each film's directors with their names."""
    s = open_sources(spark, source_dir)
    return analytics.director_credits(_castcrew(s), _movie(s), _name(s))


def castcrew_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film credits with title and person name resolved."""
    s = open_sources(spark, source_dir)
    return analytics.castcrew_named(_castcrew(s), _movie(s), _name(s))


def credit_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit categories with credits, people and titles."""
    return analytics.credit_category_counts(_castcrew(open_sources(spark, source_dir)))


def genre_film_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct films per genre of the model."""
    s = open_sources(spark, source_dir)
    return analytics.genre_film_counts(_moviegenre(s), _movie(s))


def films_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per release year: films, rated films and mean rating."""
    return analytics.films_by_year(_movie(open_sources(spark, source_dir)))


def genre_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct films per genre and release year."""
    s = open_sources(spark, source_dir)
    return analytics.genre_year_counts(_moviegenre(s), _movie(s))


def person_filmography_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and category: films and credits."""
    s = open_sources(spark, source_dir)
    return analytics.person_filmography_counts(_castcrew(s), _movie(s))


def top_directors(spark: SparkSession, source_dir: str, min_films: int = 5, k: int = 100) -> DataFrame:
    """Directors ranked by the mean rating of their rated films."""
    s = open_sources(spark, source_dir)
    return analytics.top_directors(_castcrew(s), _movie(s), _name(s), min_films, k)


def tag_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user tag: occurrences and distinct catalogue ids."""
    return analytics.tag_frequency(_usertag(open_sources(spark, source_dir)))


def approx_distinct_films_per_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user tag: approximate number of distinct catalogue ids."""
    return approx.distinct_films_per_tag(_usertag(open_sources(spark, source_dir)))


def top_genome_tags_per_film(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per film id, its k most relevant genome tags."""
    return analytics.top_genome_tags_per_film(_genometag(open_sources(spark, source_dir)), k)


def film_tag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tagged id: tag rows, distinct tags, first and last tag time."""
    return analytics.film_tag_profile(_usertag(open_sources(spark, source_dir)))


def moviegenre_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which source supplied each film and genre pair."""
    s = open_sources(spark, source_dir)
    return analytics.moviegenre_provenance(
        clean.imdb_genre_rows(s["title_basics"]), clean.ml_genre_rows(s["ml_movies"], s["ml_links"]))


# --- checks and audits ----------------------------------------------------

def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six model checks with their violation counts."""
    s = open_sources(spark, source_dir)
    return quality.quality_gate(s["title_basics"], _movie(s), s["name_basics"], _name(s))


def check_blank_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie and person rows with a null or empty key."""
    s = open_sources(spark, source_dir)
    return quality.check_blank_keys(_movie(s), _name(s))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie and person key values held by more than one row."""
    s = open_sources(spark, source_dir)
    return quality.check_unique_keys(_movie(s), _name(s))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated movie or person key with its row count."""
    s = open_sources(spark, source_dir)
    return quality.duplicate_key_report(_movie(s), _name(s))


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie and person row counts against their sources."""
    s = open_sources(spark, source_dir)
    return quality.check_row_counts(s["title_basics"], _movie(s), s["name_basics"], _name(s))


def crosswalk_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match status of every crosswalk link."""
    s = open_sources(spark, source_dir)
    return quality.crosswalk_audit(s["ml_links"], s["ml_movies"], s["title_basics"])


def crew_director_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew-listed directors that are also principal director credits."""
    s = open_sources(spark, source_dir)
    return quality.crew_director_overlap(s["title_crew"], s["title_principals"])


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link-table rows whose id names no film or person."""
    s = open_sources(spark, source_dir)
    return quality.orphan_report(_movie(s), _name(s), _moviegenre(s), _castcrew(s), _usertag(s), _genometag(s))


def link_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue ids named by more than one crosswalk link."""
    s = open_sources(spark, source_dir)
    return quality.link_fanout_report(s["ml_links"], s["title_basics"])


def films_without_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films no crosswalk link names."""
    s = open_sources(spark, source_dir)
    return quality.films_without_link(s["title_basics"], s["title_ratings"], s["ml_links"])


def crosswalk_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site rows dropped by the crosswalk joins, by reason."""
    s = open_sources(spark, source_dir)
    return quality.crosswalk_dropped_rows(s["ml_tags"], s["genome_scores"], s["genome_tags"],
                                          s["ml_movies"], s["ml_links"])


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, sentinel, empty and distinct counts per catalogue column."""
    s = open_sources(spark, source_dir)
    tables = {t: s[t] for t in ("title_basics", "title_ratings", "name_basics", "title_principals", "title_crew")}
    return quality.source_column_profile(tables)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every required source column is present, by name."""
    return _schema_check(spark, open_sources(spark, source_dir))


# --- user SQL -------------------------------------------------------------

#: The query run by :func:`model_sql` when no text is given: mean rating of
#: each genre's films, best first.
DEFAULT_MODEL_SQL = """
SELECT g.genre, count(*) AS films, avg(m.average_rating) AS avg_rating
FROM movie m JOIN moviegenre g ON m.imdb_id = g.imdb_id
GROUP BY g.genre
ORDER BY avg_rating DESC NULLS LAST, g.genre
"""


def register_model_views(spark: SparkSession, film_model: model.FilmModel) -> None:
    """Register the six model tables as temporary views under their names."""
    for table, df in film_model.tables().items():
        df.createOrReplaceTempView(table)


def model_sql(spark: SparkSession, source_dir: str, sql: str = DEFAULT_MODEL_SQL) -> DataFrame:
    """Run SQL text against the six model tables registered as views."""
    register_model_views(spark, model.build_film_model(open_sources(spark, source_dir)))
    return spark.sql(sql)


# --- writes and refreshes -------------------------------------------------

def build_film_model(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Read, build, check and write the six model tables; rows written per table."""
    return build_film_model_job(spark, source_dir, output_root)


def write_movie_by_year(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write movie partitioned by release year; rows written per partition."""
    return write_movie_by_year_job(spark, source_dir, output_path)


def incremental_rating_refresh(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge site ratings day by day into kept state and re-blend."""
    return incremental_rating_refresh_job(spark, source_dir, state_root)


# --- streams --------------------------------------------------------------

def streaming_rating_rollup(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-film rating rollup kept up to date from the ratings stream."""
    return streaming_rating_rollup_job(spark, source_dir, work_dir)


def streaming_usertag_append(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """User tags re-keyed and appended as the tag stream arrives."""
    return streaming_usertag_append_job(spark, source_dir, work_dir)


def watermarked_daily_rating_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-day rating counts from the stream, closed after a lateness allowance."""
    return watermarked_daily_rating_counts_job(spark, source_dir, work_dir)


# --- further audits and analyses -------------------------------------------

def genre_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model genres that differ only in case or edge spaces."""
    return quality.genre_case_variants(_moviegenre(open_sources(spark, source_dir)))


def tag_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """User tags that differ only in case or spacing."""
    return quality.tag_case_variants(_usertag(open_sources(spark, source_dir)))


def director_year_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per director and release year: rated films and mean rating."""
    s = open_sources(spark, source_dir)
    return analytics.director_year_ratings(_castcrew(s), _movie(s))


def user_rating_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site user: ratings, films, mean rating, first and last rating time."""
    return analytics.user_rating_profile(open_sources(spark, source_dir)["ml_ratings"])


def popular_films(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k films with the most votes over both sources."""
    return analytics.popular_films(_attached_detail(open_sources(spark, source_dir)), k)


def film_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site film: rows at each rating value."""
    return analytics.film_rating_histogram(open_sources(spark, source_dir)["ml_ratings"])


# --- reports ----------------------------------------------------------------

def film_dashboard_table(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one reporting row per film, replacing the previous table; return the written rows."""
    path = output_path or new_work_dir(spark, "film-dashboard")
    reporting.film_dashboard(model.build_film_model(open_sources(spark, source_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def genre_rating_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how well site users rated each genre, per year of rating."""
    s = open_sources(spark, source_dir)
    return reporting.genre_rating_trends(s["ml_ratings"], s["ml_links"], _moviegenre(s))


def repair_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site film's catalogue title, also where its link is missing or damaged."""
    s = open_sources(spark, source_dir)
    return crosswalk.repair_crosswalk(s["ml_movies"], s["ml_links"], s["title_basics"])


# --- users, people and their films ------------------------------------------

def user_rating_sessions(spark: SparkSession, source_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's ratings grouped into sittings."""
    return audience.rating_sessions(open_sources(spark, source_dir)["ml_ratings"], gap)


def tag_with_last_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tag row with what the user last thought of the film."""
    s = open_sources(spark, source_dir)
    return audience.tags_with_last_rating(s["ml_tags"], s["ml_ratings"])


def shared_audience(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """How far the audiences of widely rated films overlap."""
    return audience.shared_audience(open_sources(spark, source_dir)["ml_ratings"], min_share)


def similar_films(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each site film, the k films most like it by the relevance of all tags."""
    s = open_sources(spark, source_dir)
    return affinity.similar_films(s["genome_scores"], s["genome_tags"], s["ml_movies"], k)


def tag_combinations(spark: SparkSession, source_dir: str, min_share: float = 0.02) -> DataFrame:
    """Tags that films carry together, and how well those films are rated."""
    s = open_sources(spark, source_dir)
    return affinity.tag_combinations(_usertag(s), _movie(s), min_share)


def known_for_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every title that a person is known for, looked up in the catalogue."""
    s = open_sources(spark, source_dir)
    return people.known_for_titles(s["name_basics"], s["title_basics"])


def collaboration_distance(spark: SparkSession, source_dir: str, start: str | None = None) -> DataFrame:
    """How many shared films separate each person from one of them."""
    s = open_sources(spark, source_dir)
    return people.collaboration_distance(_castcrew(s), s["title_basics"], start)


def predict_user_ratings(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Predicted beside actual scores held out of learning; writes recommendations."""
    return recommend.predict_user_ratings(spark, source_dir, output_root)


def streaming_rating_intake(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ratings of the stream admitted once each, unusable ones with their reason."""
    return streaming_rating_intake_job(spark, source_dir, work_dir)


def streaming_tag_rating_pairs(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """A user's ratings and tags of one film, paired while both arrive."""
    return streaming_tag_rating_pairs_job(spark, source_dir, work_dir)


def warehouse_export(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Typed load files of the checked model, rows with broken references apart."""
    return export.warehouse_export(spark, source_dir, output_root)
