"""Every query job equals its reference SQL, run in DuckDB on the same tables.

Both run over the whole tables of the sf0.01 copy and of the odd copy,
which holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cinelake.plans import jobs
from cinelake.plans import reference_sql as ref
from tests.conftest import assert_same_rows, data_root, duck_connection

CASES = [
    (jobs.filter_films, ref.FILTER_FILMS),
    (jobs.normalize_title_ids, ref.NORMALIZE_TITLE_IDS),
    (jobs.normalize_name_ids, ref.NORMALIZE_NAME_IDS),
    (jobs.split_ml_title_year, ref.SPLIT_ML_TITLE_YEAR),
    (jobs.split_ml_genres, ref.SPLIT_ML_GENRES),
    (jobs.split_imdb_genres, ref.SPLIT_IMDB_GENRES),
    (jobs.imdb_genre_rows, ref.IMDB_GENRE_ROWS),
    (jobs.ml_genre_rows, ref.ML_GENRE_ROWS),
    (jobs.ml_rating_rollup, ref.ML_RATING_ROLLUP),
    (jobs.attach_movie_ratings, ref.ATTACH_MOVIE_RATINGS),
    (jobs.build_movie_table, ref.BUILD_MOVIE_TABLE),
    (jobs.blend_ratings_rescaled, ref.BLEND_RATINGS_RESCALED),
    (jobs.build_moviegenre_table, ref.BUILD_MOVIEGENRE_TABLE),
    (jobs.build_name_table, ref.BUILD_NAME_TABLE),
    (jobs.build_castcrew_table, ref.BUILD_CASTCREW_TABLE),
    (jobs.build_usertag_table, ref.BUILD_USERTAG_TABLE),
    (jobs.build_genometag_table, ref.BUILD_GENOMETAG_TABLE),
    (jobs.typed_movie_table, ref.TYPED_MOVIE_TABLE),
    (jobs.typed_name_table, ref.TYPED_NAME_TABLE),
    (jobs.typed_usertag_table, ref.TYPED_USERTAG_TABLE),
    (jobs.top_films_of_year, ref.TOP_FILMS_OF_YEAR),
    (jobs.top_genres, ref.TOP_GENRES),
    (jobs.top_genres_for_year, ref.TOP_GENRES_FOR_YEAR),
    (jobs.tags_of_top_films, ref.TAGS_OF_TOP_FILMS),
    (jobs.model_table_counts, ref.MODEL_TABLE_COUNTS),
    (jobs.title_type_counts, ref.TITLE_TYPE_COUNTS),
    (jobs.rating_scale_domain, ref.RATING_SCALE_DOMAIN),
    (jobs.catalogue_preview, ref.CATALOGUE_PREVIEW),
    (jobs.director_credits, ref.DIRECTOR_CREDITS),
    (jobs.castcrew_named, ref.CASTCREW_NAMED),
    (jobs.credit_category_counts, ref.CREDIT_CATEGORY_COUNTS),
    (jobs.genre_film_counts, ref.GENRE_FILM_COUNTS),
    (jobs.films_by_year, ref.FILMS_BY_YEAR),
    (jobs.genre_year_counts, ref.GENRE_YEAR_COUNTS),
    (jobs.person_filmography_counts, ref.PERSON_FILMOGRAPHY_COUNTS),
    (jobs.top_directors, ref.TOP_DIRECTORS),
    (jobs.tag_frequency, ref.TAG_FREQUENCY),
    (jobs.top_genome_tags_per_film, ref.TOP_GENOME_TAGS_PER_FILM),
    (jobs.film_tag_profile, ref.FILM_TAG_PROFILE),
    (jobs.moviegenre_provenance, ref.MOVIEGENRE_PROVENANCE),
    (jobs.rating_source_comparison, ref.RATING_SOURCE_COMPARISON),
    (jobs.rating_blend_branches, ref.RATING_BLEND_BRANCHES),
    (jobs.unrated_films, ref.UNRATED_FILMS),
    (jobs.check_blank_keys, ref.CHECK_BLANK_KEYS),
    (jobs.check_unique_keys, ref.CHECK_UNIQUE_KEYS),
    (jobs.duplicate_key_report, ref.DUPLICATE_KEY_REPORT),
    (jobs.check_row_counts, ref.CHECK_ROW_COUNTS),
    (jobs.quality_gate, ref.QUALITY_GATE),
    (jobs.crosswalk_audit, ref.CROSSWALK_AUDIT),
    (jobs.crew_director_overlap, ref.CREW_DIRECTOR_OVERLAP),
    (jobs.orphan_report, ref.ORPHAN_REPORT),
    (jobs.link_fanout_report, ref.LINK_FANOUT_REPORT),
    (jobs.films_without_link, ref.FILMS_WITHOUT_LINK),
    (jobs.duplicate_rating_rows, ref.DUPLICATE_RATING_ROWS),
    (jobs.crosswalk_dropped_rows, ref.CROSSWALK_DROPPED_ROWS),
    (jobs.daily_rating_counts, ref.DAILY_RATING_COUNTS),
    (jobs.trending_films, ref.TRENDING_FILMS),
    (jobs.source_column_profile, ref.SOURCE_COLUMN_PROFILE),
    (jobs.source_schema_check, ref.SOURCE_SCHEMA_CHECK),
    (jobs.genre_case_variants, ref.GENRE_CASE_VARIANTS),
    (jobs.tag_case_variants, ref.TAG_CASE_VARIANTS),
    (jobs.director_year_ratings, ref.DIRECTOR_YEAR_RATINGS),
    (jobs.user_rating_profile, ref.USER_RATING_PROFILE),
    (jobs.popular_films, ref.POPULAR_FILMS),
    (jobs.film_rating_histogram, ref.FILM_RATING_HISTOGRAM),
    (jobs.film_dashboard_table, ref.FILM_DASHBOARD_TABLE),
    (jobs.genre_rating_trends, ref.GENRE_RATING_TRENDS),
    (jobs.repair_crosswalk, ref.REPAIR_CROSSWALK),
    (jobs.user_rating_sessions, ref.USER_RATING_SESSIONS),
    (jobs.tag_with_last_rating, ref.TAG_WITH_LAST_RATING),
    (jobs.shared_audience, ref.SHARED_AUDIENCE),
    (jobs.known_for_titles, ref.KNOWN_FOR_TITLES),
    (jobs.streaming_rating_intake, ref.STREAMING_RATING_INTAKE),
    (jobs.streaming_tag_rating_pairs, ref.STREAMING_TAG_RATING_PAIRS),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, copy):
    folder = os.path.join(data_root(), copy)
    got = job(spark, folder).collect()
    expected = duck_connection(folder).execute(sql).fetchall()
    assert_same_rows(got, expected, f"{job.__name__} on {copy}")
