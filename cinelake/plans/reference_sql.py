"""Reference SQL for the query jobs, written for DuckDB over the raw tables.

Each constant states, in plain SQL over the source tables registered as
views under their own names, what the job of the same name returns. The
test suite runs both and compares the results; the SQL is a specification,
never an execution path of the library.

Exact half-up rounding is written in integer arithmetic
(``(2N + D) // 2D``), as the Spark jobs do, so both sides agree on ties.
"""

from __future__ import annotations

from cinelake.sources.tables import REQUIRED_COLUMNS, SOURCE_COLUMNS


def _digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


def _half_up(n: str, d: str, places: int) -> str:
    """SQL for n / d rounded half up to ``places`` decimals (n, d >= 0)."""
    scale = 10**places
    return (
        f"CASE WHEN CAST({d} AS HUGEINT) <> 0 THEN "
        f"CAST((2 * CAST({n} AS HUGEINT) * {scale} + CAST({d} AS HUGEINT)) "
        f"// (2 * CAST({d} AS HUGEINT)) AS DOUBLE) / {scale} END"
    )


def _whole_number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS INTEGER) END"


_TRAILING_YEAR = r"\(([0-9]{4})\)\s*$"

# Building blocks shared by many queries, as common table expressions.
_ROLLUP_CTE = """
rollup AS (
    SELECT movie_id, count(*) AS ratings, count(rating) AS rated,
           sum(CAST(round(rating * 1000000) AS BIGINT)) AS rating_micros,
           avg(rating) AS average_rating, sum(rating) AS rating_sum
    FROM ml_ratings GROUP BY movie_id
)"""

_ATTACHED_CTE = _ROLLUP_CTE + f""",
films AS (
    SELECT {_digits('tconst')} AS imdb_id, primary_title AS title, start_year AS release_year,
           runtime_minutes AS length_minutes, is_adult
    FROM title_basics WHERE title_type = 'movie'
),
imdb AS (
    SELECT {_digits('tconst')} AS imdb_id,
           try_cast(average_rating AS DOUBLE) AS imdb_avg_rating,
           try_cast(num_votes AS INTEGER) AS imdb_num_ratings,
           CAST(try_cast(average_rating AS DECIMAL(20,6)) * 1000000 AS HUGEINT) AS a6
    FROM title_ratings
),
site AS (
    SELECT l.imdb_id,
           CASE WHEN mm.movie_id IS NOT NULL THEN r.average_rating END AS ml_avg_rating,
           CASE WHEN mm.movie_id IS NOT NULL THEN r.ratings END AS ml_rows,
           CASE WHEN mm.movie_id IS NOT NULL THEN r.rated END AS ml_rated,
           CASE WHEN mm.movie_id IS NOT NULL THEN r.rating_micros END AS s6
    FROM ml_links l
    LEFT JOIN (SELECT DISTINCT movie_id FROM ml_movies) mm ON l.movie_id = mm.movie_id
    LEFT JOIN rollup r ON l.movie_id = r.movie_id
),
attached AS (
    SELECT f.imdb_id, f.title, f.release_year, f.length_minutes, f.is_adult,
           i.imdb_avg_rating, i.imdb_num_ratings, s.ml_avg_rating,
           CAST(s.ml_rows AS INTEGER) AS ml_num_ratings,
           i.a6, s.ml_rows, s.ml_rated, s.s6
    FROM films f
    LEFT JOIN imdb i ON f.imdb_id = i.imdb_id
    LEFT JOIN site s ON f.imdb_id = s.imdb_id
)"""


def _movie_cte(rescale: bool = False) -> str:
    site_scale = 2 if rescale else 1
    both = _half_up("a6 * imdb_num_ratings * ml_rated + 2 * s6 * ml_rows",
                    "1000000 * (CAST(imdb_num_ratings AS HUGEINT) + ml_rows) * ml_rated", 1)
    return _ATTACHED_CTE + f""",
blended AS (
    SELECT *,
        CASE
            WHEN imdb_avg_rating IS NOT NULL AND imdb_num_ratings IS NOT NULL
                 AND ml_avg_rating IS NOT NULL AND ml_num_ratings IS NOT NULL THEN {both}
            WHEN imdb_avg_rating IS NOT NULL AND imdb_num_ratings IS NOT NULL
                 AND ml_avg_rating IS NULL AND ml_num_ratings IS NULL THEN {_half_up('a6', '1000000', 1)}
            WHEN imdb_avg_rating IS NULL AND imdb_num_ratings IS NULL
                 AND ml_avg_rating IS NOT NULL AND ml_num_ratings IS NOT NULL
                THEN {_half_up(f'{site_scale} * s6', '1000000 * CAST(ml_rated AS HUGEINT)', 1)}
        END AS average_rating
    FROM attached
),
movie AS (
    SELECT imdb_id, title, release_year, length_minutes, is_adult, average_rating FROM blended
)"""


_MOVIE_CTE = _movie_cte()

_GENRE_CTES = f"""
imdb_genres AS (
    SELECT {_digits('tconst')} AS imdb_id, unnest(string_split(genres, ',')) AS genre
    FROM title_basics WHERE title_type = 'movie'
),
site_genres AS (
    SELECT l.imdb_id, unnest(string_split(m.genres, '|')) AS genre
    FROM ml_movies m JOIN ml_links l ON m.movie_id = l.movie_id
),
moviegenre AS (
    SELECT DISTINCT imdb_id, genre FROM (
        SELECT * FROM imdb_genres UNION ALL SELECT * FROM site_genres
    ) WHERE genre <> '\\N'
)"""

_NAME_CTE = f"""
name AS (
    SELECT {_digits('nconst')} AS name_id, primary_name AS name, birth_year, death_year
    FROM name_basics
)"""

_CASTCREW_CTE = f"""
castcrew AS (
    SELECT {_digits('nconst')} AS name_id, {_digits('tconst')} AS imdb_id, category
    FROM title_principals
)"""

_USERTAG_CTE = """
usertag AS (
    SELECT l.imdb_id, t.tag, t.tagged_at AS timestamp
    FROM ml_tags t JOIN ml_links l ON t.movie_id = l.movie_id
)"""

_GENOMETAG_CTE = """
genometag AS (
    SELECT l.imdb_id, g.tag, CAST(s.relevance AS FLOAT) AS relevance
    FROM genome_scores s
    JOIN genome_tags g ON s.tag_id = g.tag_id
    JOIN ml_links l ON s.movie_id = l.movie_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


FILTER_FILMS = "SELECT * FROM title_basics WHERE title_type = 'movie'"

NORMALIZE_TITLE_IDS = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS source_table, tconst, {_digits('tconst')} AS imdb_id FROM {t}"
    for t in ("title_basics", "title_ratings", "title_principals")
)

NORMALIZE_NAME_IDS = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS source_table, nconst, {_digits('nconst')} AS name_id FROM {t}"
    for t in ("name_basics", "title_principals")
)

SPLIT_ML_TITLE_YEAR = f"""
SELECT movie_id,
       regexp_replace(regexp_replace(title, '{_TRAILING_YEAR}', ''), '^\\s+|\\s+$', '', 'g') AS title,
       CASE WHEN regexp_matches(title, '{_TRAILING_YEAR}')
            THEN CAST(regexp_extract(title, '{_TRAILING_YEAR}', 1) AS INTEGER) END AS year
FROM ml_movies
"""

SPLIT_ML_GENRES = "SELECT movie_id, string_split(genres, '|') AS genres FROM ml_movies"

SPLIT_IMDB_GENRES = "SELECT tconst, string_split(genres, ',') AS genres FROM title_basics WHERE title_type = 'movie'"

IMDB_GENRE_ROWS = _with(_GENRE_CTES) + "SELECT imdb_id, genre FROM imdb_genres"

ML_GENRE_ROWS = _with(_GENRE_CTES) + "SELECT imdb_id, genre FROM site_genres"

ML_RATING_ROLLUP = _with(_ROLLUP_CTE) + """
SELECT movie_id, CASE WHEN rated > 0 THEN CAST(rating_micros AS DOUBLE) / 1000000 / rated END AS average_rating,
       ratings, rated, CASE WHEN rated > 0 THEN CAST(rating_micros AS DOUBLE) / 1000000 END AS rating_sum
FROM rollup
"""

ATTACH_MOVIE_RATINGS = _with(_ATTACHED_CTE) + """
SELECT imdb_id, title, release_year, length_minutes, is_adult,
       imdb_avg_rating, imdb_num_ratings, ml_avg_rating, ml_num_ratings
FROM attached
"""

BUILD_MOVIE_TABLE = _with(_MOVIE_CTE) + "SELECT * FROM movie"

BLEND_RATINGS_RESCALED = _with(_movie_cte(rescale=True)) + "SELECT * FROM movie"

BUILD_MOVIEGENRE_TABLE = _with(_GENRE_CTES) + "SELECT imdb_id, genre FROM moviegenre"

BUILD_NAME_TABLE = _with(_NAME_CTE) + "SELECT * FROM name"

BUILD_CASTCREW_TABLE = _with(_CASTCREW_CTE) + "SELECT * FROM castcrew"

BUILD_USERTAG_TABLE = _with(_USERTAG_CTE) + "SELECT * FROM usertag"

BUILD_GENOMETAG_TABLE = _with(_GENOMETAG_CTE) + "SELECT * FROM genometag"

TYPED_MOVIE_TABLE = _with(_MOVIE_CTE) + f"""
SELECT imdb_id, title, {_whole_number('release_year')} AS release_year,
       {_whole_number('length_minutes')} AS length_minutes,
       CASE is_adult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult, average_rating
FROM movie
"""

TYPED_NAME_TABLE = _with(_NAME_CTE) + f"""
SELECT name_id, name, {_whole_number('birth_year')} AS birth_year, {_whole_number('death_year')} AS death_year
FROM name
"""

TYPED_USERTAG_TABLE = _with(_USERTAG_CTE) + """
SELECT imdb_id, tag, make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS timestamp FROM usertag
"""

TOP_FILMS_OF_YEAR = _with(_MOVIE_CTE) + """
SELECT imdb_id, title, release_year, average_rating FROM movie
WHERE release_year = '2017' AND average_rating IS NOT NULL
ORDER BY average_rating DESC, imdb_id ASC LIMIT 100
"""


def _top_genres(year_filter: str) -> str:
    mean = _half_up("sum(CAST(round(m.average_rating * 10) AS BIGINT))", "10 * count(m.average_rating)", 2)
    return _with(_MOVIE_CTE, _GENRE_CTES) + f"""
SELECT g.genre, {mean} AS avg_rating
FROM movie m JOIN moviegenre g ON m.imdb_id = g.imdb_id
{year_filter}
GROUP BY g.genre
ORDER BY avg_rating DESC NULLS LAST, g.genre ASC LIMIT 20
"""


TOP_GENRES = _top_genres("")

TOP_GENRES_FOR_YEAR = _top_genres("WHERE m.release_year = '2017'")

TAGS_OF_TOP_FILMS = _with(_MOVIE_CTE, _USERTAG_CTE) + """
SELECT u.tag, count(*) AS tag_count
FROM usertag u JOIN movie m ON u.imdb_id = m.imdb_id
WHERE m.average_rating >= 9.0
GROUP BY u.tag
ORDER BY tag_count DESC, u.tag ASC NULLS LAST
"""

MODEL_TABLE_COUNTS = _with(_MOVIE_CTE, _USERTAG_CTE, _NAME_CTE) + """
SELECT 'usertag' AS table_name, count(*) AS row_count FROM usertag
UNION ALL SELECT 'movie', count(*) FROM movie
UNION ALL SELECT 'name', count(*) FROM name
"""

TITLE_TYPE_COUNTS = "SELECT title_type, count(*) AS titles FROM title_basics GROUP BY title_type"

RATING_SCALE_DOMAIN = """
SELECT source, rating, count(*) AS rows FROM (
    SELECT 'catalogue' AS source, try_cast(average_rating AS DOUBLE) AS rating FROM title_ratings
    UNION ALL
    SELECT 'site', CAST(rating AS DOUBLE) FROM ml_ratings
) WHERE rating IS NOT NULL
GROUP BY source, rating
"""

CATALOGUE_PREVIEW = "SELECT * FROM title_basics ORDER BY tconst LIMIT 10"

DIRECTOR_CREDITS = _with(_MOVIE_CTE, _CASTCREW_CTE, _NAME_CTE) + """
SELECT DISTINCT c.imdb_id, m.title, c.name_id, n.name
FROM castcrew c
JOIN movie m ON c.imdb_id = m.imdb_id
LEFT JOIN name n ON c.name_id = n.name_id
WHERE c.category = 'director'
"""

CASTCREW_NAMED = _with(_MOVIE_CTE, _CASTCREW_CTE, _NAME_CTE) + """
SELECT c.imdb_id, m.title, c.name_id, n.name, c.category
FROM castcrew c
JOIN movie m ON c.imdb_id = m.imdb_id
LEFT JOIN name n ON c.name_id = n.name_id
"""

CREDIT_CATEGORY_COUNTS = _with(_CASTCREW_CTE) + """
SELECT category, count(*) AS credits, count(DISTINCT name_id) AS people, count(DISTINCT imdb_id) AS titles
FROM castcrew GROUP BY category
"""

GENRE_FILM_COUNTS = _with(_MOVIE_CTE, _GENRE_CTES) + """
SELECT genre, count(DISTINCT imdb_id) AS films FROM moviegenre
WHERE imdb_id IN (SELECT imdb_id FROM movie)
GROUP BY genre
"""

FILMS_BY_YEAR = _with(_MOVIE_CTE) + """
SELECT release_year, count(*) AS films, count(average_rating) AS rated_films, avg(average_rating) AS mean_rating
FROM movie GROUP BY release_year
"""

GENRE_YEAR_COUNTS = _with(_MOVIE_CTE, _GENRE_CTES) + """
SELECT g.genre, m.release_year, count(DISTINCT g.imdb_id) AS films
FROM moviegenre g JOIN movie m ON g.imdb_id = m.imdb_id
GROUP BY g.genre, m.release_year
"""

PERSON_FILMOGRAPHY_COUNTS = _with(_MOVIE_CTE, _CASTCREW_CTE) + """
SELECT name_id, category, count(DISTINCT imdb_id) AS films, count(*) AS credits
FROM castcrew WHERE imdb_id IN (SELECT imdb_id FROM movie)
GROUP BY name_id, category
"""

TOP_DIRECTORS = _with(_MOVIE_CTE, _CASTCREW_CTE, _NAME_CTE) + """,
combos AS (
    SELECT DISTINCT c.name_id, c.imdb_id, m.average_rating
    FROM castcrew c JOIN movie m ON c.imdb_id = m.imdb_id
    WHERE c.category = 'director' AND m.average_rating IS NOT NULL
),
ranked AS (
    SELECT name_id, count(DISTINCT imdb_id) AS rated_films,
           sum(CAST(round(average_rating * 10) AS BIGINT)) / (10.0 * count(*)) AS mean_rating
    FROM combos GROUP BY name_id HAVING count(DISTINCT imdb_id) >= 5
    ORDER BY mean_rating DESC, rated_films DESC, name_id ASC LIMIT 100
)
SELECT r.name_id, n.name, r.rated_films, r.mean_rating
FROM ranked r LEFT JOIN name n ON r.name_id = n.name_id
ORDER BY r.mean_rating DESC, r.rated_films DESC, r.name_id ASC
"""

TAG_FREQUENCY = _with(_USERTAG_CTE) + """
SELECT tag, count(*) AS tag_count, count(DISTINCT imdb_id) AS films FROM usertag GROUP BY tag
"""

TOP_GENOME_TAGS_PER_FILM = _with(_GENOMETAG_CTE) + """
SELECT imdb_id, CAST(tag_rank AS INTEGER) AS tag_rank, tag, relevance FROM (
    SELECT imdb_id, tag, relevance,
           row_number() OVER (PARTITION BY imdb_id ORDER BY relevance DESC, tag ASC) AS tag_rank
    FROM (SELECT DISTINCT imdb_id, tag, relevance FROM genometag)
) WHERE tag_rank <= 10
"""

FILM_TAG_PROFILE = _with(_USERTAG_CTE) + """
SELECT imdb_id, count(*) AS tag_rows, count(DISTINCT tag) AS distinct_tags,
       min(timestamp) AS first_tagged, max(timestamp) AS last_tagged
FROM usertag GROUP BY imdb_id
"""

MOVIEGENRE_PROVENANCE = _with(_GENRE_CTES) + """
SELECT g.imdb_id, g.genre,
       EXISTS (SELECT 1 FROM imdb_genres c WHERE c.imdb_id IS NOT DISTINCT FROM g.imdb_id
                                            AND c.genre IS NOT DISTINCT FROM g.genre) AS in_catalogue,
       EXISTS (SELECT 1 FROM site_genres s WHERE s.imdb_id IS NOT DISTINCT FROM g.imdb_id
                                            AND s.genre IS NOT DISTINCT FROM g.genre) AS in_site
FROM moviegenre g
"""

RATING_SOURCE_COMPARISON = _with(_ATTACHED_CTE) + """
SELECT imdb_id, imdb_avg_rating AS catalogue_rating, 2 * ml_avg_rating AS site_rating,
       imdb_avg_rating - 2 * ml_avg_rating AS gap,
       imdb_num_ratings AS catalogue_votes, ml_num_ratings AS site_ratings
FROM attached WHERE imdb_avg_rating IS NOT NULL AND ml_avg_rating IS NOT NULL
"""

RATING_BLEND_BRANCHES = _with(_ATTACHED_CTE) + """,
branched AS (
    SELECT CASE
        WHEN imdb_avg_rating IS NOT NULL AND imdb_num_ratings IS NOT NULL
             AND ml_avg_rating IS NOT NULL AND ml_num_ratings IS NOT NULL THEN 'both'
        WHEN imdb_avg_rating IS NOT NULL AND imdb_num_ratings IS NOT NULL
             AND ml_avg_rating IS NULL AND ml_num_ratings IS NULL THEN 'catalogue_only'
        WHEN imdb_avg_rating IS NULL AND imdb_num_ratings IS NULL
             AND ml_avg_rating IS NOT NULL AND ml_num_ratings IS NOT NULL THEN 'site_only'
        ELSE 'neither' END AS branch
    FROM attached
)
SELECT b.branch, count(x.branch) AS rows
FROM (VALUES ('both'), ('catalogue_only'), ('site_only'), ('neither')) b(branch)
LEFT JOIN branched x ON x.branch = b.branch
GROUP BY b.branch
"""

UNRATED_FILMS = _with(_MOVIE_CTE) + """
SELECT imdb_id, title,
       CASE WHEN imdb_avg_rating IS NULL AND imdb_num_ratings IS NULL
                 AND ml_avg_rating IS NULL AND ml_num_ratings IS NULL THEN 'no_rating'
            WHEN ml_num_ratings IS NOT NULL AND ml_avg_rating IS NULL THEN 'site_ratings_null'
            ELSE 'incomplete_catalogue' END AS reason
FROM blended
WHERE average_rating IS NULL
"""


def _key_checks(kind: str) -> str:
    tables = (("movie", "imdb_id"), ("name", "name_id"))
    if kind == "blank":
        parts = [f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
                 f"count(*) FILTER (WHERE {k} IS NULL OR {k} = '') AS blank_rows FROM {t}" for t, k in tables]
        body = "\nUNION ALL\n".join(parts)
        return _with(_MOVIE_CTE, _NAME_CTE) + f"SELECT *, blank_rows = 0 AS passed FROM ({body})"
    parts = [f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
             f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} "
             f"HAVING count(*) > 1)) AS repeated_keys" for t, k in tables]
    body = "\nUNION ALL\n".join(parts)
    return _with(_MOVIE_CTE, _NAME_CTE) + f"SELECT *, repeated_keys = 0 AS passed FROM ({body})"


CHECK_BLANK_KEYS = _key_checks("blank")

CHECK_UNIQUE_KEYS = _key_checks("unique")

DUPLICATE_KEY_REPORT = _with(_MOVIE_CTE, _NAME_CTE) + """
SELECT 'movie' AS table_name, imdb_id AS key_value, count(*) AS rows FROM movie
WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1
UNION ALL
SELECT 'name', name_id, count(*) FROM name WHERE name_id IS NOT NULL GROUP BY name_id HAVING count(*) > 1
"""

CHECK_ROW_COUNTS = _with(_MOVIE_CTE, _NAME_CTE) + """
SELECT table_name, source_rows, model_rows, source_rows = model_rows AS passed FROM (
    SELECT 'movie' AS table_name, (SELECT count(*) FROM title_basics WHERE title_type = 'movie') AS source_rows,
           (SELECT count(*) FROM movie) AS model_rows
    UNION ALL
    SELECT 'name', (SELECT count(*) FROM name_basics), (SELECT count(*) FROM name)
)
"""

QUALITY_GATE = _with(_MOVIE_CTE, _NAME_CTE) + """
SELECT "check", table_name, violations, violations = 0 AS passed FROM (
    SELECT 1 AS pos, 'movie_null_key' AS "check", 'movie' AS table_name,
           (SELECT count(*) FROM movie WHERE imdb_id IS NULL OR imdb_id = '') AS violations
    UNION ALL SELECT 2, 'movie_unique_key', 'movie', (SELECT count(*) FROM (
        SELECT imdb_id FROM movie WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1))
    UNION ALL SELECT 3, 'name_null_key', 'name',
        (SELECT count(*) FROM name WHERE name_id IS NULL OR name_id = '')
    UNION ALL SELECT 4, 'name_unique_key', 'name', (SELECT count(*) FROM (
        SELECT name_id FROM name WHERE name_id IS NOT NULL GROUP BY name_id HAVING count(*) > 1))
    UNION ALL SELECT 5, 'movie_count', 'movie',
        abs((SELECT count(*) FROM movie) - (SELECT count(*) FROM title_basics WHERE title_type = 'movie'))
    UNION ALL SELECT 6, 'name_count', 'name', abs((SELECT count(*) FROM name) - (SELECT count(*) FROM name_basics))
) ORDER BY pos
"""

CROSSWALK_AUDIT = f"""
WITH titles AS (
    SELECT {_digits('tconst')} AS imdb_id, title_type = 'movie' AS is_film,
           try_cast(start_year AS INTEGER) AS start_year
    FROM title_basics
),
site AS (
    SELECT movie_id,
           CASE WHEN regexp_matches(title, '{_TRAILING_YEAR}')
                THEN CAST(regexp_extract(title, '{_TRAILING_YEAR}', 1) AS INTEGER) END AS site_year
    FROM ml_movies
)
SELECT l.movie_id, l.imdb_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM site s WHERE s.movie_id = l.movie_id) THEN 'no_site_film'
            WHEN t.imdb_id IS NULL THEN 'no_catalogue_title'
            WHEN NOT coalesce(t.is_film, false) THEN 'not_a_film'
            WHEN s.site_year IS NULL OR t.start_year IS NULL OR s.site_year <> t.start_year THEN 'year_differs'
            ELSE 'matched' END AS status
FROM ml_links l
LEFT JOIN site s ON s.movie_id = l.movie_id
LEFT JOIN titles t ON t.imdb_id = l.imdb_id
"""

CREW_DIRECTOR_OVERLAP = """
WITH pairs AS (
    SELECT DISTINCT tconst, nconst FROM (
        SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew
    ) WHERE nconst <> '\\N' AND nconst <> ''
),
credited AS (
    SELECT DISTINCT tconst, nconst FROM title_principals WHERE category = 'director'
)
SELECT count(*) AS pairs, count(c.tconst) AS covered, count(*) - count(c.tconst) AS uncovered
FROM pairs p LEFT JOIN credited c ON p.tconst = c.tconst AND p.nconst = c.nconst
"""

ORPHAN_REPORT = _with(_MOVIE_CTE, _NAME_CTE, _GENRE_CTES, _CASTCREW_CTE, _USERTAG_CTE, _GENOMETAG_CTE) + """
SELECT 'moviegenre' AS table_name, 'imdb_id' AS id_column,
       count(*) FILTER (WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM movie WHERE imdb_id IS NOT NULL))
           AS orphan_rows, count(*) AS total_rows FROM moviegenre
UNION ALL SELECT 'castcrew', 'imdb_id',
       count(*) FILTER (WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM movie WHERE imdb_id IS NOT NULL)),
       count(*) FROM castcrew
UNION ALL SELECT 'castcrew', 'name_id',
       count(*) FILTER (WHERE name_id IS NULL OR name_id NOT IN (SELECT name_id FROM name WHERE name_id IS NOT NULL)),
       count(*) FROM castcrew
UNION ALL SELECT 'usertag', 'imdb_id',
       count(*) FILTER (WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM movie WHERE imdb_id IS NOT NULL)),
       count(*) FROM usertag
UNION ALL SELECT 'genometag', 'imdb_id',
       count(*) FILTER (WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM movie WHERE imdb_id IS NOT NULL)),
       count(*) FROM genometag
"""

LINK_FANOUT_REPORT = f"""
SELECT imdb_id, count(*) AS links,
       imdb_id IN (SELECT {_digits('tconst')} FROM title_basics WHERE title_type = 'movie' AND tconst IS NOT NULL)
           AS is_film
FROM ml_links WHERE imdb_id IS NOT NULL
GROUP BY imdb_id HAVING count(*) > 1
"""

FILMS_WITHOUT_LINK = _with(_MOVIE_CTE) + """
SELECT imdb_id, title, release_year, average_rating IS NOT NULL AS has_catalogue_rating
FROM movie m
WHERE NOT EXISTS (SELECT 1 FROM ml_links l WHERE l.imdb_id = m.imdb_id)
"""

DUPLICATE_RATING_ROWS = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ml_ratings GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) > 1
"""

CROSSWALK_DROPPED_ROWS = """
SELECT 'ml_tags' AS source_table, 'no_link' AS reason,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM ml_links WHERE movie_id IS NOT NULL)
                          OR movie_id IS NULL) AS rows
FROM ml_tags
UNION ALL
SELECT 'genome_scores', 'unknown_tag',
       count(*) FILTER (WHERE tag_id IS NULL OR tag_id NOT IN (SELECT tag_id FROM genome_tags WHERE tag_id IS NOT NULL))
FROM genome_scores
UNION ALL
SELECT 'genome_scores', 'no_link',
       count(*) FILTER (WHERE tag_id IN (SELECT tag_id FROM genome_tags)
                          AND (movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM ml_links WHERE movie_id IS NOT NULL)))
FROM genome_scores
UNION ALL
SELECT 'ml_movies', 'no_link',
       count(*) FILTER (WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM ml_links WHERE movie_id IS NOT NULL))
FROM ml_movies
"""

DAILY_RATING_COUNTS = """
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day,
       count(*) AS ratings, count(rating) AS rated, count(DISTINCT movie_id) AS films
FROM ml_ratings GROUP BY 1
"""

TRENDING_FILMS = """
WITH recent AS (
    SELECT movie_id, count(*) AS ratings FROM ml_ratings
    WHERE rated_at > (SELECT max(rated_at) FROM ml_ratings) - 604800
      AND rated_at <= (SELECT max(rated_at) FROM ml_ratings)
    GROUP BY movie_id ORDER BY ratings DESC, movie_id ASC LIMIT 20
)
SELECT r.movie_id, (SELECT min(m.title) FROM ml_movies m WHERE m.movie_id = r.movie_id) AS title, r.ratings
FROM recent r ORDER BY r.ratings DESC, r.movie_id ASC
"""


def _column_profile() -> str:
    parts = []
    for table in ("title_basics", "title_ratings", "name_basics", "title_principals", "title_crew"):
        for column, _ in SOURCE_COLUMNS[table]:
            c = f'"{column}"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
                f"count(*) FILTER (WHERE {c} = '\\N') AS sentinel_rows, "
                f"count(*) FILTER (WHERE {c} = '') AS empty_rows, "
                f"count(DISTINCT {c}) AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_COLUMN_PROFILE = _column_profile()


def _schema_check() -> str:
    values = ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)
    return f"""
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = r.table_name AND i.column_name = r.column_name) AS present
FROM (VALUES {values}) r(table_name, column_name)
"""


SOURCE_SCHEMA_CHECK = _schema_check()

MODEL_TABLES_ROW_COUNTS = _with(_MOVIE_CTE, _NAME_CTE, _GENRE_CTES, _CASTCREW_CTE, _USERTAG_CTE,
                                _GENOMETAG_CTE) + """
SELECT 'movie' AS table_name, count(*) AS row_count FROM movie
UNION ALL SELECT 'moviegenre', count(*) FROM moviegenre
UNION ALL SELECT 'name', count(*) FROM name
UNION ALL SELECT 'castcrew', count(*) FROM castcrew
UNION ALL SELECT 'usertag', count(*) FROM usertag
UNION ALL SELECT 'genometag', count(*) FROM genometag
"""

MOVIE_ROWS_BY_YEAR = _with(_MOVIE_CTE) + """
SELECT release_year, count(*) AS rows FROM movie GROUP BY release_year
"""

INCREMENTAL_RATING_REFRESH = _with(_MOVIE_CTE) + "SELECT imdb_id, average_rating FROM movie"


GENRE_CASE_VARIANTS = _with(_GENRE_CTES) + """,
spellings AS (
    SELECT lower(trim(genre)) AS folded_genre, genre, count(DISTINCT imdb_id) AS films
    FROM moviegenre WHERE genre IS NOT NULL GROUP BY 1, 2
)
SELECT folded_genre, genre, films FROM spellings
WHERE folded_genre IN (SELECT folded_genre FROM spellings GROUP BY folded_genre HAVING count(*) > 1)
"""

TAG_CASE_VARIANTS = _with(_USERTAG_CTE) + """
SELECT lower(trim(regexp_replace(tag, ' +', ' ', 'g'))) AS folded_tag, count(DISTINCT tag) AS variants,
       count(*) AS tag_rows, count(DISTINCT imdb_id) AS films
FROM usertag WHERE tag IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT tag) > 1
"""

DIRECTOR_YEAR_RATINGS = _with(_MOVIE_CTE, _CASTCREW_CTE) + """,
combos AS (
    SELECT DISTINCT c.name_id, c.imdb_id, m.release_year, m.average_rating
    FROM castcrew c JOIN movie m ON c.imdb_id = m.imdb_id
    WHERE c.category = 'director' AND m.average_rating IS NOT NULL
)
SELECT name_id, release_year, count(DISTINCT imdb_id) AS films, avg(average_rating) AS mean_rating
FROM combos GROUP BY name_id, release_year
"""

USER_RATING_PROFILE = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS films, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM ml_ratings GROUP BY user_id
"""

POPULAR_FILMS = _with(_ATTACHED_CTE) + """
SELECT imdb_id, title, votes FROM (
    SELECT imdb_id, title,
           coalesce(CAST(imdb_num_ratings AS BIGINT), 0) + coalesce(CAST(ml_num_ratings AS BIGINT), 0) AS votes
    FROM attached
) WHERE votes > 0
ORDER BY votes DESC, imdb_id ASC LIMIT 100
"""

FILM_RATING_HISTOGRAM = """
SELECT movie_id, rating, count(*) AS rows FROM ml_ratings GROUP BY movie_id, rating
"""

GENRE_RATING_TRENDS = f"""
WITH moviegenre AS ({BUILD_MOVIEGENRE_TABLE}),
trends AS (
    SELECT g.genre, CAST(year(to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS INT) AS rating_year,
           count(*) AS ratings, sum(CAST(r.rating AS DECIMAL(18, 6))) AS total
    FROM ml_ratings r JOIN ml_links l USING (movie_id) JOIN moviegenre g ON g.imdb_id = l.imdb_id
    WHERE r.rating IS NOT NULL
    GROUP BY ALL
)
SELECT genre, rating_year, ratings, CAST(total AS DOUBLE) / ratings AS avg_rating,
       row_number() OVER (PARTITION BY rating_year ORDER BY ratings DESC, genre) AS popularity_rank
FROM trends
"""

FILM_DASHBOARD_TABLE = f"""
WITH movie AS ({BUILD_MOVIE_TABLE}), moviegenre AS ({BUILD_MOVIEGENRE_TABLE}), usertag AS ({BUILD_USERTAG_TABLE}),
credits AS ({DIRECTOR_CREDITS}), genome AS ({TOP_GENOME_TAGS_PER_FILM}),
tag_counts AS (SELECT imdb_id, tag, count(*) AS n FROM usertag WHERE tag IS NOT NULL GROUP BY ALL),
genres AS (SELECT imdb_id, list(DISTINCT genre ORDER BY genre) AS items FROM moviegenre GROUP BY ALL),
directors AS (SELECT imdb_id, list(DISTINCT name ORDER BY name) AS items FROM credits WHERE name IS NOT NULL GROUP BY ALL),
user_tags AS (SELECT imdb_id, list(tag ORDER BY n DESC, tag)[1:5] AS items FROM tag_counts GROUP BY ALL),
genome_tags AS (SELECT imdb_id, list(tag ORDER BY tag_rank) AS items FROM genome WHERE tag_rank <= 5 GROUP BY ALL)
SELECT m.imdb_id, m.title, m.release_year, m.average_rating, coalesce(g.items, []) AS genres, coalesce(d.items, []) AS directors,
       coalesce(u.items, []) AS user_tags, coalesce(t.items, []) AS genome_tags
FROM movie m LEFT JOIN genres g USING (imdb_id) LEFT JOIN directors d USING (imdb_id)
LEFT JOIN user_tags u USING (imdb_id) LEFT JOIN genome_tags t USING (imdb_id)
"""

REPAIR_CROSSWALK = r"""
WITH titles AS (
    SELECT regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id, title_type, try_cast(start_year AS INT) AS year, primary_title, original_title
    FROM title_basics
),
linked AS (
    SELECT l.movie_id, coalesce(t.imdb_id, p.imdb_id) AS imdb_id, CASE WHEN t.imdb_id IS NULL THEN 'padded' ELSE 'link' END AS method
    FROM ml_links l LEFT JOIN titles t ON t.imdb_id = l.imdb_id
    LEFT JOIN titles p ON length(l.imdb_id) < 7 AND p.imdb_id = lpad(l.imdb_id, 7, '0')
    WHERE t.imdb_id IS NOT NULL OR p.imdb_id IS NOT NULL
),
films AS (
    SELECT movie_id, CAST(regexp_extract(title, '\(([0-9]{4})\)\s*$', 1) AS INT) AS year,
           regexp_replace(title, '\s*\([0-9]{4}\)\s*$', '') AS name
    FROM ml_movies WHERE regexp_matches(title, '\([0-9]{4}\)\s*$') AND movie_id NOT IN (SELECT movie_id FROM linked)
),
names AS (
    SELECT imdb_id, year, unnest([primary_title, original_title]) AS name FROM titles
    WHERE title_type = 'movie' AND imdb_id NOT IN (SELECT imdb_id FROM linked)
),
pairs AS (
    SELECT DISTINCT f.movie_id, n.imdb_id FROM films f JOIN names n ON f.year = n.year
    AND regexp_replace(trim(regexp_replace(lower(f.name), '\s+', ' ', 'g')), '^(.*), (the|a|an)$', '\2 \1')
      = regexp_replace(trim(regexp_replace(lower(n.name), '\s+', ' ', 'g')), '^(.*), (the|a|an)$', '\2 \1')
),
single AS (
    SELECT movie_id, imdb_id, 'title' AS method FROM pairs
    QUALIFY count(*) OVER (PARTITION BY movie_id) = 1 AND count(*) OVER (PARTITION BY imdb_id) = 1
),
found AS (SELECT * FROM linked UNION ALL SELECT * FROM single)
SELECT m.movie_id, f.imdb_id, coalesce(f.method, 'none') AS method FROM ml_movies m LEFT JOIN found f USING (movie_id)
"""

USER_RATING_SESSIONS = """
WITH marked AS (
    SELECT *, CASE WHEN rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) <= 1800 THEN 0 ELSE 1 END AS begins
    FROM ml_ratings
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(rated_at), max(rated_at), count(*), count(DISTINCT movie_id), avg(rating) FROM numbered GROUP BY user_id, session
"""

TAG_WITH_LAST_RATING = """
WITH best AS (
    SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM ml_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id, rated_at
)
SELECT t.user_id, t.movie_id, t.tag, t.tagged_at, r.rating, r.rated_at
FROM ml_tags t ASOF LEFT JOIN best r ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.tagged_at >= r.rated_at
"""

SHARED_AUDIENCE = """
WITH seen AS (SELECT DISTINCT user_id, movie_id FROM ml_ratings),
wide AS (
    SELECT movie_id, count(*) AS users FROM seen GROUP BY movie_id HAVING count(*) >= 0.05 * (SELECT count(DISTINCT user_id) FROM seen)
), shared AS (
    SELECT a.movie_id, b.movie_id AS other, count(*) AS users FROM seen a JOIN seen b USING (user_id) WHERE a.movie_id < b.movie_id GROUP BY ALL
)
SELECT a.movie_id, b.movie_id, coalesce(s.users, 0), coalesce(s.users, 0) / (a.users + b.users - coalesce(s.users, 0))
FROM wide a JOIN wide b ON a.movie_id < b.movie_id LEFT JOIN shared s ON s.movie_id = a.movie_id AND s.other = b.movie_id
"""

KNOWN_FOR_TITLES = f"""
SELECT {_digits('p.nconst')}, p.position, p.item, t.primary_title, t.title_type, t.start_year
FROM (
    SELECT nconst, unnest(string_split(known_for_titles, ',')) AS item,
           generate_subscripts(string_split(known_for_titles, ','), 1) AS position
    FROM name_basics WHERE known_for_titles NOT IN ('', '\\N')
) p LEFT JOIN title_basics t ON t.tconst = p.item
"""

STREAMING_RATING_INTAKE = """
SELECT DISTINCT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'no rating'
            WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off scale'
            WHEN movie_id NOT IN (SELECT movie_id FROM ml_movies) THEN 'unknown film' END
FROM ml_ratings
"""

STREAMING_TAG_RATING_PAIRS = """
SELECT user_id, movie_id, rating, rated_at, tag, tagged_at
FROM ml_ratings JOIN ml_tags USING (user_id, movie_id) WHERE abs(rated_at - tagged_at) <= 2592000
"""
