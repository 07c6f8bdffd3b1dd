"""A tiny film model built end to end from dump files with known answers.

The rows are made up for the test. The catalogue files are gzipped and
tab-separated with the original camelCase headers; the site files are
comma-separated with standard quoting.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators import analytics
from cinelake.operators.model import build_film_model
from cinelake.operators.quality import QualityGateError, enforce_gate, quality_gate
from cinelake.plans.build import run_build
from cinelake.sources import Sources

CATALOGUE = {
    "title.basics.tsv.gz": [
        "tconst\ttitleType\tprimaryTitle\tisAdult\tstartYear\truntimeMinutes\tgenres",
        "tt0000001\tshort\tTiny Reel\t0\t1894\t1\tDocumentary,Short",
        "tt0000010\tmovie\tBoth Sources\t0\t2017\t81\tAnimation,Comedy",
        "tt0000020\tmovie\tFirst Only\t0\t2017\t\\N\tDrama",
        "tt0000030\tmovie\tSecond Only\t0\t2017\t95\t\\N",
        "tt0000040\tmovie\tUnrated\t1\t\\N\t70\tDrama",
        "tt10000050\tmovie\tLong Id\t0\t2017\t100\tComedy",
    ],
    "title.ratings.tsv.gz": [
        "tconst\taverageRating\tnumVotes",
        "tt0000001\t5.7\t100",
        "tt0000010\t9.4\t6",
        "tt0000020\t7.4\t10",
        "tt10000050\t7.0\t3",
    ],
    "name.basics.tsv.gz": [
        "nconst\tprimaryName\tbirthYear\tdeathYear",
        "nm0000001\tAda Example\t1900\t1980",
        "nm0000002\tKim Sample\t1975\t\\N",
        "nm0000003\tLee Unknown\t\\N\t\\N",
    ],
    "title.principals.tsv.gz": [
        "tconst\tnconst\tcategory",
        "tt0000001\tnm0000001\tdirector",
        "tt0000010\tnm0000002\tdirector",
        "tt0000010\tnm0000002\tcomposer",
        "tt0000020\tnm0000009\tcinematographer",
    ],
}

SITE = {
    "movies.csv": ["movieId,title,genres", "1,Both Sources (2017),Comedy|Fantasy",
                   '3,"Second Only, The (2017)",Horror', "5,Long Id (2017),Comedy", "6,Orphan 5,Western"],
    "links.csv": ["movieId,imdbId", "1,0000010", "3,0000030", "5,10000050", "6,0000060", "7,0000020"],
    "ratings.csv": ["movieId,rating", "1,4.0", "1,5.0", "3,4.5", "3,5.0", "5,4.0", "7,1.0"],
    "tags.csv": ["movieId,tag,timestamp", "1,epic,1500000000", "1,epic,1500000100",
                 '1,"funny, warm",1500000200', "3,moody,1500000300", "9,lost,1500000400"],
    "genome-tags.csv": ["tagId,tag", "1,action", "2,moody"],
    "genome-scores.csv": ["movieId,tagId,relevance", "1,1,0.25", "3,2,0.875", "1,3,0.5", "9,1,0.75"],
}

EXPECTED_MOVIE = {
    ("0000010", "Both Sources", "2017", "81", "0", 9.3),
    ("0000020", "First Only", "2017", "\\N", "0", 7.4),
    ("0000030", "Second Only", "2017", "95", "0", 4.8),
    ("0000040", "Unrated", "\\N", "70", "1", None),
    ("10000050", "Long Id", "2017", "100", "0", 7.3),
}


def write_dumps(folder: str, catalogue: dict, site: dict) -> None:
    for name, lines in catalogue.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    for name, lines in site.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


@pytest.fixture()
def golden(spark, scratch):
    write_dumps(scratch, CATALOGUE, SITE)
    return Sources(spark, scratch, fmt="dumps")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_movie_table(golden):
    assert rows(build_film_model(golden).movie) == EXPECTED_MOVIE


def test_rescaled_site_only_rating(golden):
    movie = build_film_model(golden, rescale_single_source=True).movie
    ratings = {r.imdb_id: r.average_rating for r in movie.collect()}
    assert ratings["0000030"] == 9.5
    assert ratings["0000010"] == 9.3


def test_other_model_tables(golden):
    model = build_film_model(golden)
    assert rows(model.moviegenre) == {
        ("0000010", "Animation"), ("0000010", "Comedy"), ("0000010", "Fantasy"), ("0000020", "Drama"),
        ("0000030", "Horror"), ("0000040", "Drama"), ("10000050", "Comedy"), ("0000060", "Western"),
    }
    assert rows(model.name) == {("0000001", "Ada Example", "1900", "1980"),
                                ("0000002", "Kim Sample", "1975", "\\N"),
                                ("0000003", "Lee Unknown", "\\N", "\\N")}
    assert model.castcrew.count() == 4
    assert ("0000009", "0000020", "cinematographer") in rows(model.castcrew)
    assert sorted(tuple(r) for r in model.usertag.collect()) == [
        ("0000010", "epic", 1500000000), ("0000010", "epic", 1500000100),
        ("0000010", "funny, warm", 1500000200), ("0000030", "moody", 1500000300)]
    assert rows(model.genometag) == {("0000010", "action", 0.25), ("0000030", "moody", 0.875)}


def test_analyses(golden):
    model = build_film_model(golden)
    top = [r.imdb_id for r in analytics.top_films_of_year(model.movie).collect()]
    assert top == ["0000010", "0000020", "10000050", "0000030"]
    genres = [tuple(r) for r in analytics.top_genres(model.movie, model.moviegenre).collect()]
    assert genres == [("Animation", 9.3), ("Fantasy", 9.3), ("Comedy", 8.3), ("Drama", 7.4), ("Horror", 4.8)]
    tags = [tuple(r) for r in analytics.tags_of_top_films(model.usertag, model.movie).collect()]
    assert tags == [("epic", 2), ("funny, warm", 1)]
    counts = rows(analytics.table_counts({"usertag": model.usertag, "movie": model.movie, "name": model.name}))
    assert counts == {("usertag", 4), ("movie", 5), ("name", 3)}


def gate_failures(sources: Sources, name_table=None) -> set[str]:
    model = build_film_model(sources)
    gate = quality_gate(sources["title_basics"], model.movie, sources["name_basics"],
                        name_table if name_table is not None else model.name)
    return {r.check for r in gate.collect() if not r.passed}


def test_checks_pass_on_clean_data(golden):
    assert gate_failures(golden) == set()


@pytest.mark.parametrize("file,line,failing", [
    ("title.basics.tsv.gz", "tt\tmovie\tNo Digits\t0\t2017\t90\tDrama", {"movie_null_key"}),
    ("title.basics.tsv.gz", "tt0000040\tmovie\tUnrated\t1\t\\N\t70\tDrama", {"movie_unique_key"}),
    ("links.csv", "8,0000010", {"movie_unique_key", "movie_count"}),
    ("name.basics.tsv.gz", "nm\tNo Digits\t\\N\t\\N", {"name_null_key"}),
    ("name.basics.tsv.gz", "nm0000003\tLee Unknown\t\\N\t\\N", {"name_unique_key"}),
])
def test_planted_defects(spark, scratch, file, line, failing):
    catalogue = {k: list(v) for k, v in CATALOGUE.items()}
    site = {k: list(v) for k, v in SITE.items()}
    (catalogue if file in catalogue else site)[file].append(line)
    write_dumps(scratch, catalogue, site)
    assert gate_failures(Sources(spark, scratch, fmt="dumps")) == failing


def test_removed_name_row_fails_count(golden):
    name = build_film_model(golden).name.where(F.col("name_id") != "0000003")
    assert gate_failures(golden, name) == {"name_count"}


def test_failed_gate_raises_and_writes_nothing(spark, scratch):
    catalogue = {k: list(v) for k, v in CATALOGUE.items()}
    catalogue["title.basics.tsv.gz"].append("tt\tmovie\tNo Digits\t0\t2017\t90\tDrama")
    inputs = os.path.join(scratch, "in")
    os.makedirs(inputs)
    write_dumps(inputs, catalogue, SITE)
    out = os.path.join(scratch, "out")
    with pytest.raises(QualityGateError, match="movie_null_key"):
        run_build(Sources(spark, inputs, fmt="dumps"), out)
    assert not os.path.exists(out)


def test_failed_gate_leaves_existing_output_untouched(spark, scratch):
    good, bad, out = (os.path.join(scratch, p) for p in ("good", "bad", "out"))
    os.makedirs(good)
    write_dumps(good, CATALOGUE, SITE)
    run_build(Sources(spark, good, fmt="dumps"), out)
    before = {t: sorted(os.listdir(os.path.join(out, t))) for t in os.listdir(out)}
    catalogue = {k: list(v) for k, v in CATALOGUE.items()}
    catalogue["name.basics.tsv.gz"].append("nm0000003\tLee Unknown\t\\N\t\\N")
    os.makedirs(bad)
    write_dumps(bad, catalogue, SITE)
    with pytest.raises(QualityGateError, match="name_unique_key"):
        run_build(Sources(spark, bad, fmt="dumps"), out)
    assert {t: sorted(os.listdir(os.path.join(out, t))) for t in os.listdir(out)} == before


def test_enforce_gate_names_first_failure(golden):
    model = build_film_model(golden)
    doubled = model.name.unionByName(model.name)
    gate = quality_gate(golden["title_basics"], model.movie, golden["name_basics"], doubled)
    with pytest.raises(QualityGateError, match="name_unique_key"):
        enforce_gate(gate)


def test_ingested_parquet_gives_the_same_model(spark, scratch):
    from cinelake.plans.ingest import ingest_dumps

    dumps, parquet = os.path.join(scratch, "dumps"), os.path.join(scratch, "parquet")
    os.makedirs(dumps)
    write_dumps(dumps, CATALOGUE, SITE)
    counts = {r.table_name: r.rows for r in ingest_dumps(spark, dumps, parquet, 2).collect()}
    assert counts["title_basics"] == 6 and "title_crew" not in counts
    from_parquet = build_film_model(Sources(spark, parquet)).tables()
    from_dumps = build_film_model(Sources(spark, dumps, fmt="dumps")).tables()
    for table, df in from_parquet.items():
        assert rows(df) == rows(from_dumps[table]), table
