"""Model-wide properties on the copy with repeated rows and keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelake.operators.model import build_film_model
from cinelake.sources import Sources
from tests.conftest import data_root


def test_moviegenre_has_no_duplicate_pairs(spark):
    genres = build_film_model(Sources(spark, os.path.join(data_root(), "odd"))).moviegenre
    assert genres.count() == genres.distinct().count()
    assert genres.where(F.col("genre").isNull() | (F.col("genre") == "\\N")).count() == 0


def test_every_film_keeps_its_row(spark):
    sources = Sources(spark, os.path.join(data_root(), "odd"))
    movie = build_film_model(sources).movie
    films = sources["title_basics"].where(F.col("title_type") == "movie")
    assert movie.select("imdb_id").distinct().count() == films.select(
        F.regexp_replace("tconst", "[^0-9]", "")).distinct().count()
