"""The batch build: written tables, layout, schema checks and stable results."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators.model import MODEL_TABLES, build_film_model
from cinelake.plans.build import read_movie_by_year, run_build, write_movie_by_year
from cinelake.sources import MissingColumnsError, Sources, require_source_columns
from tests.conftest import assert_same_rows, data_root


def test_build_writes_every_table(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "odd"))
    counts = {r.table_name: r.row_count for r in run_build(sources, scratch).collect()}
    built = build_film_model(Sources(spark, os.path.join(data_root(), "odd"))).tables()
    assert set(counts) == set(MODEL_TABLES)
    for table in MODEL_TABLES:
        back = spark.read.parquet(os.path.join(scratch, f"{table}.parquet"))
        assert counts[table] == back.count()
        assert_same_rows(back.collect(), built[table].collect(), table)
        assert len(glob.glob(os.path.join(scratch, f"{table}.parquet", "part-*"))) <= 3


def test_rebuild_on_same_root_replaces_tables(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    first = sorted(tuple(r) for r in run_build(sources, scratch).collect())
    second = sorted(tuple(r) for r in run_build(Sources(spark, os.path.join(data_root(), "sf0.001")), scratch).collect())
    assert first == second


def test_missing_required_column_raises_before_reading(spark):
    base = Sources(spark, os.path.join(data_root(), "sf0.001"))
    frames = {t: base.raw(t) for t in ("title_basics", "title_ratings", "name_basics", "title_principals",
                                       "ml_movies", "ml_links", "ml_ratings", "ml_tags", "genome_tags",
                                       "genome_scores")}
    frames["ml_links"] = frames["ml_links"].drop("imdb_id")
    broken = Sources(spark, None)
    broken.frames.update(frames)
    with pytest.raises(MissingColumnsError, match="ml_links.imdb_id"):
        require_source_columns(broken)


def test_extra_and_reordered_columns_are_accepted(spark):
    base = Sources(spark, os.path.join(data_root(), "sf0.001"))
    tables = ("title_basics", "title_ratings", "ml_links", "ml_movies", "ml_ratings")
    shuffled = {}
    for t in tables:
        raw = base.raw(t).withColumn("extra_column", F.lit("x"))
        shuffled[t] = raw.select(*reversed(raw.columns))
    from cinelake.operators.model import movie_table

    moved = movie_table(Sources.from_frames(spark, shuffled))
    assert_same_rows(moved.collect(), movie_table(base).collect(), "reordered")


def test_results_do_not_depend_on_partition_count(spark):
    from cinelake.operators.model import movie_table

    folder = os.path.join(data_root(), "odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = movie_table(Sources(spark, folder)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = movie_table(Sources(spark, folder)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(one, many, "partitions")


def test_movie_by_year_round_trip(spark, scratch):
    from cinelake.operators.model import movie_table

    movie = movie_table(Sources(spark, os.path.join(data_root(), "sf0.01")))
    write_movie_by_year(movie, scratch)
    assert any("release_year=%5CN" in p for p in os.listdir(scratch))
    assert_same_rows(read_movie_by_year(spark, scratch).collect(), movie.collect(), "by year")
